SELECT by_event.destination, by_event.event_count, event_revenue,
       count(shipment_id) AS shipments, count(*) FILTER (status <> 'Delivered') AS active,
       sum(revenue) AS revenue, avg(weight) AS avg_weight
FROM (
  SELECT destination, count(shipment_id) AS event_count, sum(revenue) AS event_revenue
  FROM shipment_log
  GROUP BY destination
) AS by_event
LEFT JOIN log_shipments ON by_event.destination IS NOT DISTINCT FROM log_shipments.destination
GROUP BY ALL
