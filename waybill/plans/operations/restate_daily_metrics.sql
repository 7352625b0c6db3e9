SELECT event_date, destination,
       count(shipment_id) AS shipment_count, sum(revenue) AS revenue, avg(weight) AS avg_weight,
       count(msg_offset) AS added_events,
       sum(count(msg_offset)) OVER (PARTITION BY event_date) > 0 AS restated
FROM (
  SELECT *, event_time::DATE AS event_date
  FROM (SELECT * FROM log_events UNION ALL BY NAME SELECT * FROM message_events)
)
WHERE event_date IS NOT NULL
GROUP BY event_date, destination
