SELECT destination, count(shipment_id) FILTER (log_id IS NOT NULL) AS history_count,
       count(shipment_id) AS shipment_count, sum(revenue) AS revenue, avg(weight) AS avg_weight
FROM (SELECT * FROM shipment_log UNION ALL BY NAME SELECT * FROM decoded_messages)
GROUP BY destination
