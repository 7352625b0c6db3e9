SELECT min(log_id) AS log_id,
       shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, "timestamp",
       event_time::DATE AS event_date, count(*) AS copies
FROM log_events
GROUP BY ALL
