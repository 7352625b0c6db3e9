SELECT window_seconds, time_bucket(to_seconds(window_seconds), event_time) AS window_start,
       destination, count(shipment_id) AS shipment_count, avg(weight) AS avg_weight
FROM (SELECT *, unnest([10, 60, 3600, 86400]) AS window_seconds FROM log_events)
WHERE event_time IS NOT NULL
GROUP BY ALL
