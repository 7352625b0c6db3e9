SELECT 'shipments' AS table_name, CAST(NULL AS VARCHAR) AS group_key,
       CAST(NULL AS VARCHAR) AS window_start, count(*) AS n,
       CAST(NULL AS DOUBLE) AS revenue, CAST(NULL AS DOUBLE) AS avg_weight
FROM message_events
UNION ALL
SELECT 'kpis', NULL, NULL, count(shipment_id), sum(revenue), avg(weight)
FROM message_events
UNION ALL
SELECT 'city_metrics', destination, NULL, count(shipment_id), sum(revenue), avg(weight)
FROM message_events GROUP BY destination
UNION ALL
SELECT 'status_metrics', status, NULL, count(*), NULL, NULL
FROM message_events GROUP BY status
UNION ALL
SELECT 'vehicle_metrics', NULL, NULL, count(*), NULL, NULL
FROM (SELECT DISTINCT vehicle_id FROM message_events)
UNION ALL
SELECT 'high_priority_metrics', destination, NULL, count(shipment_id), NULL, avg(weight)
FROM message_events WHERE priority = 'High' GROUP BY destination
UNION ALL
SELECT 'windowed_metrics', destination,
       strftime(time_bucket(INTERVAL 10 SECONDS, event_time), '%Y-%m-%d %H:%M:%S') AS starts,
       count(shipment_id), NULL, avg(weight)
FROM message_events WHERE event_time IS NOT NULL GROUP BY destination, starts
