SELECT 'headline' AS panel, unnest([1, 2, 3, 4]) AS "position",
       unnest(['total_shipments', 'total_revenue', 'avg_weight', 'unique_vehicles']) AS label,
       CAST(NULL AS VARCHAR) AS detail,
       unnest([
         count(shipment_id), coalesce(sum(revenue), 0), coalesce(avg(weight), 0),
         count(DISTINCT [vehicle_id])
       ]) AS amount
FROM shipment_log
UNION ALL
SELECT 'cities', row_number() OVER (ORDER BY count(shipment_id), destination NULLS LAST)::INT,
       destination, NULL, count(shipment_id)
FROM shipment_log GROUP BY destination
UNION ALL
SELECT 'statuses', row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST)::INT,
       status, NULL, 100 * count(*) / sum(count(*)) OVER ()
FROM shipment_log GROUP BY status
UNION ALL
SELECT 'high_priority',
       row_number() OVER (ORDER BY count(shipment_id) DESC, destination NULLS LAST)::INT,
       destination, NULL, count(shipment_id)
FROM shipment_log WHERE priority = 'High' GROUP BY destination
UNION ALL
SELECT 'windows', row_number() OVER (ORDER BY starts DESC, destination NULLS LAST)::INT AS place,
       destination,
       strftime(starts, '%H:%M:%S - ') || strftime(starts + INTERVAL 10 SECONDS, '%H:%M:%S'),
       count(shipment_id)
FROM (SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) AS starts FROM log_events)
WHERE starts IS NOT NULL GROUP BY starts, destination QUALIFY place <= 10
UNION ALL
SELECT 'recent',
       row_number() OVER (
         ORDER BY "timestamp" DESC NULLS LAST, shipment_id NULLS LAST, stage DESC NULLS LAST,
                  revenue DESC NULLS LAST
       )::INT AS place,
       shipment_id, "timestamp", revenue
FROM log_events QUALIFY place <= 15
