SELECT strftime(starts, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(starts + INTERVAL 10 SECONDS, '%Y-%m-%d %H:%M:%S') AS window_end,
       destination, count(shipment_id) AS shipment_count, avg(weight) AS avg_weight
FROM (SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) AS starts FROM log_events)
WHERE starts IS NOT NULL
GROUP BY starts, destination
