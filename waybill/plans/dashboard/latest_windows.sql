SELECT row_number() OVER (ORDER BY starts DESC, destination NULLS LAST)::INT AS "position",
       strftime(starts, '%H:%M:%S - ') || strftime(starts + INTERVAL 10 SECONDS, '%H:%M:%S')
         AS window_time,
       destination, count(shipment_id) AS shipment_count, avg(weight) AS avg_weight
FROM (SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) AS starts FROM log_events)
WHERE starts IS NOT NULL
GROUP BY starts, destination
QUALIFY "position" <= 10
