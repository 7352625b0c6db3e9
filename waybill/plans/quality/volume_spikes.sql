WITH hourly AS (
  SELECT destination, date_trunc('hour', event_time) AS hour_start, count(*) AS events,
         min(event_time) AS first_time
  FROM log_events
  WHERE destination IS NOT NULL AND event_time IS NOT NULL
  GROUP BY ALL
)
SELECT judged.destination, judged.hour_start, judged.events,
       coalesce(sum(earlier.events), 0) / 7 AS baseline
FROM hourly AS judged
LEFT JOIN hourly AS earlier
  ON earlier.destination = judged.destination
 AND hour(earlier.hour_start) = hour(judged.hour_start)
 AND date_diff('day', earlier.hour_start, judged.hour_start) BETWEEN 1 AND 7
WHERE judged.hour_start >= (SELECT min(first_time) FROM hourly) + INTERVAL 168 HOURS
GROUP BY judged.destination, judged.hour_start, judged.events
HAVING judged.events >= 10 AND judged.events > 3 * baseline
