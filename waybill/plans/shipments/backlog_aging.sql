SELECT destination, status, count(*) AS shipments,
       count(*) FILTER (idle < 24) AS under_1_day,
       count(*) FILTER (idle >= 24 AND idle < 72) AS from_1_to_3_days,
       count(*) FILTER (idle >= 72) AS from_3_days,
       sum(revenue) AS revenue, max(idle) AS max_idle_hours
FROM (
  SELECT *, epoch((SELECT max(event_time) FROM log_events) - last_time) / 3600 AS idle
  FROM log_shipments
)
WHERE status <> 'Delivered' AND last_time IS NOT NULL
GROUP BY destination, status
