SELECT destination, hour_start,
       count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       sum(sum(step)) OVER (PARTITION BY destination ORDER BY hour_start)::BIGINT AS open_at_end
FROM (
  SELECT destination, date_trunc('hour', first_time) AS hour_start, 1 AS step FROM log_shipments
  UNION ALL
  SELECT destination, date_trunc('hour', delivered_at), -1 FROM log_shipments
)
WHERE hour_start IS NOT NULL
GROUP BY destination, hour_start
