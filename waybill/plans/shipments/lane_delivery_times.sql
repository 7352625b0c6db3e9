SELECT origin, destination, count(*) AS shipments, sum(revenue) AS revenue, count(took) AS timed,
       quantile_cont(took, 0.5) AS median_hours, quantile_cont(took, 0.95) AS p95_hours
FROM (
  SELECT *, CASE WHEN delivered_at > created_at
                 THEN epoch(delivered_at - created_at) / 3600 END AS took
  FROM log_shipments
)
GROUP BY origin, destination
