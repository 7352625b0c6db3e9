SELECT origin, priority, count(*) AS checked,
       count(*) FILTER (gap < -0.005) AS undercharged,
       coalesce(sum(-gap) FILTER (gap < -0.005), 0) AS undercharged_amount,
       count(*) FILTER (gap > 0.005) AS overcharged,
       coalesce(sum(gap) FILTER (gap > 0.005), 0) AS overcharged_amount
FROM (
  SELECT *, revenue - weight * CASE WHEN priority = 'High' THEN 15 ELSE 10 END AS gap
  FROM log_shipments
)
WHERE gap IS NOT NULL
GROUP BY origin, priority
