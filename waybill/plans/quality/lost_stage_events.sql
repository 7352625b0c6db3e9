SELECT origin, step::INT AS stage, count(*) AS passed,
       count(*) FILTER (NOT list_contains(stages, step)) AS lost, 100 * lost / passed AS lost_pct
FROM (
  SELECT shipment_id, list(DISTINCT stage) AS stages, unnest(range(max(stage))) AS step
  FROM log_events
  GROUP BY shipment_id
)
JOIN log_shipments USING (shipment_id)
GROUP BY origin, step
