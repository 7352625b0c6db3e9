SELECT cohort_date, step AS stage,
       count(*) FILTER (top_stage >= step) AS reached,
       count(*) FILTER (top_stage = step) AS stopped,
       100 * reached / count(*) AS reached_pct
FROM (
  SELECT min(event_time)::DATE AS cohort_date, max(stage) AS top_stage,
         unnest([0, 1, 2, 3, 4]) AS step
  FROM log_events
  WHERE shipment_id IS NOT NULL AND event_time IS NOT NULL AND stage IS NOT NULL
  GROUP BY shipment_id
)
GROUP BY cohort_date, step
