SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS "share",
       avg(waited) AS mean_seconds
FROM (
  SELECT lag(status) OVER in_order AS from_status, status AS to_status,
         epoch(event_time - lag(event_time) OVER in_order) AS waited
  FROM log_events
  WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL
  WINDOW in_order AS (PARTITION BY shipment_id ORDER BY event_time, stage NULLS FIRST, log_id)
)
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
