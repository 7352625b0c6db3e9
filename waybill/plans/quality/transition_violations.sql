WITH steps AS (
  SELECT log_id, shipment_id, stage, lag(stage) OVER in_order AS previous_stage,
         (origin, destination, vehicle_id, weight, priority, revenue) AS attributes,
         lag(attributes) OVER in_order AS previous_attributes
  FROM log_events
  WHERE shipment_id IS NOT NULL AND event_time IS NOT NULL AND stage IS NOT NULL
  WINDOW in_order AS (PARTITION BY shipment_id ORDER BY event_time, stage, log_id)
)
SELECT log_id, 'bad_start' AS "rule", shipment_id, stage, previous_stage
FROM steps WHERE previous_stage IS NULL AND stage <> 0
UNION ALL
SELECT log_id, 'bad_step', shipment_id, stage, previous_stage
FROM steps WHERE stage <> previous_stage + 1
UNION ALL
SELECT log_id, 'changed_attribute', shipment_id, stage, previous_stage
FROM steps WHERE previous_stage IS NOT NULL AND attributes IS DISTINCT FROM previous_attributes
