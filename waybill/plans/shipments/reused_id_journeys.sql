WITH used AS (
  SELECT shipment_id, event_time, stage FROM log_events
  WHERE shipment_id IS NOT NULL AND event_time IS NOT NULL AND stage IS NOT NULL
), starts AS (
  SELECT shipment_id, min(event_time) AS start_time FROM used GROUP BY shipment_id
  UNION
  SELECT shipment_id, event_time FROM used WHERE stage = 0
)
SELECT used.shipment_id,
       row_number() OVER (PARTITION BY used.shipment_id ORDER BY start_time)::INT AS journey_no,
       start_time, max(event_time) AS end_time, count(*) AS event_count, max(stage) AS top_stage,
       count(*) OVER (PARTITION BY used.shipment_id) > 1 AS id_reused
FROM used
ASOF JOIN starts ON used.shipment_id = starts.shipment_id AND event_time >= start_time
GROUP BY used.shipment_id, start_time
