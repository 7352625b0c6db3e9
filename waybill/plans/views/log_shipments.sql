-- One row per shipment id: its latest event, its time span, and when it reached each stage.
SELECT shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, stage,
       min(event_time) OVER id AS first_time,
       max(event_time) OVER id AS last_time,
       count(*) OVER id AS event_count,
       min(event_time) FILTER (stage = 0) OVER id AS created_at,
       min(event_time) FILTER (stage = 1) OVER id AS assigned_at,
       min(event_time) FILTER (stage = 2) OVER id AS in_transit_at,
       min(event_time) FILTER (stage = 3) OVER id AS out_for_delivery_at,
       min(event_time) FILTER (stage = 4) OVER id AS delivered_at
FROM log_events
WHERE shipment_id IS NOT NULL
WINDOW id AS (PARTITION BY shipment_id)
QUALIFY row_number() OVER (
  PARTITION BY shipment_id ORDER BY event_time DESC NULLS LAST, stage DESC NULLS LAST, log_id DESC
) = 1
