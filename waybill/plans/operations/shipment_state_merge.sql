SELECT shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, stage,
       min(event_time) OVER id AS first_time,
       max(event_time) OVER id AS last_time,
       count(*) OVER id AS event_count,
       CASE WHEN count(log_id) OVER id = 0 THEN 'inserted'
            WHEN count(msg_offset) OVER id = 0 THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM (SELECT * FROM log_events UNION ALL BY NAME SELECT * FROM message_events)
WHERE shipment_id IS NOT NULL
WINDOW id AS (PARTITION BY shipment_id)
QUALIFY row_number() OVER (
  PARTITION BY shipment_id
  ORDER BY event_time DESC NULLS LAST, stage DESC NULLS LAST, msg_offset DESC NULLS LAST,
           log_id DESC
) = 1
