WITH decisive AS (
  SELECT * FROM (
    SELECT *, 0 AS source, log_id AS place FROM log_events
    UNION ALL BY NAME
    SELECT *, 1 AS source, msg_offset AS place FROM message_events
  )
  WHERE shipment_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY shipment_id, event_time ORDER BY stage DESC NULLS LAST, source DESC, place DESC
  ) = 1
), starts AS (
  SELECT * FROM decisive
  QUALIFY [status, vehicle_id, destination] IS DISTINCT FROM
          lag([status, vehicle_id, destination]) OVER (PARTITION BY shipment_id ORDER BY event_time)
)
SELECT shipment_id, (row_number() OVER by_time)::INT AS version_no, status, vehicle_id, destination,
       event_time AS valid_from, lead(event_time) OVER by_time AS valid_to
FROM starts
WINDOW by_time AS (PARTITION BY shipment_id ORDER BY event_time)
