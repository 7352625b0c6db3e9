SELECT msg_offset,
       CASE WHEN blank THEN 'blank'
            WHEN least_log_id IS NOT NULL THEN 'already_logged'
            WHEN msg_offset > least_offset THEN 'repeat'
            ELSE 'inserted' END AS outcome,
       CASE WHEN NOT blank THEN least_log_id END AS matched_log_id
FROM (
  SELECT msg_offset,
         coalesce(shipment_id, origin, destination, vehicle_id, priority, status, "timestamp")
           IS NULL AND coalesce(weight, revenue) IS NULL AS blank,
         min(log_id) OVER copies AS least_log_id,
         min(msg_offset) OVER copies AS least_offset
  FROM (SELECT * FROM shipment_log UNION ALL BY NAME SELECT * FROM decoded_messages)
  WINDOW copies AS (
    PARTITION BY
      shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, "timestamp"
  )
)
WHERE msg_offset IS NOT NULL
