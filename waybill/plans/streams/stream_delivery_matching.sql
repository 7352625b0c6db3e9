SELECT DISTINCT shipment_id, origin, weight,
       created.event_time AS created_at, delivered.event_time AS delivered_at,
       epoch(delivered.event_time - created.event_time) / 3600 AS "hours"
FROM message_events AS created
JOIN message_events AS delivered USING (shipment_id, origin, weight)
WHERE created.stage = 0 AND delivered.stage = 4
  AND delivered.event_time BETWEEN created.event_time AND created.event_time + INTERVAL 168 HOURS
