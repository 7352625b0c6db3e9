SELECT shipment_id,
       min(event_time) FILTER (stage = 0 AND priority = 'High') AS created_at,
       created_at + INTERVAL 24 HOURS AS deadline,
       min(event_time) FILTER (stage = 4) AS delivered_at
FROM message_events
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
HAVING deadline < (SELECT max(event_time) FROM message_events)
   AND (delivered_at IS NULL OR delivered_at > deadline)
