-- The rows of stream_eta_scoring without the prediction.
SELECT msg_offset, shipment_id, event_time AS created_at FROM message_events
WHERE stage = 0 AND shipment_id IS NOT NULL AND event_time IS NOT NULL
