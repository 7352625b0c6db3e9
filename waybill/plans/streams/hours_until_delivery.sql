-- The true hours from each message to its shipment's delivery, for stream_eta_scoring.
SELECT msg_offset,
       epoch(min(event_time) FILTER (stage = 4) OVER id - event_time) / 3600 AS took
FROM message_events WINDOW id AS (PARTITION BY shipment_id) QUALIFY took > 0
