SELECT msg_offset, shipment_id, destination, event_time,
       epoch(max(event_time) OVER earlier - event_time) AS seconds_behind
FROM message_events
WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_behind > 10
