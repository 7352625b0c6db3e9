-- The rows of stall_risk_model without the risk.
SELECT shipment_id, right(shipment_id, 1) IN ('0', '5') AS held_out,
       coalesce(delivered_at > created_at + INTERVAL 168 HOURS, true) AS stalled
FROM log_shipments
WHERE created_at + INTERVAL 168 HOURS <= (SELECT max(event_time) FROM log_events)
