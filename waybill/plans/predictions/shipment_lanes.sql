-- The rows of shipment_anomaly_scores without the scores.
SELECT shipment_id, origin, destination
FROM log_shipments
