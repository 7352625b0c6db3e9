-- The rows of delivery_time_model without the prediction.
SELECT shipment_id, right(shipment_id, 1) IN ('0', '5') AS held_out,
       CASE WHEN delivered_at > created_at
            THEN epoch(delivered_at - created_at) / 3600 END AS actual_hours
FROM log_shipments WHERE created_at IS NOT NULL
