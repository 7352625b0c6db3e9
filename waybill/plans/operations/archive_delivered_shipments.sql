SELECT shipment_log.*, delivery_date IS NOT NULL AS archived, delivery_date
FROM shipment_log
LEFT JOIN (
  SELECT shipment_id, last_time::DATE AS delivery_date
  FROM log_shipments
  WHERE status = 'Delivered'
    AND last_time < (SELECT max(event_time) FROM log_events) - INTERVAL 168 HOURS
) USING (shipment_id)
