SELECT shipment_id, destination, vehicle_id, priority, revenue, status, last_time,
       epoch((SELECT max(event_time) FROM log_events) - last_time) / 3600 AS idle_hours
FROM log_shipments
WHERE status <> 'Delivered'
