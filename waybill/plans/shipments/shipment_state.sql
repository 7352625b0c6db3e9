SELECT shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, stage,
       first_time, last_time, event_count
FROM log_shipments
