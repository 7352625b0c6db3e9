SELECT log_id,
       shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, "timestamp"
FROM shipment_log
WHERE priority = 'High'
