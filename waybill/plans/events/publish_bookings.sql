SELECT shipment_id, origin, destination, vehicle_id, weight, priority,
       round(weight * CASE WHEN priority = 'High' THEN 15 ELSE 10 END, 2) AS revenue,
       'Shipment Created' AS status,
       strftime(booked_at, '%Y-%m-%d %H:%M:%S') AS "timestamp"
FROM shipment_bookings
