SELECT DISTINCT
       shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, "timestamp"
FROM decoded_messages
WHERE coalesce(shipment_id, origin, destination, vehicle_id, priority, status, "timestamp")
        IS NOT NULL
   OR coalesce(weight, revenue) IS NOT NULL
