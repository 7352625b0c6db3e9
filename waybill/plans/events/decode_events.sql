SELECT msg_offset,
       shipment_id, origin, destination, vehicle_id, weight, priority, revenue, status, "timestamp"
FROM decoded_messages
