SELECT destination, count(shipment_id) AS shipment_count, avg(weight) AS avg_weight
FROM decoded_messages
WHERE priority = 'High'
GROUP BY destination
