SELECT shipment_id, weight, priority,
       CAST(CASE WHEN priority = 'High' THEN 15 ELSE 10 END AS DOUBLE) AS rate_per_kg,
       round(weight * rate_per_kg, 2) AS revenue
FROM shipment_bookings
