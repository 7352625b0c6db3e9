SELECT vehicle_id, count(*) AS "count"
FROM shipment_log
GROUP BY vehicle_id
