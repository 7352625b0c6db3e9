SELECT status, count(*) AS "count"
FROM shipment_log
GROUP BY status
