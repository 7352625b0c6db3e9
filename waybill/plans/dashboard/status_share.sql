SELECT status, count(*) AS "count", 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM shipment_log
GROUP BY status
