SELECT count(shipment_id) AS total_shipments,
       sum(revenue) AS total_revenue,
       avg(weight) AS avg_weight
FROM shipment_log
