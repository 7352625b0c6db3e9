SELECT *,
       format('{:,}', total_shipments) AS shipments_text,
       '₹' || replace(format('{:,.2f}', total_revenue), 'nan', 'NaN') AS revenue_text,
       replace(format('{:,.2f}', avg_weight), 'nan', 'NaN') || ' kg' AS weight_text,
       CAST(unique_vehicles AS VARCHAR) AS vehicles_text
FROM (
  SELECT count(shipment_id) AS total_shipments,
         coalesce(sum(revenue), 0) AS total_revenue,
         coalesce(avg(weight), 0) AS avg_weight,
         (SELECT count(*) FROM (SELECT DISTINCT vehicle_id FROM shipment_log)) AS unique_vehicles
  FROM shipment_log
)
