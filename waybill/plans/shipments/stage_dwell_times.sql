SELECT destination, priority, stage, count(*) AS shipments, avg(dwell) AS mean_seconds,
       quantile_cont(dwell, 0.5) AS median_seconds, quantile_cont(dwell, 0.9) AS p90_seconds
FROM (
  SELECT destination, priority, unnest([0, 1, 2, 3]) AS stage,
         epoch(unnest([
           assigned_at - created_at, in_transit_at - assigned_at,
           out_for_delivery_at - in_transit_at, delivered_at - out_for_delivery_at
         ])) AS dwell
  FROM log_shipments
)
WHERE dwell >= 0
GROUP BY destination, priority, stage
