-- The weights in order, among which weight_quantiles_approx picks.
SELECT destination, priority, list(weight ORDER BY weight)
FROM shipment_log WHERE weight IS NOT NULL GROUP BY ALL
