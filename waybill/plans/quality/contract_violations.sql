SELECT log_id, "rule", shipment_id
FROM (
  SELECT log_id, shipment_id, unnest([
    CASE WHEN "timestamp" IS NOT NULL AND event_time IS NULL THEN 'bad_time' END,
    CASE WHEN shipment_id IS NULL OR origin IS NULL OR destination IS NULL OR vehicle_id IS NULL
           OR weight IS NULL OR priority IS NULL OR revenue IS NULL OR status IS NULL
           OR "timestamp" IS NULL THEN 'missing_field' END,
    CASE WHEN origin = destination THEN 'same_city' END,
    CASE WHEN origin IS NOT NULL AND origin NOT IN (SELECT city FROM cities)
           OR destination IS NOT NULL AND destination NOT IN (SELECT city FROM cities)
         THEN 'unknown_city' END,
    CASE WHEN priority NOT IN ('High', 'Medium', 'Low') THEN 'unknown_priority' END,
    CASE WHEN status IS NOT NULL AND stage IS NULL THEN 'unknown_status' END,
    CASE WHEN weight < 10 OR weight > 1500 THEN 'weight_range' END,
    CASE WHEN abs(revenue - weight * CASE WHEN priority = 'High' THEN 15 ELSE 10 END) > 0.005
         THEN 'wrong_tariff' END
  ]) AS "rule"
  FROM log_events
)
WHERE "rule" IS NOT NULL
