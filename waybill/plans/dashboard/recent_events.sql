SELECT row_number() OVER (
         ORDER BY "timestamp" DESC NULLS LAST, shipment_id NULLS LAST, stage DESC NULLS LAST,
                  log_id DESC
       )::INT AS "position",
       "timestamp", shipment_id, priority, origin, destination, vehicle_id, weight, status, revenue
FROM log_events
QUALIFY "position" <= 15
