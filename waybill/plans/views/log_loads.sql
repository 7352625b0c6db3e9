-- One row per vehicle and shipment that it carried from `starts` up to, excluding, `ends`.
SELECT vehicle_id, shipment_id,
       min(event_time) FILTER (stage = 2) AS starts,
       min(event_time) FILTER (stage = 4) AS ends,
       greatest(coalesce(max(weight), 0), 0) AS kg,
       first(origin ORDER BY event_time, origin)
         FILTER (stage = 2 AND event_time IS NOT NULL AND origin IS NOT NULL) AS pickup,
       first(destination ORDER BY event_time, destination)
         FILTER (stage = 4 AND event_time IS NOT NULL AND destination IS NOT NULL) AS drop_off,
       min(destination) AS destination
FROM log_events
WHERE vehicle_id IS NOT NULL AND shipment_id IS NOT NULL
GROUP BY vehicle_id, shipment_id
HAVING ends > starts
