-- The exact counts that stream_active_vehicles_approx estimates.
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT shipment_id) AS shipments
FROM message_events WHERE event_time IS NOT NULL GROUP BY ALL
