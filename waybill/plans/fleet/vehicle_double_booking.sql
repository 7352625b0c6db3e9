SELECT vehicle_id, own.shipment_id, own.destination, count(*) AS conflicts
FROM log_loads AS own JOIN log_loads AS other USING (vehicle_id)
WHERE own.destination <> other.destination AND own.starts < other.ends AND other.starts < own.ends
GROUP BY ALL
