-- A peak is always reached as some load starts.
SELECT vehicle_id, max(on_board) AS peak_loads, max(on_board_kg) AS peak_kg, capacity_kg,
       peak_kg - capacity_kg > 0.005 AS overloaded
FROM (
  SELECT vehicle_id, count(*) AS on_board, sum(other.kg) AS on_board_kg
  FROM log_loads AS own JOIN log_loads AS other USING (vehicle_id)
  WHERE other.starts <= own.starts AND own.starts < other.ends
  GROUP BY vehicle_id, own.shipment_id
)
LEFT JOIN vehicles USING (vehicle_id)
GROUP BY vehicle_id, capacity_kg
