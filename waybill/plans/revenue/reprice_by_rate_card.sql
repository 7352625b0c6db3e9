SELECT shipment_id, rate_id, rate AS rate_per_kg, revenue, weight * rate AS new_revenue
FROM (
  SELECT shipment_id, rate_id, weight, revenue,
         coalesce(rate_per_kg, CASE WHEN began.priority = 'High' THEN 15 ELSE 10 END) AS rate
  FROM log_shipments AS began
  LEFT JOIN rate_cards AS card
    ON card.destination = began.destination AND card.priority = began.priority
   AND valid_from <= first_time AND rate_per_kg IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY valid_from DESC, rate_id DESC) = 1
)
