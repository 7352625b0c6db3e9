SELECT destination, status, count(*) AS shipments, coalesce(sum(revenue), 0) AS revenue
FROM (
  SELECT * FROM message_events
  WHERE shipment_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY event_time DESC NULLS LAST, stage DESC NULLS LAST, msg_offset DESC
  ) = 1
)
GROUP BY destination, status
