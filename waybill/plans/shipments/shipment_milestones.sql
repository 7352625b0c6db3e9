SELECT shipment_id, created_at, assigned_at, in_transit_at, out_for_delivery_at, delivered_at,
       epoch(delivered_at - created_at) / 3600 AS total_hours
FROM log_shipments
