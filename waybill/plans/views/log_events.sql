-- Logged events with `event_time` in UTC and `stage`.
SELECT *,
       CASE
         WHEN NOT regexp_matches("timestamp", '^ *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
           THEN NULL
         WHEN regexp_full_match(trim("timestamp"), '.{19}(\.\d+)?')
           THEN try_cast(trim("timestamp") AS TIMESTAMP)
         WHEN regexp_full_match(trim("timestamp"), '.{19}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
           THEN timezone('UTC', try_cast(trim("timestamp") AS TIMESTAMPTZ))
       END AS event_time,
       CASE status
         WHEN 'Shipment Created' THEN 0
         WHEN 'Vehicle Assigned' THEN 1
         WHEN 'In Transit' THEN 2
         WHEN 'Out for Delivery' THEN 3
         WHEN 'Delivered' THEN 4
       END AS stage
FROM shipment_log
