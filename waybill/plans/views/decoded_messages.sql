-- Every message with its nine event fields; `payload` is null if the message is broken.
SELECT msg_offset, arrived_at, payload,
       payload ->> '$.shipment_id' AS shipment_id,
       payload ->> '$.origin' AS origin,
       payload ->> '$.destination' AS destination,
       payload ->> '$.vehicle_id' AS vehicle_id,
       CASE WHEN json_type(payload, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(payload ->> '$.weight' AS DOUBLE) END AS weight,
       payload ->> '$.priority' AS priority,
       CASE WHEN json_type(payload, '$.revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(payload ->> '$.revenue' AS DOUBLE) END AS revenue,
       payload ->> '$.status' AS status,
       payload ->> '$.timestamp' AS "timestamp"
FROM (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS payload
  FROM (SELECT *, try(decode("value")) AS body FROM shipment_messages)
)
