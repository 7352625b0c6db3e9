WITH members AS (
  SELECT msg_offset, member.key AS field_name,
         CASE WHEN member.type = 'VARCHAR' THEN 'string'
              WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
              ELSE lower(member.type) END AS json_type
  FROM decoded_messages, json_each(payload) AS member
  UNION ALL
  SELECT msg_offset, NULL, 'broken' FROM decoded_messages WHERE payload IS NULL
)
SELECT field_name, json_type, count(*) AS messages, min(msg_offset) AS first_offset,
       CASE WHEN field_name IN ('weight', 'revenue') THEN json_type IN ('number', 'null')
            WHEN field_name IN (
              'shipment_id', 'origin', 'destination', 'vehicle_id', 'priority', 'status',
              'timestamp'
            ) THEN json_type IN ('string', 'null')
            ELSE false END AS expected
FROM members
GROUP BY field_name, json_type
