-- Topic records as typed messages; records without a valid sender, receiver or text dropped.
WITH p AS (
  SELECT try(json(decode(value))) AS j, "timestamp" AS msg_timestamp FROM message_records),
parsed AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(regexp_replace(j->>'sender', '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS sender_id,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(j->>'receiver', '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS receiver_id,
         CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN j->>'message' END AS msg_text,
         msg_timestamp
  FROM p WHERE json_type(j) = 'OBJECT'),
kept AS (SELECT * FROM parsed WHERE sender_id IS NOT NULL AND receiver_id IS NOT NULL AND msg_text IS NOT NULL),
x AS (SELECT 1)
SELECT sender_id, receiver_id, msg_text, msg_timestamp FROM kept
