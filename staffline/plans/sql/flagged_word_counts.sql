-- Per flag word: messages having it as a token (once per message) and distinct senders.
WITH p AS (
  SELECT try(json(decode(value))) AS j, "timestamp" AS msg_timestamp FROM message_records),
parsed AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(regexp_replace(j->>'sender', '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS sender_id,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(j->>'receiver', '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS receiver_id,
         CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN j->>'message' END AS msg_text,
         msg_timestamp
  FROM p WHERE json_type(j) = 'OBJECT'),
kept AS (SELECT * FROM parsed WHERE sender_id IS NOT NULL AND receiver_id IS NOT NULL AND msg_text IS NOT NULL),
marked AS (SELECT DISTINCT unnest(from_json(body, '["VARCHAR"]')) AS word FROM word_lists WHERE list_name = 'marked'),
vocab AS (SELECT DISTINCT unnest(from_json(body, '["VARCHAR"]')) AS word FROM word_lists WHERE list_name = 'vocab'),
fw AS (SELECT word FROM marked WHERE word IS NOT NULL INTERSECT SELECT word FROM vocab),
moderated AS (
  SELECT sender_id, receiver_id, msg_text,
         coalesce(list_has_any(regexp_split_to_array(msg_text, '[\s\x0b\x1c-\x1f\x85\p{Z}]+'), (SELECT list(word) FROM fw)), false) AS is_flagged,
         msg_timestamp
  FROM kept),
hits AS (
  SELECT sender_id, unnest(list_distinct(regexp_split_to_array(msg_text, '[\s\x0b\x1c-\x1f\x85\p{Z}]+'))) AS word
  FROM moderated WHERE is_flagged),
u AS (SELECT word, count(*) AS messages, count(DISTINCT sender_id) AS senders FROM hits WHERE word IN (SELECT word FROM fw) GROUP BY word)
SELECT fw.word, coalesce(u.messages, 0) AS messages, coalesce(u.senders, 0) AS senders
FROM fw LEFT JOIN u ON fw.word = u.word
