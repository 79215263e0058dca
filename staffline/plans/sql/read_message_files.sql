-- One row per object of each outbox file's JSON array, with its 0-based position.
WITH a AS (
  SELECT file_name, from_json(body, '[{"sender": "VARCHAR", "receiver": "VARCHAR", "message": "VARCHAR"}]') AS arr
  FROM outbox_files),
e AS (SELECT file_name, unnest(range(len(arr))) AS i, arr FROM a)
SELECT file_name, CAST(i AS INTEGER) AS position, arr[i + 1].sender AS sender, arr[i + 1].receiver AS receiver,
       arr[i + 1].message AS message
FROM e
