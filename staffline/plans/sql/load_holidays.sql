-- Rows of the newest holiday file with a reason of at most 50 characters and a valid date.
WITH newest AS (SELECT file_name FROM holiday_feed ORDER BY file_time DESC, file_name ASC LIMIT 1),
t AS (
  SELECT reason, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date
  FROM holiday_feed WHERE file_name = (SELECT file_name FROM newest))
SELECT * FROM t WHERE reason IS NOT NULL AND length(reason) <= 50 AND date IS NOT NULL
