-- Rows of the newest quota file (latest file_time, then smallest name) with no NULL field.
WITH newest AS (SELECT file_name FROM quota_feed ORDER BY file_time DESC, file_name ASC LIMIT 1),
t AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS emp_id,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(leave_quota, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS leave_quota,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS year
  FROM quota_feed WHERE file_name = (SELECT file_name FROM newest))
SELECT * FROM t WHERE emp_id IS NOT NULL AND leave_quota IS NOT NULL AND year IS NOT NULL
