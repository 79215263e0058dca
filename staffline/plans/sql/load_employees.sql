-- Employee table after the daily runs of 2024-01-01..2024-06-30: rows of files modified
-- 00:00-07:00 UTC of their own day, typed, rows breaking a rule left out.
WITH runs AS (
  SELECT *, CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS run_day
  FROM staff_feed
  WHERE (file_time AT TIME ZONE 'UTC') <= CAST(file_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 HOUR
    AND CAST(file_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
t AS (
  SELECT name,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS age,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS emp_id,
         run_day AS processed_date
  FROM runs)
SELECT name, age, emp_id, processed_date FROM t
WHERE name IS NOT NULL AND length(name) <= 100 AND age IS NOT NULL AND emp_id IS NOT NULL
