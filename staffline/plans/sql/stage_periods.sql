-- Daily staging batches of period files: typed, one row per (day, emp_id, start, end) with the
-- top salary (NULL last), ties by designation (NULL last); status from the end date.
WITH runs AS (
  SELECT *, CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS run_day
  FROM period_feed
  WHERE (file_time AT TIME ZONE 'UTC') <= CAST(file_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 HOUR
    AND CAST(file_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
n AS (
  SELECT run_day, designation,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS emp_id,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS s,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS e,
         TRY_CAST(regexp_replace(salary, '^\s+|\s+$', '', 'g') AS DECIMAL(10,0)) AS salary
  FROM runs),
t AS (
  SELECT run_day, designation, emp_id, salary,
         NULLIF(DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER), DATE '1970-01-01') AS start_date,
         NULLIF(DATE '1970-01-01' + CAST(floor(e / 86400) AS INTEGER), DATE '1970-01-01') AS end_date
  FROM n),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_day, emp_id, start_date, end_date
                               ORDER BY salary DESC NULLS LAST, designation ASC NULLS LAST) AS rn
  FROM t)
SELECT emp_id, designation, start_date, end_date, salary,
       CASE WHEN end_date IS NULL THEN 'ACTIVE' ELSE 'INACTIVE' END AS status,
       run_day AS processed_date
FROM r WHERE rn = 1
