-- Period landing lines of the daily runs that cannot identify a period or break a length rule.
WITH runs AS (
  SELECT *, CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS run_day
  FROM period_feed
  WHERE (file_time AT TIME ZONE 'UTC') <= CAST(file_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 HOUR
    AND CAST(file_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
t AS (
  SELECT file_name, emp_id, designation, start_date, salary, run_day AS processed_date,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS s
  FROM runs),
r AS (
  SELECT file_name, emp_id, designation, start_date, salary, processed_date,
         list_filter([CASE WHEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) IS NULL THEN 'emp_id_null' END,
                      CASE WHEN length(designation) > 255 THEN 'designation_too_long' END,
                      CASE WHEN s IS NULL OR floor(s / 86400) = 0 THEN 'start_date_null' END,
                      CASE WHEN TRY_CAST(regexp_replace(salary, '^\s+|\s+$', '', 'g') AS DECIMAL(10,0)) IS NULL THEN 'salary_null' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM t)
SELECT * FROM r WHERE len(reasons) > 0
