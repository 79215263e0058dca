-- Landing rows of the daily employee loads that break the table's rules.
WITH runs AS (
  SELECT *, CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS run_day
  FROM staff_feed
  WHERE (file_time AT TIME ZONE 'UTC') <= CAST(file_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 HOUR
    AND CAST(file_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
t AS (
  SELECT file_name, name, age, emp_id, run_day AS processed_date,
         list_filter([CASE WHEN name IS NULL THEN 'name_null' END,
                      CASE WHEN length(name) > 100 THEN 'name_too_long' END,
                      CASE WHEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) IS NULL THEN 'age_null' END,
                      CASE WHEN TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) IS NULL THEN 'emp_id_null' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM runs)
SELECT * FROM t WHERE len(reasons) > 0
