-- Employees whose distinct active live leave dates exceed 8% of 2024's working days as of 2024-06-30.
WITH runs AS (
  SELECT CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS run_day,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS emp_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
         status
  FROM leave_feed
  WHERE (file_time AT TIME ZONE 'UTC') <= CAST(file_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 HOUR
    AND CAST(file_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
cur AS (
  SELECT *, row_number() OVER (PARTITION BY run_day, emp_id, date
                               ORDER BY CASE WHEN status = 'ACTIVE' THEN 0 WHEN status = 'CANCELLED' THEN 1 ELSE 2 END,
                                        status ASC NULLS LAST) AS rn
  FROM runs WHERE date >= make_date(year(run_day), 1, 1)),
live AS (SELECT emp_id, date, status FROM cur WHERE rn = 1 AND date >= DATE '2024-01-01'),
hol AS (
  SELECT d FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d FROM holiday_feed)
  WHERE d IS NOT NULL),
wd AS (
  SELECT 366
         - (SELECT count(*) FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(x) WHERE isodow(x) >= 6)
         - (SELECT count(*) FROM hol WHERE d > DATE '2024-06-30' AND isodow(d) <= 5) AS w)
SELECT emp_id, CAST(count(DISTINCT date) AS INTEGER) AS upcoming_leaves
FROM live WHERE status = 'ACTIVE'
GROUP BY emp_id
HAVING count(DISTINCT date) > 0.08 * (SELECT w FROM wd)
