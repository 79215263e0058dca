-- Remaining 2024 leave per employee: the latest upload's quota (highest within it) minus active days taken.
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
q AS (
  SELECT * FROM (
    SELECT file_time,
           TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS emp_id,
           TRY_CAST(NULLIF(regexp_extract(regexp_replace(leave_quota, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS leave_quota,
           TRY_CAST(NULLIF(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS year
    FROM quota_feed)
  WHERE emp_id IS NOT NULL AND leave_quota IS NOT NULL AND year IS NOT NULL),
taken AS (
  SELECT emp_id, count(*) AS total_leaves_taken FROM live
  WHERE status = 'ACTIVE' AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY emp_id),
latest AS (
  SELECT emp_id, leave_quota FROM (
    SELECT emp_id, leave_quota,
           row_number() OVER (PARTITION BY emp_id ORDER BY file_time DESC, leave_quota DESC) AS k
    FROM q WHERE year = 2024)
  WHERE k = 1)
SELECT l.emp_id, l.leave_quota, CAST(coalesce(t.total_leaves_taken, 0) AS BIGINT) AS taken,
       CAST(l.leave_quota - coalesce(t.total_leaves_taken, 0) AS BIGINT) AS remaining
FROM latest l LEFT JOIN taken t ON l.emp_id = t.emp_id
