-- Live and archive leave tables after the daily runs of 2024-01-01..2024-06-30.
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
  FROM runs WHERE date >= make_date(year(run_day), 1, 1))
SELECT emp_id, date, status, CASE WHEN date < DATE '2024-01-01' THEN 'archive' ELSE 'leave' END AS stored_in
FROM cur WHERE rn = 1
UNION ALL
SELECT emp_id, date, status, 'archive' FROM runs WHERE date < make_date(year(run_day), 1, 1)
