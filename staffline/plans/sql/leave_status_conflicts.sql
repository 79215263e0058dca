-- Keys with two or more statuses (NULL counting as one) in one day's files, and the status kept.
WITH runs AS (
  SELECT CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS run_day,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS emp_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
         status
  FROM leave_feed
  WHERE (file_time AT TIME ZONE 'UTC') <= CAST(file_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 HOUR
    AND CAST(file_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
ranked AS (
  SELECT run_day, emp_id, date, status,
         row_number() OVER (PARTITION BY run_day, emp_id, date
                            ORDER BY CASE WHEN status = 'ACTIVE' THEN 0 WHEN status = 'CANCELLED' THEN 1 ELSE 2 END,
                                     status ASC NULLS LAST) AS rn
  FROM runs WHERE date IS NOT NULL),
g AS (
  SELECT run_day, emp_id, date, count(*) AS rows,
         count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS n_status,
         list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses,
         max(CASE WHEN rn = 1 THEN status END) AS first_status
  FROM ranked
  GROUP BY run_day, emp_id, date)
SELECT run_day, emp_id, date, coalesce(statuses, []) AS statuses, rows,
       CASE WHEN date >= make_date(year(run_day), 1, 1) THEN first_status END AS kept
FROM g WHERE n_status >= 2
