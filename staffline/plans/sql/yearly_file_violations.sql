-- Quota and holiday lines breaking the target tables' rules, with reasons in a fixed order.
WITH q AS (
  SELECT file_name,
         concat_ws(',', coalesce(emp_id, ''), coalesce(leave_quota, ''), coalesce(year, '')) AS line,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS e,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(leave_quota, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS lq,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS y
  FROM quota_feed),
h AS (
  SELECT file_name,
         concat_ws(',', coalesce(reason, ''), coalesce(date, '')) AS line,
         reason,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d
  FROM holiday_feed),
r AS (
  SELECT 'quota' AS source, file_name, line,
         list_filter([CASE WHEN e IS NULL THEN 'emp_id_null' END,
                      CASE WHEN lq IS NULL THEN 'leave_quota_null' END,
                      CASE WHEN y IS NULL THEN 'year_null' END], lambda x: x IS NOT NULL) AS reasons
  FROM q
  UNION ALL
  SELECT 'holiday', file_name, line,
         list_filter([CASE WHEN reason IS NULL THEN 'reason_null' END,
                      CASE WHEN length(reason) > 50 THEN 'reason_too_long' END,
                      CASE WHEN d IS NULL THEN 'date_null' END], lambda x: x IS NOT NULL)
  FROM h)
SELECT source, file_name, line, reasons FROM r WHERE len(reasons) > 0
