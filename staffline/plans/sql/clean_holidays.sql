-- Every holiday line typed, with a Monday-to-Friday flag.
WITH t AS (
  SELECT file_name, file_time, reason,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d
  FROM holiday_feed)
SELECT file_name, file_time, reason, d AS date, isodow(d) <= 5 AS weekday FROM t
