-- Every leave line typed: lenient integer emp_id, strict ISO date, status unchanged.
SELECT file_name,
       file_time,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS emp_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
       status
FROM leave_feed
