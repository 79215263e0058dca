-- Every quota line typed with lenient integers.
SELECT file_name,
       file_time,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(emp_id, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS BIGINT) AS emp_id,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(leave_quota, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS leave_quota,
       TRY_CAST(NULLIF(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS year
FROM quota_feed
