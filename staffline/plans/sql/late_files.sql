-- Daily-feed files modified outside the 00:00-07:00 UTC window of their own day.
WITH f AS (
  SELECT 'staff_feed' AS feed, file_name, file_time FROM staff_feed
  UNION ALL SELECT 'period_feed', file_name, file_time FROM period_feed
  UNION ALL SELECT 'leave_feed', file_name, file_time FROM leave_feed)
SELECT feed, file_name, file_time, CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS file_date, count(*) AS row_count
FROM f
WHERE (file_time AT TIME ZONE 'UTC') > CAST(file_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 HOUR
GROUP BY feed, file_name, file_time
