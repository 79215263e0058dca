-- Per daily feed and run day, the files modified in that day's 00:00-07:00 UTC window.
WITH f AS (
  SELECT 'staff_feed' AS feed, file_name, file_time FROM staff_feed
  UNION ALL SELECT 'period_feed', file_name, file_time FROM period_feed
  UNION ALL SELECT 'leave_feed', file_name, file_time FROM leave_feed)
SELECT feed, file_name, file_time, CAST(file_time AT TIME ZONE 'UTC' AS DATE) AS run_day, count(*) AS row_count
FROM f
WHERE (file_time AT TIME ZONE 'UTC') <= CAST(file_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 7 HOUR
  AND CAST(file_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY feed, file_name, file_time
