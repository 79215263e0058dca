-- Working days of the year for each run date 2024-01-01..2024-06-30.
WITH hol AS (
  SELECT d FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d FROM holiday_feed)
  WHERE d IS NOT NULL),
days AS (SELECT CAST(x AS DATE) AS as_of FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) g(x)),
y AS (
  SELECT as_of,
         CAST(make_date(year(as_of) + 1, 1, 1) - make_date(year(as_of), 1, 1) AS INTEGER) AS days_in_year,
         CAST((SELECT count(*) FROM generate_series(CAST(make_date(year(as_of), 1, 1) AS TIMESTAMP),
                                                    CAST(make_date(year(as_of), 12, 31) AS TIMESTAMP), INTERVAL 1 DAY) g(x)
               WHERE isodow(x) >= 6) AS INTEGER) AS weekend_days,
         CAST((SELECT count(*) FROM hol WHERE d > as_of AND isodow(d) <= 5) AS BIGINT) AS upcoming_holidays
  FROM days)
SELECT as_of, days_in_year, weekend_days, upcoming_holidays,
       CAST(days_in_year - weekend_days - upcoming_holidays AS BIGINT) AS working_days
FROM y
