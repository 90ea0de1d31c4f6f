WITH daily AS (
  SELECT country_region, date, sum(cases) AS day_cases FROM case_reports
  WHERE case_type = 'Confirmed' GROUP BY country_region, date),
monthly AS (
  SELECT country_region, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(max(day_cases) AS BIGINT) AS cumulative_cases
  FROM daily GROUP BY country_region, CAST(date_trunc('month', date) AS DATE))
SELECT * FROM monthly
