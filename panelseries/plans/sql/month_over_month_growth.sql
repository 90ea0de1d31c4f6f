WITH daily AS (
  SELECT country_region, date, sum(cases) AS day_cases FROM case_reports
  WHERE case_type = 'Confirmed' GROUP BY country_region, date),
monthly AS (
  SELECT country_region, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(max(day_cases) AS BIGINT) AS cumulative_cases
  FROM daily GROUP BY country_region, CAST(date_trunc('month', date) AS DATE)),
g AS (SELECT *, lag(cumulative_cases) OVER (PARTITION BY country_region ORDER BY month) AS prev_month_cases FROM monthly)
SELECT country_region, month, cumulative_cases, prev_month_cases,
       CASE WHEN prev_month_cases IS NULL OR prev_month_cases = 0 OR cumulative_cases IS NULL THEN NULL
            ELSE sign((cumulative_cases - prev_month_cases)) * sign(prev_month_cases) * ((2 * abs(CAST((cumulative_cases - prev_month_cases) AS HUGEINT)) * 10000 + abs(prev_month_cases)) // (2 * abs(CAST(prev_month_cases AS HUGEINT)))) / 100.0 END AS mom_growth_pct
FROM g
