WITH c AS (
  SELECT country_region, case_type, date, CAST(sum(cases) AS BIGINT) AS c FROM case_reports
  GROUP BY country_region, case_type, date),
l AS (SELECT *, lag(c) OVER (PARTITION BY country_region, case_type ORDER BY date) AS p FROM c)
SELECT country_region, case_type, date, p AS prev_day_cases, c AS current_day_cases FROM l WHERE c < p
