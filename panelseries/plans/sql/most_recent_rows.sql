WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date), d AS (
SELECT country_region, case_type, date,
       total_cases - lag(total_cases) OVER (PARTITION BY country_region, case_type ORDER BY date) AS daily_new_cases
FROM n), r AS (
SELECT country_region, case_type, date, daily_new_cases,
       avg(daily_new_cases) OVER (PARTITION BY country_region, case_type ORDER BY date
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_cases_7day_avg
FROM d)
SELECT country_region, case_type, date, daily_new_cases, new_cases_7day_avg FROM (
  SELECT *, row_number() OVER (PARTITION BY country_region, case_type ORDER BY date DESC) AS rn FROM r)
WHERE rn <= 30
