WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date)
SELECT country_region, case_type, date, total_cases AS cases, new_cases,
       avg(new_cases) OVER (PARTITION BY country_region, case_type ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM n
