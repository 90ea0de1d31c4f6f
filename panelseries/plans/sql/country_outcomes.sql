WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date),
outcomes AS (
  SELECT country_region,
         max(CASE WHEN case_type = 'Confirmed' THEN iso3166_1 END) AS iso3166_1,
         max(CASE WHEN case_type = 'Confirmed' THEN total_cases END) AS total_cases,
         max(CASE WHEN case_type = 'Confirmed' THEN new_cases END) AS peak_new_cases,
         max(CASE WHEN case_type = 'Deaths' THEN total_cases END) AS total_deaths
  FROM n GROUP BY country_region HAVING count(*) FILTER (WHERE case_type = 'Confirmed') > 0)
SELECT * FROM outcomes
