WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date)
SELECT c.country_region, c.date, c.total_cases AS cases_confirmed, d.total_cases AS cases_deaths,
       d.total_cases / c.total_cases * 100 AS cfr_percent
FROM n c JOIN n d ON c.country_region = d.country_region AND c.date = d.date
WHERE c.case_type = 'Confirmed' AND d.case_type = 'Deaths' AND c.total_cases > 0
