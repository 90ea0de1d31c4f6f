WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date), d AS (
SELECT country_region, date,
       total_cases - lag(total_cases) OVER (PARTITION BY country_region ORDER BY date) AS v
FROM n WHERE case_type = 'Confirmed'), p AS (
SELECT country_region, date AS peak_date, v AS peak_new_cases,
       row_number() OVER (PARTITION BY country_region ORDER BY v DESC, date) AS rn
FROM d WHERE v IS NOT NULL)
SELECT country_region, peak_date, peak_new_cases FROM p WHERE rn = 1
ORDER BY peak_new_cases DESC, country_region LIMIT 20
