WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date), s AS (
SELECT country_region, date, new_cases,
       avg(new_cases) OVER (PARTITION BY country_region ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS smoothed_new_cases
FROM n WHERE case_type = 'Confirmed'),
l AS (SELECT *, lag(smoothed_new_cases, 3) OVER (PARTITION BY country_region ORDER BY date) AS e FROM s)
SELECT country_region, date, new_cases, smoothed_new_cases, smoothed_new_cases > e AS is_up, smoothed_new_cases < e AS is_down FROM l
