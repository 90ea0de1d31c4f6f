WITH top AS (
  SELECT country_region FROM case_reports WHERE fips IS NOT NULL
  GROUP BY country_region ORDER BY count(*) DESC, country_region LIMIT 1
), totals AS (
  SELECT CASE WHEN length(fips) < 5 THEN lpad(fips, 5, '0') ELSE fips END AS fips,
         max(cases) FILTER (WHERE case_type = 'Confirmed') AS total_cases,
         max(cases) FILTER (WHERE case_type = 'Deaths') AS total_deaths
  FROM case_reports JOIN top USING (country_region) WHERE fips IS NOT NULL GROUP BY 1
)
SELECT t.fips, county_name, state_name, total_population, total_cases, total_deaths,
       CASE WHEN total_population > 0 THEN total_cases / total_population * 100000 END AS cases_per_100k,
       CASE WHEN total_population > 0 THEN total_deaths / total_population * 100000 END AS deaths_per_100k
FROM totals t LEFT JOIN county_demographics d
  ON t.fips = CASE WHEN length(d.fips) < 5 THEN lpad(d.fips, 5, '0') ELSE d.fips END
