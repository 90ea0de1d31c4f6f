WITH h AS (
  SELECT country_region FROM case_reports WHERE fips IS NOT NULL
  GROUP BY country_region ORDER BY count(*) DESC, country_region LIMIT 1)
SELECT count(*) AS matched_rows FROM case_reports c JOIN county_demographics d ON c.fips = d.fips
WHERE c.country_region = (SELECT country_region FROM h)
