WITH h AS (
  SELECT country_region FROM case_reports WHERE fips IS NOT NULL
  GROUP BY country_region ORDER BY count(*) DESC, country_region LIMIT 1)
(SELECT 'case_reports' AS source, fips FROM (
   SELECT DISTINCT fips FROM case_reports WHERE fips IS NOT NULL AND country_region = (SELECT country_region FROM h))
 ORDER BY fips LIMIT 10)
UNION ALL
(SELECT 'county_demographics' AS source, fips FROM (
   SELECT DISTINCT fips FROM county_demographics WHERE fips IS NOT NULL) ORDER BY fips LIMIT 10)
