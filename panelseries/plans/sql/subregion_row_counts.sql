WITH h AS (
  SELECT country_region FROM case_reports WHERE fips IS NOT NULL
  GROUP BY country_region ORDER BY count(*) DESC, country_region LIMIT 1)
SELECT province_state, count(*) AS row_count FROM case_reports
WHERE country_region = (SELECT country_region FROM h) AND case_type = 'Confirmed'
GROUP BY province_state ORDER BY row_count DESC, province_state ASC NULLS FIRST LIMIT 10
