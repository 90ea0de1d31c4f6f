WITH h AS (
  SELECT country_region FROM case_reports WHERE fips IS NOT NULL
  GROUP BY country_region ORDER BY count(*) DESC, country_region LIMIT 1)
SELECT count(*) AS total_rows, count(DISTINCT country_region) AS distinct_countries,
       min(date) AS earliest_date, max(date) AS latest_date,
       count(*) FILTER (WHERE country_region IS NULL) AS null_country_rows,
       count(*) FILTER (WHERE cases < 0) AS negative_case_rows,
       count(*) FILTER (WHERE country_region = (SELECT country_region FROM h) AND fips IS NULL) AS hot_rows_missing_fips
FROM case_reports
