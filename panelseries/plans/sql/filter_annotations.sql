WITH h AS (
  SELECT country_region FROM case_reports WHERE fips IS NOT NULL
  GROUP BY country_region ORDER BY count(*) DESC, country_region LIMIT 1)
SELECT country_region, iso3166_1, date, case_type, author, comment_text, tags, created_at, updated_at
FROM annotation_docs WHERE country_region = (SELECT country_region FROM h) AND case_type = 'Confirmed'
