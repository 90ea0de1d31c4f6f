WITH h AS (
  SELECT country_region FROM case_reports WHERE fips IS NOT NULL
  GROUP BY country_region ORDER BY count(*) DESC, country_region LIMIT 1)
SELECT title, description, url, related_countries, date_range, added_by, added_at
FROM source_docs WHERE coalesce(list_contains(related_countries, (SELECT country_region FROM h)), false)
