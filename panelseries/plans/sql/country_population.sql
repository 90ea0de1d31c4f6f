WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date),
pop AS (
  SELECT g.geo_id, g.iso_alpha2, l.value AS population_total
  FROM geo_index g JOIN (
    SELECT geo_id, value FROM (
      SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY date DESC) AS rn
      FROM indicator_series WHERE variable = 'IDS_SP.POP.TOTL') WHERE rn = 1) l
  ON l.geo_id = g.geo_id WHERE g.level = 'Country')
SELECT geo_id, iso_alpha2, population_total FROM pop
