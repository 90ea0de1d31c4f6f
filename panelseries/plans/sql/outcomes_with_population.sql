WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date),
outcomes AS (
  SELECT country_region,
         max(CASE WHEN case_type = 'Confirmed' THEN iso3166_1 END) AS iso3166_1,
         max(CASE WHEN case_type = 'Confirmed' THEN total_cases END) AS total_cases,
         max(CASE WHEN case_type = 'Confirmed' THEN new_cases END) AS peak_new_cases,
         max(CASE WHEN case_type = 'Deaths' THEN total_cases END) AS total_deaths
  FROM n GROUP BY country_region HAVING count(*) FILTER (WHERE case_type = 'Confirmed') > 0),
pop AS (
  SELECT g.geo_id, g.iso_alpha2, l.value AS population_total
  FROM geo_index g JOIN (
    SELECT geo_id, value FROM (
      SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY date DESC) AS rn
      FROM indicator_series WHERE variable = 'IDS_SP.POP.TOTL') WHERE rn = 1) l
  ON l.geo_id = g.geo_id WHERE g.level = 'Country'),
owp AS (
  SELECT o.*, p.population_total FROM outcomes o JOIN pop p ON o.iso3166_1 = p.iso_alpha2
  WHERE p.population_total > 0)
SELECT country_region, iso3166_1, total_cases, peak_new_cases, total_deaths, population_total FROM owp
