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
  WHERE p.population_total > 0),
feat AS (
  SELECT country_region, iso3166_1,
         CASE WHEN population_total <> 0 THEN total_cases / population_total * 100000 END AS cases_per_100k,
         CASE WHEN population_total <> 0 THEN peak_new_cases / population_total * 100000 END AS peak_new_cases_per_100k,
         CASE WHEN total_cases <> 0 THEN coalesce(total_deaths, 0) / total_cases * 100 END AS cfr_percent
  FROM owp),
f AS (SELECT * FROM feat WHERE cases_per_100k IS NOT NULL AND peak_new_cases_per_100k IS NOT NULL AND cfr_percent IS NOT NULL),
s AS (SELECT avg(cases_per_100k) AS m0, stddev_pop(cases_per_100k) AS sd0, avg(peak_new_cases_per_100k) AS m1, stddev_pop(peak_new_cases_per_100k) AS sd1, avg(cfr_percent) AS m2, stddev_pop(cfr_percent) AS sd2 FROM f)
SELECT f.country_region, f.iso3166_1, CASE WHEN s.sd0 = 0 THEN 0.0 ELSE (f.cases_per_100k - s.m0) / s.sd0 END AS z_cases_per_100k, CASE WHEN s.sd1 = 0 THEN 0.0 ELSE (f.peak_new_cases_per_100k - s.m1) / s.sd1 END AS z_peak_new_cases_per_100k, CASE WHEN s.sd2 = 0 THEN 0.0 ELSE (f.cfr_percent - s.m2) / s.sd2 END AS z_cfr_percent FROM f, s
