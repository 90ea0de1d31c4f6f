WITH h AS (
  SELECT country_region FROM case_reports WHERE fips IS NOT NULL
  GROUP BY country_region ORDER BY count(*) DESC, country_region LIMIT 1),
l AS (SELECT fips FROM case_reports WHERE country_region = (SELECT country_region FROM h)),
fix AS (SELECT CASE WHEN regexp_full_match(trim(fips), '[0-9]{1,4}') THEN lpad(trim(fips), 5, '0') ELSE trim(fips) END AS f,
               fips FROM l),
dem AS (SELECT fips, CASE WHEN regexp_full_match(trim(fips), '[0-9]{1,4}') THEN lpad(trim(fips), 5, '0') ELSE trim(fips) END AS f
        FROM county_demographics)
SELECT (SELECT count(*) FROM l JOIN county_demographics d ON l.fips = d.fips) AS matched_rows_exact,
       (SELECT count(*) FROM fix JOIN dem ON fix.f = dem.f) AS matched_rows_repaired
