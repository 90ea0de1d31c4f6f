WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY country_region, province_state, fips, date, case_type
    ORDER BY last_updated DESC, cases DESC NULLS LAST, difference DESC NULLS LAST, iso3166_1 DESC NULLS LAST) AS rn
  FROM case_reports),
levels AS (
  SELECT *, fips IS NOT NULL AS county, province_state IS NOT NULL OR fips IS NOT NULL AS local,
         max(CASE WHEN fips IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY country_region, case_type, date, province_state) AS has_county,
         max(CASE WHEN province_state IS NOT NULL OR fips IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY country_region, case_type, date) AS has_local
  FROM ranked WHERE rn = 1),
chosen AS (
  SELECT *, CASE WHEN local THEN county OR has_county = 0 ELSE has_local = 0 END AS used FROM levels)
SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
       CAST(sum(CASE WHEN used THEN cases END) AS BIGINT) AS total_cases,
       CAST(sum(CASE WHEN used THEN difference END) AS BIGINT) AS new_cases,
       CAST(sum(CASE WHEN used THEN 0 ELSE 1 END) AS BIGINT) AS rows_left_out,
       CAST(sum(CASE WHEN used THEN 0 ELSE coalesce(cases, 0) END) AS BIGINT) AS cases_left_out
FROM chosen GROUP BY country_region, case_type, date
