WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date), lc AS (SELECT country_region, max(iso3166_1) AS iso3166_1 FROM n GROUP BY country_region)
SELECT s.submission_id, s.country_region, CASE WHEN lc.country_region IS NULL THEN '' ELSE lc.iso3166_1 END AS iso3166_1
FROM annotation_submissions s LEFT JOIN lc ON lc.country_region = s.country_region WHERE s.channel = 'form'
