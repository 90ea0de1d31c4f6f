WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date), c AS (SELECT * FROM n WHERE case_type = 'Confirmed'),
b AS (SELECT country_region, min(date) AS lo, max(date) AS hi FROM c GROUP BY country_region),
cal AS (SELECT country_region, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT cal.country_region, cal.date, CAST(greatest(coalesce(c.new_cases, 0), 0) AS BIGINT) AS new_cases
FROM cal LEFT JOIN c ON c.country_region IS NOT DISTINCT FROM cal.country_region AND c.date = cal.date
