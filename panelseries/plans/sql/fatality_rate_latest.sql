WITH c AS (
  SELECT country_region, CAST(sum(cases) AS BIGINT) AS confirmed FROM case_reports
  WHERE case_type = 'Confirmed' AND date = (SELECT max(date) FROM case_reports) GROUP BY country_region),
d AS (
  SELECT country_region, CAST(sum(cases) AS BIGINT) AS deaths FROM case_reports
  WHERE case_type = 'Deaths' AND date = (SELECT max(date) FROM case_reports) GROUP BY country_region)
SELECT c.country_region, c.confirmed, d.deaths,
       sign(d.deaths) * sign(c.confirmed) * ((2 * abs(CAST(d.deaths AS HUGEINT)) * 10000 + abs(c.confirmed)) // (2 * abs(CAST(c.confirmed AS HUGEINT)))) / 100.0 AS case_fatality_rate_pct
FROM c JOIN d ON c.country_region = d.country_region WHERE c.confirmed > 0
ORDER BY case_fatality_rate_pct DESC NULLS LAST, c.country_region LIMIT 20
