WITH n AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, case_type, date,
         CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports GROUP BY country_region, case_type, date), w AS (
SELECT * FROM n WHERE date BETWEEN (SELECT max(date) FROM n) - INTERVAL 90 DAY AND (SELECT max(date) FROM n)),
c AS (SELECT * FROM w WHERE case_type = 'Confirmed'),
d AS (SELECT * FROM w WHERE case_type = 'Deaths'),
v AS (SELECT country_region, date, max(people_fully_vaccinated_per_hundred) AS people_fully_vaccinated_per_hundred
      FROM vaccination_reports GROUP BY country_region, date)
SELECT c.country_region, c.date, c.total_cases AS cases, c.new_cases,
       avg(c.new_cases) OVER (PARTITION BY c.country_region ORDER BY c.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg,
       CASE WHEN c.total_cases > 0 THEN d.total_cases / c.total_cases * 100 END AS fatality_rate_percent,
       v.people_fully_vaccinated_per_hundred
FROM c LEFT JOIN d ON d.country_region = c.country_region AND d.date = c.date
LEFT JOIN v ON v.country_region = c.country_region AND v.date = c.date
