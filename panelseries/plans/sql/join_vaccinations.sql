WITH base AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, date,
         CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports WHERE case_type = 'Confirmed' GROUP BY country_region, date)
SELECT b.country_region, b.iso3166_1, b.date, b.cases, b.new_cases, v.people_fully_vaccinated_per_hundred
FROM base b LEFT JOIN vaccination_reports v ON v.country_region = b.country_region AND v.date = b.date
