SELECT country_region, max(iso3166_1) AS iso3166_1, date,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(difference) AS BIGINT) AS new_cases
FROM case_reports WHERE case_type = 'Confirmed' GROUP BY country_region, date
