SELECT country_region, CAST(sum(cases) AS BIGINT) AS total_confirmed FROM case_reports
WHERE case_type = 'Confirmed' AND date = (SELECT max(date) FROM case_reports)
GROUP BY country_region ORDER BY total_confirmed DESC NULLS LAST, country_region LIMIT 20
