SELECT count(DISTINCT country_region) AS vax_countries_matched FROM vaccination_reports
WHERE country_region IN (SELECT country_region FROM case_reports)
