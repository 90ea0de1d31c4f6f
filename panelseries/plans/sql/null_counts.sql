SELECT count(*) FILTER (WHERE country_region IS NULL) AS null_country,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE case_type IS NULL) AS null_case_type,
       count(*) FILTER (WHERE cases IS NULL) AS null_cases
FROM case_reports
