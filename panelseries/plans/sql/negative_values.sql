SELECT case_type, count(*) AS negative_rows, min(cases) AS most_negative_value
FROM case_reports WHERE cases < 0 GROUP BY case_type
