SELECT case_type, count(*) AS row_count FROM case_reports GROUP BY case_type
