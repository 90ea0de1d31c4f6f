SELECT case_type, count(*) AS total_rows, count(province_state) AS rows_with_province,
       count(*) - count(province_state) AS rows_without_province
FROM case_reports GROUP BY case_type
