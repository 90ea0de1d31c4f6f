SELECT country_region, province_state, fips, date, case_type, count(*) AS dup_count
FROM case_reports GROUP BY country_region, province_state, fips, date, case_type HAVING count(*) > 1
