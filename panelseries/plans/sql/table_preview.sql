SELECT country_region, province_state, fips, date, case_type, cases FROM case_reports
ORDER BY country_region, province_state NULLS FIRST, fips NULLS FIRST, date, case_type, cases NULLS FIRST LIMIT 20
