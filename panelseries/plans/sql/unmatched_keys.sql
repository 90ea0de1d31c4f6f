SELECT DISTINCT country_region AS unmatched_vaccination_country FROM vaccination_reports v
WHERE NOT EXISTS (SELECT 1 FROM case_reports c WHERE c.country_region = v.country_region)
