SELECT 'case_reports' AS table_name, count(*) AS row_count FROM case_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, count(*) AS row_count FROM vaccination_reports
UNION ALL
SELECT 'geo_index' AS table_name, count(*) AS row_count FROM geo_index
UNION ALL
SELECT 'indicator_series' AS table_name, count(*) AS row_count FROM indicator_series
UNION ALL
SELECT 'county_demographics' AS table_name, count(*) AS row_count FROM county_demographics
UNION ALL
SELECT 'annotation_docs' AS table_name, count(*) AS row_count FROM annotation_docs
UNION ALL
SELECT 'annotation_submissions' AS table_name, count(*) AS row_count FROM annotation_submissions
UNION ALL
SELECT 'source_docs' AS table_name, count(*) AS row_count FROM source_docs
UNION ALL
SELECT 'source_submissions' AS table_name, count(*) AS row_count FROM source_submissions
UNION ALL
SELECT 'query_history' AS table_name, count(*) AS row_count FROM query_history
