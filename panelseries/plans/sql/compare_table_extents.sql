SELECT 'case_reports' AS table_name, count(*) AS row_count, min(date) AS earliest_date, max(date) AS latest_date FROM case_reports
UNION ALL
SELECT 'vaccination_reports' AS table_name, count(*) AS row_count, min(date) AS earliest_date, max(date) AS latest_date FROM vaccination_reports
UNION ALL
SELECT 'indicator_series' AS table_name, count(*) AS row_count, min(date) AS earliest_date, max(date) AS latest_date FROM indicator_series
UNION ALL
SELECT 'annotation_docs' AS table_name, count(*) AS row_count, min(date) AS earliest_date, max(date) AS latest_date FROM annotation_docs
UNION ALL
SELECT 'query_history' AS table_name, count(*) AS row_count, min(CAST(timezone('UTC', start_time) AS DATE)) AS earliest_date, max(CAST(timezone('UTC', start_time) AS DATE)) AS latest_date FROM query_history
