SELECT query_id, bytes_scanned, total_elapsed_time AS elapsed_ms,
       substring(query_text, 1, 60) AS query_start, start_time
FROM query_history
WHERE contains(lower(query_text), 'national_daily_cases')
   OR (contains(lower(query_text), 'group by') AND contains(lower(query_text), 'case_reports'))
ORDER BY start_time DESC, query_id LIMIT 10
