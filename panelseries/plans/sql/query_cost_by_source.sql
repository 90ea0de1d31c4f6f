SELECT CAST(date_trunc('month', start_time) AS DATE) AS month,
       CASE WHEN contains(lower(query_text), 'national_daily_cases') THEN 'rollup'
            WHEN contains(lower(query_text), 'case_reports') THEN 'raw' ELSE 'other' END AS source,
       count(*) AS queries,
       count(*) FILTER (WHERE execution_status IS DISTINCT FROM 'SUCCESS') AS failed_queries,
       sum(bytes_scanned) FILTER (WHERE execution_status = 'SUCCESS') AS bytes_scanned,
       median(bytes_scanned) FILTER (WHERE execution_status = 'SUCCESS') AS median_bytes,
       median(total_elapsed_time) FILTER (WHERE execution_status = 'SUCCESS') AS median_elapsed_ms
FROM query_history GROUP BY ALL
