WITH s AS (
  SELECT country_region, case_type, min(date) AS first_date, max(date) AS last_date,
         count(DISTINCT date) AS actual_reporting_days
  FROM case_reports GROUP BY country_region, case_type)
SELECT country_region, case_type, first_date, last_date, actual_reporting_days,
       CAST(last_date - first_date + 1 AS BIGINT) AS expected_reporting_days,
       CAST(last_date - first_date + 1 AS BIGINT) - actual_reporting_days AS missing_days
FROM s WHERE CAST(last_date - first_date + 1 AS BIGINT) - actual_reporting_days > 0
