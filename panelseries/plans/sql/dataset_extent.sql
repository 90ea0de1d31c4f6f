SELECT count(*) AS total_rows, min(date) AS earliest_date, max(date) AS latest_date,
       count(DISTINCT date) AS distinct_dates, count(DISTINCT country_region) AS distinct_countries
FROM case_reports
