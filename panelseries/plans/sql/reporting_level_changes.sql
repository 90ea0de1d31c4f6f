WITH days AS (
  SELECT country_region, case_type, date, count(*) AS n, bool_or(fips IS NOT NULL) AS has_county,
         bool_or(fips IS NULL AND province_state IS NOT NULL) AS has_province,
         bool_or(fips IS NULL AND province_state IS NULL) AS has_national
  FROM case_reports GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY country_region, case_type ORDER BY date)
          - row_number() OVER (PARTITION BY country_region, case_type, has_county, has_province, has_national
                               ORDER BY date) AS run
  FROM days
)
SELECT country_region, case_type, min(date) AS period_start, max(date) AS period_end,
       count(*) AS reported_dates, has_county, has_province, has_national, sum(n) AS report_rows
FROM numbered GROUP BY country_region, case_type, has_county, has_province, has_national, run
