WITH rows_ AS (
  SELECT *, CAST(last_updated AS DATE) AS load_date,
         min(CAST(last_updated AS DATE)) OVER (PARTITION BY country_region, case_type, date) AS first_load
  FROM case_reports
), days AS (
  SELECT load_date, count(*) AS loaded_rows,
         count(DISTINCT struct_pack(a := country_region, b := case_type, c := date)) AS touched_groups,
         count(DISTINCT struct_pack(a := country_region, b := case_type, c := date))
           FILTER (WHERE first_load = load_date) AS new_groups,
         min(date) AS oldest_date, coalesce(sum(cases), 0) AS cases_added,
         coalesce(sum(difference), 0) AS new_cases_added
  FROM rows_ WHERE load_date IS NOT NULL GROUP BY load_date
)
SELECT *, sum(new_groups) OVER (ORDER BY load_date) AS groups_after,
       sum(cases_added) OVER (ORDER BY load_date) AS cases_after
FROM days
