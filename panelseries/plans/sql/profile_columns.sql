WITH base AS (
  SELECT country_region, max(iso3166_1) AS iso3166_1, date,
         CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(difference) AS BIGINT) AS new_cases
  FROM case_reports WHERE case_type = 'Confirmed' GROUP BY country_region, date),
latest AS (
  SELECT geo_id, variable, value FROM (
    SELECT *, row_number() OVER (PARTITION BY geo_id, variable ORDER BY date DESC) AS rn
    FROM indicator_series) WHERE rn = 1),
econ AS (
  SELECT g.geo_id, g.iso_alpha2,
         max(CASE WHEN l.variable = 'WDI_NY.GDP.PCAP.PP.KD' THEN l.value END) AS gdp_per_capita_ppp,
         max(CASE WHEN l.variable = 'IDS_SP.POP.TOTL' THEN l.value END) AS population_total
  FROM geo_index g LEFT JOIN latest l ON l.geo_id = g.geo_id
  WHERE g.level = 'Country' GROUP BY g.geo_id, g.iso_alpha2),
enriched AS (
  SELECT b.country_region, b.iso3166_1, b.date, b.cases, b.new_cases,
         v.people_fully_vaccinated_per_hundred, e.iso_alpha2, e.gdp_per_capita_ppp, e.population_total
  FROM base b
  LEFT JOIN vaccination_reports v ON v.country_region = b.country_region AND v.date = b.date
  LEFT JOIN econ e ON e.iso_alpha2 = b.iso3166_1)
SELECT 'country_region' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(country_region) AS n_missing, (count(*) - count(country_region)) / count(*) AS p_missing, count(DISTINCT country_region) AS n_distinct, CASE WHEN count(country_region) > 0 THEN count(DISTINCT country_region) / count(country_region) END AS p_distinct, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date, CAST(min(length(country_region)) AS BIGINT) AS min_length, CAST(max(length(country_region)) AS BIGINT) AS max_length, avg(length(country_region)) AS mean_length FROM enriched
UNION ALL
SELECT 'iso3166_1' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(iso3166_1) AS n_missing, (count(*) - count(iso3166_1)) / count(*) AS p_missing, count(DISTINCT iso3166_1) AS n_distinct, CASE WHEN count(iso3166_1) > 0 THEN count(DISTINCT iso3166_1) / count(iso3166_1) END AS p_distinct, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date, CAST(min(length(iso3166_1)) AS BIGINT) AS min_length, CAST(max(length(iso3166_1)) AS BIGINT) AS max_length, avg(length(iso3166_1)) AS mean_length FROM enriched
UNION ALL
SELECT 'date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) - count(date) AS n_missing, (count(*) - count(date)) / count(*) AS p_missing, count(DISTINCT date) AS n_distinct, CASE WHEN count(date) > 0 THEN count(DISTINCT date) / count(date) END AS p_distinct, min(date) AS min_date, max(date) AS max_date, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS mean_length FROM enriched
UNION ALL
SELECT 'cases' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count(cases) AS n_missing, (count(*) - count(cases)) / count(*) AS p_missing, count(DISTINCT cases) AS n_distinct, CASE WHEN count(cases) > 0 THEN count(DISTINCT cases) / count(cases) END AS p_distinct, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS mean_length FROM enriched
UNION ALL
SELECT 'new_cases' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count(new_cases) AS n_missing, (count(*) - count(new_cases)) / count(*) AS p_missing, count(DISTINCT new_cases) AS n_distinct, CASE WHEN count(new_cases) > 0 THEN count(DISTINCT new_cases) / count(new_cases) END AS p_distinct, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS mean_length FROM enriched
UNION ALL
SELECT 'people_fully_vaccinated_per_hundred' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(people_fully_vaccinated_per_hundred) AS n_missing, (count(*) - count(people_fully_vaccinated_per_hundred)) / count(*) AS p_missing, count(DISTINCT people_fully_vaccinated_per_hundred) AS n_distinct, CASE WHEN count(people_fully_vaccinated_per_hundred) > 0 THEN count(DISTINCT people_fully_vaccinated_per_hundred) / count(people_fully_vaccinated_per_hundred) END AS p_distinct, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS mean_length FROM enriched
UNION ALL
SELECT 'iso_alpha2' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(iso_alpha2) AS n_missing, (count(*) - count(iso_alpha2)) / count(*) AS p_missing, count(DISTINCT iso_alpha2) AS n_distinct, CASE WHEN count(iso_alpha2) > 0 THEN count(DISTINCT iso_alpha2) / count(iso_alpha2) END AS p_distinct, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date, CAST(min(length(iso_alpha2)) AS BIGINT) AS min_length, CAST(max(length(iso_alpha2)) AS BIGINT) AS max_length, avg(length(iso_alpha2)) AS mean_length FROM enriched
UNION ALL
SELECT 'gdp_per_capita_ppp' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(gdp_per_capita_ppp) AS n_missing, (count(*) - count(gdp_per_capita_ppp)) / count(*) AS p_missing, count(DISTINCT gdp_per_capita_ppp) AS n_distinct, CASE WHEN count(gdp_per_capita_ppp) > 0 THEN count(DISTINCT gdp_per_capita_ppp) / count(gdp_per_capita_ppp) END AS p_distinct, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS mean_length FROM enriched
UNION ALL
SELECT 'population_total' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(population_total) AS n_missing, (count(*) - count(population_total)) / count(*) AS p_missing, count(DISTINCT population_total) AS n_distinct, CASE WHEN count(population_total) > 0 THEN count(DISTINCT population_total) / count(population_total) END AS p_distinct, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date, CAST(NULL AS BIGINT) AS min_length, CAST(NULL AS BIGINT) AS max_length, CAST(NULL AS DOUBLE) AS mean_length FROM enriched
