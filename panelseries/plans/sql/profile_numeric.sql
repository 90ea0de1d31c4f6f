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
SELECT 'cases' AS column_name, count(cases) AS n, CAST(sum(cases) AS DOUBLE) AS sum, avg(cases) AS mean, stddev_samp(cases) AS std, var_samp(cases) AS variance, CAST(min(cases) AS DOUBLE) AS min, CAST(max(cases) AS DOUBLE) AS max, quantile_cont(cases, 0.05) AS p5, quantile_cont(cases, 0.25) AS p25, quantile_cont(cases, 0.5) AS p50, quantile_cont(cases, 0.75) AS p75, quantile_cont(cases, 0.95) AS p95, quantile_cont(cases, 0.75) - quantile_cont(cases, 0.25) AS iqr, CASE WHEN var_pop(cases) > 0 THEN skewness(cases) END AS skewness, CASE WHEN var_pop(cases) > 0 THEN kurtosis(cases) END AS kurtosis, count(*) FILTER (WHERE cases = 0) AS n_zeros, count(*) FILTER (WHERE cases < 0) AS n_negative FROM enriched
UNION ALL
SELECT 'new_cases' AS column_name, count(new_cases) AS n, CAST(sum(new_cases) AS DOUBLE) AS sum, avg(new_cases) AS mean, stddev_samp(new_cases) AS std, var_samp(new_cases) AS variance, CAST(min(new_cases) AS DOUBLE) AS min, CAST(max(new_cases) AS DOUBLE) AS max, quantile_cont(new_cases, 0.05) AS p5, quantile_cont(new_cases, 0.25) AS p25, quantile_cont(new_cases, 0.5) AS p50, quantile_cont(new_cases, 0.75) AS p75, quantile_cont(new_cases, 0.95) AS p95, quantile_cont(new_cases, 0.75) - quantile_cont(new_cases, 0.25) AS iqr, CASE WHEN var_pop(new_cases) > 0 THEN skewness(new_cases) END AS skewness, CASE WHEN var_pop(new_cases) > 0 THEN kurtosis(new_cases) END AS kurtosis, count(*) FILTER (WHERE new_cases = 0) AS n_zeros, count(*) FILTER (WHERE new_cases < 0) AS n_negative FROM enriched
UNION ALL
SELECT 'people_fully_vaccinated_per_hundred' AS column_name, count(people_fully_vaccinated_per_hundred) AS n, CAST(sum(people_fully_vaccinated_per_hundred) AS DOUBLE) AS sum, avg(people_fully_vaccinated_per_hundred) AS mean, stddev_samp(people_fully_vaccinated_per_hundred) AS std, var_samp(people_fully_vaccinated_per_hundred) AS variance, CAST(min(people_fully_vaccinated_per_hundred) AS DOUBLE) AS min, CAST(max(people_fully_vaccinated_per_hundred) AS DOUBLE) AS max, quantile_cont(people_fully_vaccinated_per_hundred, 0.05) AS p5, quantile_cont(people_fully_vaccinated_per_hundred, 0.25) AS p25, quantile_cont(people_fully_vaccinated_per_hundred, 0.5) AS p50, quantile_cont(people_fully_vaccinated_per_hundred, 0.75) AS p75, quantile_cont(people_fully_vaccinated_per_hundred, 0.95) AS p95, quantile_cont(people_fully_vaccinated_per_hundred, 0.75) - quantile_cont(people_fully_vaccinated_per_hundred, 0.25) AS iqr, CASE WHEN var_pop(people_fully_vaccinated_per_hundred) > 0 THEN skewness(people_fully_vaccinated_per_hundred) END AS skewness, CASE WHEN var_pop(people_fully_vaccinated_per_hundred) > 0 THEN kurtosis(people_fully_vaccinated_per_hundred) END AS kurtosis, count(*) FILTER (WHERE people_fully_vaccinated_per_hundred = 0) AS n_zeros, count(*) FILTER (WHERE people_fully_vaccinated_per_hundred < 0) AS n_negative FROM enriched
UNION ALL
SELECT 'gdp_per_capita_ppp' AS column_name, count(gdp_per_capita_ppp) AS n, CAST(sum(gdp_per_capita_ppp) AS DOUBLE) AS sum, avg(gdp_per_capita_ppp) AS mean, stddev_samp(gdp_per_capita_ppp) AS std, var_samp(gdp_per_capita_ppp) AS variance, CAST(min(gdp_per_capita_ppp) AS DOUBLE) AS min, CAST(max(gdp_per_capita_ppp) AS DOUBLE) AS max, quantile_cont(gdp_per_capita_ppp, 0.05) AS p5, quantile_cont(gdp_per_capita_ppp, 0.25) AS p25, quantile_cont(gdp_per_capita_ppp, 0.5) AS p50, quantile_cont(gdp_per_capita_ppp, 0.75) AS p75, quantile_cont(gdp_per_capita_ppp, 0.95) AS p95, quantile_cont(gdp_per_capita_ppp, 0.75) - quantile_cont(gdp_per_capita_ppp, 0.25) AS iqr, CASE WHEN var_pop(gdp_per_capita_ppp) > 0 THEN skewness(gdp_per_capita_ppp) END AS skewness, CASE WHEN var_pop(gdp_per_capita_ppp) > 0 THEN kurtosis(gdp_per_capita_ppp) END AS kurtosis, count(*) FILTER (WHERE gdp_per_capita_ppp = 0) AS n_zeros, count(*) FILTER (WHERE gdp_per_capita_ppp < 0) AS n_negative FROM enriched
UNION ALL
SELECT 'population_total' AS column_name, count(population_total) AS n, CAST(sum(population_total) AS DOUBLE) AS sum, avg(population_total) AS mean, stddev_samp(population_total) AS std, var_samp(population_total) AS variance, CAST(min(population_total) AS DOUBLE) AS min, CAST(max(population_total) AS DOUBLE) AS max, quantile_cont(population_total, 0.05) AS p5, quantile_cont(population_total, 0.25) AS p25, quantile_cont(population_total, 0.5) AS p50, quantile_cont(population_total, 0.75) AS p75, quantile_cont(population_total, 0.95) AS p95, quantile_cont(population_total, 0.75) - quantile_cont(population_total, 0.25) AS iqr, CASE WHEN var_pop(population_total) > 0 THEN skewness(population_total) END AS skewness, CASE WHEN var_pop(population_total) > 0 THEN kurtosis(population_total) END AS kurtosis, count(*) FILTER (WHERE population_total = 0) AS n_zeros, count(*) FILTER (WHERE population_total < 0) AS n_negative FROM enriched
