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
SELECT * FROM enriched
