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
  LEFT JOIN econ e ON e.iso_alpha2 = b.iso3166_1),
u AS (SELECT 'cases' AS column_name, CAST(cases AS DOUBLE) AS x FROM enriched WHERE cases IS NOT NULL
UNION ALL
SELECT 'new_cases' AS column_name, CAST(new_cases AS DOUBLE) AS x FROM enriched WHERE new_cases IS NOT NULL
UNION ALL
SELECT 'people_fully_vaccinated_per_hundred' AS column_name, CAST(people_fully_vaccinated_per_hundred AS DOUBLE) AS x FROM enriched WHERE people_fully_vaccinated_per_hundred IS NOT NULL
UNION ALL
SELECT 'gdp_per_capita_ppp' AS column_name, CAST(gdp_per_capita_ppp AS DOUBLE) AS x FROM enriched WHERE gdp_per_capita_ppp IS NOT NULL
UNION ALL
SELECT 'population_total' AS column_name, CAST(population_total AS DOUBLE) AS x FROM enriched WHERE population_total IS NOT NULL),
s AS (SELECT column_name, min(x) AS mn, max(x) AS mx FROM u GROUP BY column_name),
b AS (SELECT u.column_name, CASE WHEN s.mx = s.mn THEN 0 ELSE least(CAST(floor((u.x - s.mn) / (s.mx - s.mn) * 50) AS INTEGER), 49) END AS bin
      FROM u JOIN s USING (column_name)),
cnt AS (SELECT column_name, bin, count(*) AS count FROM b GROUP BY column_name, bin),
grid AS (SELECT column_name, mn, mx, CAST(unnest(CASE WHEN mx = mn THEN [0] ELSE range(0, 50) END) AS INTEGER) AS bin FROM s)
SELECT g.column_name, g.bin,
       CASE WHEN g.mx = g.mn THEN g.mn ELSE g.mn + g.bin * ((g.mx - g.mn) / 50) END AS lower,
       CASE WHEN g.mx = g.mn THEN g.mn ELSE g.mn + (g.bin + 1) * ((g.mx - g.mn) / 50) END AS upper,
       coalesce(c.count, 0) AS count
FROM grid g LEFT JOIN cnt c ON c.column_name = g.column_name AND c.bin = g.bin
