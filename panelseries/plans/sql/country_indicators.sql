WITH latest AS (
  SELECT geo_id, variable, value FROM (
    SELECT *, row_number() OVER (PARTITION BY geo_id, variable ORDER BY date DESC) AS rn
    FROM indicator_series) WHERE rn = 1),
econ AS (
  SELECT g.geo_id, g.iso_alpha2,
         max(CASE WHEN l.variable = 'WDI_NY.GDP.PCAP.PP.KD' THEN l.value END) AS gdp_per_capita_ppp,
         max(CASE WHEN l.variable = 'IDS_SP.POP.TOTL' THEN l.value END) AS population_total
  FROM geo_index g LEFT JOIN latest l ON l.geo_id = g.geo_id
  WHERE g.level = 'Country' GROUP BY g.geo_id, g.iso_alpha2)
SELECT geo_id, iso_alpha2, gdp_per_capita_ppp, population_total FROM econ
