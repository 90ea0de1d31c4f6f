SELECT geo_id, variable, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY geo_id, variable ORDER BY date DESC) AS rn FROM indicator_series)
WHERE rn = 1
