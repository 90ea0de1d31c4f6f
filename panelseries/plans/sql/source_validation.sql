WITH e AS (
SELECT submission_id, list_filter([
  CASE WHEN title IS NULL THEN 'title' END,
  CASE WHEN description IS NULL THEN 'description' END,
  CASE WHEN url IS NULL THEN 'url' END,
  CASE WHEN NOT (date_range_start IS NULL OR coalesce((regexp_full_match(date_range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_range_start, '%Y-%m-%d') IS NOT NULL), false)) THEN 'date_range_start' END,
  CASE WHEN NOT (date_range_end IS NULL OR coalesce((regexp_full_match(date_range_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_range_end, '%Y-%m-%d') IS NOT NULL), false)) THEN 'date_range_end' END,
  CASE WHEN added_by IS NULL THEN 'added_by' END], lambda x: x IS NOT NULL) AS errors
FROM source_submissions)
SELECT submission_id, len(errors) = 0 AS valid, errors FROM e
