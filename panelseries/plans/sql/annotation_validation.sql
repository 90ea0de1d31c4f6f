WITH e AS (
SELECT submission_id, list_filter([
  CASE WHEN NOT (country_region IS NOT NULL AND length(country_region) > 0) THEN 'country_region' END,
  CASE WHEN iso3166_1 IS NULL THEN 'iso3166_1' END,
  CASE WHEN NOT coalesce((regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL), false) THEN 'date_text' END,
  CASE WHEN NOT (author IS NOT NULL AND length(author) > 0) THEN 'author' END,
  CASE WHEN NOT (comment_text IS NOT NULL AND length(comment_text) > 0) THEN 'comment_text' END], lambda x: x IS NOT NULL) AS errors
FROM annotation_submissions WHERE channel = 'api')
SELECT submission_id, len(errors) = 0 AS valid, errors FROM e
