WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY submission_id) AS rn
  FROM source_submissions WHERE title IS NOT NULL)
SELECT submission_id, title, url, added_by FROM f
WHERE rn = 1 AND title NOT IN (SELECT title FROM source_docs WHERE title IS NOT NULL)
