WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY comment_text ORDER BY submission_id) AS rn
  FROM annotation_submissions WHERE comment_text IS NOT NULL)
SELECT submission_id, comment_text, country_region, author FROM f
WHERE rn = 1 AND comment_text NOT IN (SELECT comment_text FROM annotation_docs WHERE comment_text IS NOT NULL)
