SELECT _id, '[' || coalesce(strftime(date, '%Y-%m-%d'), '') || '] ' || comment_text || ' — '
       || coalesce(author, 'unknown') || ' (tags: ' || coalesce(array_to_string(tags, ', '), '') || ')' AS line
FROM annotation_docs
