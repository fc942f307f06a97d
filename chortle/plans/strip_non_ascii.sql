SELECT review_id, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS text FROM reviews
