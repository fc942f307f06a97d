SELECT review_id, regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z0-9_]+') AS tokens FROM reviews
