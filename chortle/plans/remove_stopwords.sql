WITH stops AS (SELECT list(word) AS words FROM stop_words)
SELECT review_id, list_filter(regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z0-9_]+'),
                              lambda t: NOT list_contains(words, t)) AS tokens
FROM reviews, stops
