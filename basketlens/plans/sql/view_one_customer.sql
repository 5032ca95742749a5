SELECT * EXCLUDE (request_id, page) FROM page_answers
WHERE page = 'view' QUALIFY request_id = max(request_id) OVER ()
