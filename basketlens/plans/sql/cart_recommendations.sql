SELECT * EXCLUDE (page) FROM page_answers WHERE page = 'cart'
