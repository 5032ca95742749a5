SELECT * EXCLUDE (page) FROM page_lists WHERE page = 'cart'
