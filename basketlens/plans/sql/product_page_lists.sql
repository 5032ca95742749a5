SELECT * FROM page_lists
