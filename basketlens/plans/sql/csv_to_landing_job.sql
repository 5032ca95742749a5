SELECT * FROM delivered_landing_lists
