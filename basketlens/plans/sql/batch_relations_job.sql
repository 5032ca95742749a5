SELECT * FROM delivered_purchases
