SELECT * FROM basket_scores WHERE user_id < other_id AND score >= 0.1
