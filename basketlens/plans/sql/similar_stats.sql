SELECT (SELECT count(*) FROM basket_sizes) AS nodes, count(*) AS similarity_pairs,
    min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
    quantile_cont(score, 0.75) AS p75_score
FROM peers
