SELECT log_day, count(*) AS row_count,
    count(*) FILTER (ts IS NULL OR user_id IS NULL OR event IS NULL OR product_id IS NULL)
        AS incomplete_rows,
    count(*) FILTER (ts::DATE < log_day) AS late_rows,
    count(*) FILTER (ts::DATE > log_day) AS future_rows,
    greatest(max(log_day - ts::DATE), 0)::INT AS max_days_late,
    count(*) FILTER (arrival > 1) AS resent_rows
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY ts, user_id, event, product_id ORDER BY log_day) AS arrival
    FROM shop_events WHERE log_day IS NOT NULL
)
GROUP BY log_day
