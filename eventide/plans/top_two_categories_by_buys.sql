-- The two categories with the most purchases.
WITH counts AS (
    SELECT category_id, count(*) AS buy_count FROM user_behavior WHERE behavior = 'buy' GROUP BY category_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY buy_count DESC, category_id) AS rank FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, category_id, buy_count FROM ranked WHERE rank <= 2
