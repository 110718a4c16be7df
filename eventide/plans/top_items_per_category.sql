-- The three most viewed items of every category.
WITH counts AS (
    SELECT category_id, item_id, count(*) AS view_count
    FROM user_behavior WHERE behavior = 'pv' GROUP BY category_id, item_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY view_count DESC, item_id) AS rank
    FROM counts
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM ranked WHERE rank <= 3
