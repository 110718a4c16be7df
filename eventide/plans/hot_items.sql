-- Top 3 items by views in each 60-minute window sliding by 5 minutes.
WITH views AS (
    SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'
), spread AS (
    SELECT item_id, (ts // 300 + j) * 300 AS end_s FROM views, range(1, 13) AS t(j)
), counts AS (
    SELECT end_s, item_id, count(*) AS view_count FROM spread GROUP BY end_s, item_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS rank
    FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM ranked WHERE rank <= 3
