-- Product views per channel in 2-minute windows.
WITH valid AS (
    SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM user_events)
    WHERE user_id IS NOT NULL AND channel IS NOT NULL
      AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
)
SELECT channel, make_timestamp(event_time // 120000 * 120000000) AS window_start,
       make_timestamp((event_time // 120000 + 1) * 120000000) AS window_end, count(*) AS views
FROM valid WHERE event_type = 'VIEW_PRODUCT' GROUP BY ALL
