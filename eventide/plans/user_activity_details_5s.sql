-- Per user and 5-second window: event count and the event types in order.
WITH valid AS (
    SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM user_events)
    WHERE user_id IS NOT NULL AND channel IS NOT NULL
      AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
)
SELECT user_id, make_timestamp(event_time // 5000 * 5000000) AS window_start, count(*) AS event_count,
       'Details :' || string_agg(' ' || event_type, '' ORDER BY event_time, event_id) AS details
FROM valid GROUP BY ALL
