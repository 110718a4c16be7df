-- Per user, the products of the events between consecutive purchases.
WITH valid AS (
    SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM user_events)
    WHERE user_id IS NOT NULL AND channel IS NOT NULL
      AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
), segmented AS (
    SELECT *, coalesce(sum(CASE WHEN event_type = 'PURCHASE' THEN 1 ELSE 0 END) OVER (
                PARTITION BY user_id ORDER BY event_time, event_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
    FROM valid
), touched AS (
    SELECT user_id, seg, count(*) AS event_count,
           coalesce(list_sort(list(data.product_id) FILTER (WHERE data.product_id IS NOT NULL)), []) AS product_ids
    FROM segmented WHERE event_type <> 'PURCHASE' GROUP BY ALL
)
SELECT t.user_id, s.event_id AS marker_event_id, event_count, product_ids
FROM touched t JOIN segmented s ON s.user_id = t.user_id AND s.seg = t.seg AND s.event_type = 'PURCHASE'
