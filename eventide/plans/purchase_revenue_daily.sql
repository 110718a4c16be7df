-- Daily purchases, distinct buyers and revenue per channel.
WITH valid AS (
    SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM user_events)
    WHERE user_id IS NOT NULL AND channel IS NOT NULL
      AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
)
SELECT channel, CAST(make_timestamp(event_time * 1000) AS DATE) AS day, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers, sum(coalesce(data.price * data.amount, 0.0)) AS revenue
FROM valid WHERE event_type = 'PURCHASE' GROUP BY ALL
