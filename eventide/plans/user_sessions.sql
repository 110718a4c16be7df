-- Sessions per user, a new one starting after more than 30 s without events.
WITH ordered AS (
    SELECT user_id, item_id, ts,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 30 THEN 0 ELSE 1 END AS starts
    FROM user_behavior
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, starts DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts) * 1000000) AS session_end,
       count(*) AS event_count, count(DISTINCT item_id) AS distinct_items
FROM numbered GROUP BY user_id, session_no
