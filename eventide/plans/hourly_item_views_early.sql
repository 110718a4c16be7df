-- Running hourly view counts per item, fired at every 11th view and at the hour's end.
WITH totals AS (
    SELECT item_id, ts // 3600 AS hour_no, count(*) AS total
    FROM user_behavior WHERE behavior = 'pv' GROUP BY item_id, ts // 3600
), fired AS (
    SELECT item_id, hour_no, unnest(range(1, total // 11 + 1)) AS k FROM totals
)
SELECT item_id, make_timestamp(hour_no * 3600000000) AS window_start, k * 11 AS view_count, false AS is_final
FROM fired
UNION ALL
SELECT item_id, make_timestamp(hour_no * 3600000000), total, true FROM totals
