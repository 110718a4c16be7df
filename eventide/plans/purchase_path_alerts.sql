-- Purchase paths longer than the channel's config at purchase time allows.
WITH valid AS (
    SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM user_events)
    WHERE user_id IS NOT NULL AND channel IS NOT NULL
      AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
), segmented AS (
    SELECT *, coalesce(sum(CASE WHEN event_type = 'PURCHASE' THEN 1 ELSE 0 END) OVER (
                PARTITION BY user_id, channel ORDER BY event_time, event_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path_no
    FROM valid
), type_counts AS (
    SELECT user_id, channel, path_no, map_from_entries(list(struct_pack(k := event_type, v := CAST(n AS INTEGER)))) AS event_type_counts
    FROM (SELECT user_id, channel, path_no, event_type, count(*) AS n FROM segmented GROUP BY ALL)
    GROUP BY ALL
), paths AS (
    SELECT s.user_id, s.channel, s.path_no,
           max(CASE WHEN event_type = 'PURCHASE' THEN event_id END) AS purchase_event_id,
           max(CASE WHEN event_type = 'PURCHASE' THEN event_time END) AS purchase_time,
           CAST(count(*) AS INTEGER) AS path_length, min(event_time) AS first_event_time
    FROM segmented s GROUP BY ALL HAVING purchase_event_id IS NOT NULL
), configs AS (
    SELECT * FROM (SELECT DISTINCT ON (config_id) * FROM channel_configs) WHERE channel IS NOT NULL
), judged AS (
    SELECT p.*, (SELECT c FROM configs c WHERE c.channel = p.channel AND c.updated_at <= make_timestamp(p.purchase_time * 1000)
                 ORDER BY c.updated_at DESC, c.config_id DESC LIMIT 1) AS cfg
    FROM paths p
)
SELECT j.user_id, j.channel, purchase_time, path_length, event_type_counts
FROM judged j JOIN type_counts t USING (user_id, channel, path_no)
WHERE cfg IS NOT NULL AND cfg.history_purchase_times < 10 AND path_length > cfg.max_purchase_path_length
