-- Each valid event with its channel's config at the event time, else the default.
WITH valid AS (
    SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM user_events)
    WHERE user_id IS NOT NULL AND channel IS NOT NULL
      AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
), configs AS (
    SELECT * FROM (SELECT DISTINCT ON (config_id) * FROM channel_configs) WHERE channel IS NOT NULL
), judged AS (
    SELECT v.*, (SELECT c FROM configs c WHERE c.channel = v.channel AND c.updated_at <= make_timestamp(v.event_time * 1000)
                 ORDER BY c.updated_at DESC, c.config_id DESC LIMIT 1) AS cfg
    FROM valid v
)
SELECT event_id, user_id, channel, event_type, event_time, cfg.config_id AS config_id,
       CASE WHEN cfg IS NULL THEN '2018-01-01' ELSE cfg.register_date END AS register_date,
       coalesce(cfg.history_purchase_times, 0) AS history_purchase_times,
       coalesce(cfg.max_purchase_path_length, 3) AS max_purchase_path_length
FROM judged
