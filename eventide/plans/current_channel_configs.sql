-- The newest configuration of each channel and how many versions it had.
WITH rows AS (SELECT * FROM channel_configs WHERE channel IS NOT NULL)
SELECT channel, arg_max(config_id, (updated_at, config_id)) AS config_id,
       arg_max(register_date, (updated_at, config_id)) AS register_date,
       arg_max(history_purchase_times, (updated_at, config_id)) AS history_purchase_times,
       arg_max(max_purchase_path_length, (updated_at, config_id)) AS max_purchase_path_length,
       make_timestamp(epoch_us(max(updated_at))) AS updated_at, count(DISTINCT config_id) AS versions
FROM rows GROUP BY channel
