-- Raw service call lines parsed into span rows, unusable lines marked 'bad'.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, line FROM rpc_log_lines
), split AS (
    SELECT line_id,
           regexp_matches(line, '^[^,]*,[^,]*,[^,]*,') AS four,
           CASE WHEN regexp_matches(line, '^[^,]*,') THEN regexp_extract(line, '^[^,]*,([^,]*)', 1) END AS t,
           CASE WHEN regexp_matches(line, '^[^,]*,[^,]*,[^,]*,') THEN regexp_extract(line, '^[^,]*,[^,]*,[^,]*,(.*)$', 1) END AS body
    FROM lines
), spans AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?')
                THEN TRY_CAST(t || '+08:00' AS TIMESTAMPTZ) END AS log_time,
           four,
           NULLIF(regexp_extract(body, '"reqid":"([^",}]{0,512})', 1), '') AS req_id,
           NULLIF(regexp_extract(body, '"rpcid":"([^",}]{0,512})', 1), '') AS rpc_id,
           NULLIF(regexp_extract(body, '"appid":"([^",}]{0,512})', 1), '') AS app_id,
           NULLIF(regexp_extract(body, '"service":"([^",}]{0,512})', 1), '') AS service,
           NULLIF(regexp_extract(body, '"iface":"([^",}]{0,512})', 1), '') AS iface,
           NULLIF(regexp_extract(body, '"method":"([^",}]{0,512})', 1), '') AS method,
           NULLIF(regexp_extract(body, '"metric":"([^",}]{0,512})', 1), '') AS metric,
           NULLIF(regexp_extract(body, '"ipAddress":"([^",}]{0,512})', 1), '') AS ip_address
    FROM split
), typed AS (
    SELECT line_id,
           CASE WHEN four AND log_time IS NOT NULL AND metric IS NOT NULL AND req_id IS NOT NULL AND rpc_id IS NOT NULL
                THEN 'ok' ELSE 'bad' END AS status,
           log_time, req_id, rpc_id, app_id, service, iface, method, metric, ip_address
    FROM spans
)
SELECT line_id, status, make_timestamp(epoch_us(log_time)) AS log_time, req_id, rpc_id, app_id, service, iface, method, metric, ip_address FROM typed
