-- Call trees per request and window, rooted at 1.1 with at least two nodes.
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
), calls AS (
    SELECT *, make_timestamp((epoch_us(log_time) // 10000000 + 1) * 10000000) AS window_end
    FROM typed WHERE status = 'ok' AND metric IN ('REQUEST_CLIENT', 'REQUEST_SERVER')
), pairs AS (
    SELECT c.window_end, c.req_id, c.rpc_id, c.app_id AS parent_app_id, s.app_id, c.iface, c.service, c.method,
           c.ip_address,
           row_number() OVER (PARTITION BY c.window_end, c.req_id, c.rpc_id
                              ORDER BY c.log_time DESC, c.line_id DESC, s.log_time DESC, s.line_id DESC) AS rn
    FROM calls c JOIN calls s
      ON c.metric = 'REQUEST_CLIENT' AND s.metric = 'REQUEST_SERVER' AND c.window_end = s.window_end
     AND c.req_id = s.req_id AND c.rpc_id = s.rpc_id AND c.iface = s.iface AND c.service = s.service
     AND c.method = s.method
), nodes AS (
    SELECT window_end, req_id, rpc_id, parent_app_id, app_id, iface, service, method, ip_address FROM pairs WHERE rn = 1
), trees AS (
    SELECT window_end, req_id,
           list(struct_pack(rpc_id := rpc_id, parent_app_id := parent_app_id, app_id := app_id, iface := iface,
                            service := service, method := method, ip_address := ip_address) ORDER BY rpc_id) AS nodes,
           max(len(string_split(rpc_id, '.'))) - 1 AS depth
    FROM nodes GROUP BY window_end, req_id
    HAVING count(*) >= 2 AND bool_or(rpc_id = '1.1')
)
SELECT window_end, req_id, CAST(len(nodes) AS INTEGER) AS node_count, CAST(depth AS INTEGER) AS depth, nodes FROM trees
