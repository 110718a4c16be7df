-- Per rule, dims, minute end and period: totals of the trailing period (at most an hour).
WITH once AS (
    SELECT DISTINCT ON (msg_offset) msg_offset, recv_time, value FROM log_messages
), parsed AS (
    SELECT msg_offset, recv_time, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM once
), checked AS (
    SELECT *, json_extract_string(j, '$.dateTime') AS dt,
           coalesce(json_type(j, '$.level') = 'VARCHAR' AND json_type(j, '$.source') = 'VARCHAR'
                AND json_type(j, '$.tag') = 'VARCHAR' AND json_type(j, '$.content') = 'OBJECT'
                AND json_type(j, '$.dateTime') = 'VARCHAR'
                AND coalesce(list_bool_and(list_transform(json_keys(j, '$.content'),
                        lambda k: json_type(j, '$.content."' || k || '"') = 'VARCHAR')), true)
                AND regexp_full_match(json_extract_string(j, '$.dateTime'),
                        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})')
                AND TRY_CAST(json_extract_string(j, '$.dateTime') AS TIMESTAMPTZ) IS NOT NULL, false) AS ok
    FROM parsed
), decoded AS (
    SELECT msg_offset, recv_time, CASE WHEN ok THEN 'ok' ELSE 'bad' END AS status,
           CASE WHEN ok THEN json_extract_string(j, '$.level') END AS level,
           CASE WHEN ok THEN json_extract_string(j, '$.source') END AS source,
           CASE WHEN ok THEN json_extract_string(j, '$.tag') END AS tag,
           CASE WHEN ok THEN TRY_CAST(dt AS TIMESTAMPTZ) END AS event_time,
           CASE WHEN ok THEN json_transform(json_extract(j, '$.content'), '"MAP(VARCHAR, VARCHAR)"') END AS content,
           CASE WHEN ok THEN NULL ELSE value END AS raw
    FROM checked
), logs AS (
    SELECT * FROM decoded WHERE status = 'ok'
), bodies AS (
    SELECT snapshot_id, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
    FROM metric_rules
), valid AS (
    SELECT snapshot_id, fetched_at, b FROM bodies
    WHERE json_type(b, '$.data') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(range(CAST(json_array_length(b, '$.data') AS BIGINT)),
            lambda i: json_type(b, '$.data[' || i || ']') = 'OBJECT'
                  AND json_type(b, '$.data[' || i || '].id') IN ('BIGINT', 'UBIGINT'))), true)
), versioned AS (
    SELECT snapshot_id, fetched_at AS valid_from,
           lead(fetched_at) OVER (ORDER BY fetched_at, snapshot_id) AS valid_to, b
    FROM valid
), entries AS (
    SELECT snapshot_id, valid_from, valid_to, i, json_extract(b, '$.data[' || i || ']') AS r
    FROM versioned, range(CAST(json_array_length(b, '$.data') AS BIGINT)) AS t(i)
), rules AS (
    SELECT snapshot_id, valid_from, valid_to,
           CAST(json_extract(r, '$.id') AS INTEGER) AS rule_id,
           coalesce(json_transform(json_extract(r, '$.groupby'), '["VARCHAR"]'), []) AS groupby,
           coalesce(json_transform(json_extract(r, '$.filters'),
                    '[{"name":"VARCHAR","operation":"VARCHAR","value":"VARCHAR"}]'), []) AS filters,
           coalesce(json_transform(json_extract(r, '$.periods'), '["BIGINT"]'), []) AS periods
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, CAST(json_extract(r, '$.id') AS INTEGER) ORDER BY i DESC) = 1
), pairs AS (
    SELECT l.*, r.rule_id, r.groupby, r.filters, r.periods
    FROM logs l JOIN rules r ON l.recv_time >= r.valid_from AND (r.valid_to IS NULL OR l.recv_time < r.valid_to)
), matched AS (
    SELECT msg_offset, rule_id, periods,
           list_transform(groupby, lambda g: coalesce(content[g], 'undefined')) AS dims,
           time_bucket(INTERVAL 1 MINUTE, event_time) AS minute,
           CASE WHEN content['rt'] IS NULL THEN 0.0 ELSE TRY_CAST(content['rt'] AS DOUBLE) END AS rt,
           CASE WHEN TRY_CAST(content['status'] AS DOUBLE) < 400 THEN 1 ELSE 0 END AS success
    FROM pairs
    WHERE coalesce(list_bool_and(list_transform(filters, lambda f: NOT coalesce(map_contains(content, f.name), false) OR coalesce(CASE f.operation WHEN '>' THEN TRY_CAST(content[f.name] AS DOUBLE) > TRY_CAST(f.value AS DOUBLE) WHEN '<' THEN TRY_CAST(content[f.name] AS DOUBLE) < TRY_CAST(f.value AS DOUBLE) WHEN '>=' THEN TRY_CAST(content[f.name] AS DOUBLE) >= TRY_CAST(f.value AS DOUBLE) WHEN '<=' THEN TRY_CAST(content[f.name] AS DOUBLE) <= TRY_CAST(f.value AS DOUBLE) WHEN '=' THEN content[f.name] = f.value WHEN '!=' THEN content[f.name] <> f.value ELSE false END, false))), true)
      AND (content['rt'] IS NULL OR TRY_CAST(content['rt'] AS DOUBLE) IS NOT NULL)
), minutes AS (
    SELECT rule_id, dims, periods, minute, sum(rt) AS rt, count(*) AS count, sum(success) AS success_count
    FROM matched GROUP BY ALL
), ends AS (
    SELECT DISTINCT rule_id, dims, periods, unnest(periods) AS period, minute + k * INTERVAL 1 MINUTE AS window_end
    FROM minutes, range(1, 61) AS t(k)
), rolled AS (
    SELECT e.rule_id, e.dims, e.window_end, e.period, sum(m.rt) AS rt, sum(m.count) AS count, sum(m.success_count) AS success_count
    FROM ends e JOIN minutes m ON m.rule_id = e.rule_id AND m.dims = e.dims AND m.periods = e.periods
     AND m.minute >= e.window_end - to_seconds(least(e.period, 3600)) AND m.minute < e.window_end
    GROUP BY ALL
)
SELECT rule_id, dims, make_timestamp(epoch_us(window_end)) AS window_end, period, make_timestamp(epoch_us(window_end - to_seconds(period))) AS start_time, rt, count, success_count, lower(sha1(CAST(rule_id AS VARCHAR) || array_to_string(dims, ''))) || CAST(period AS VARCHAR) AS metric_key FROM rolled
