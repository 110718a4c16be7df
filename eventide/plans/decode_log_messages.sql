-- Raw log messages decoded once per offset, malformed ones marked 'bad'.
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
)
SELECT msg_offset, make_timestamp(epoch_us(recv_time)) AS recv_time, status, level, source, tag, make_timestamp(epoch_us(event_time)) AS event_time, content, raw FROM decoded
