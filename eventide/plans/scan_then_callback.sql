-- Hosts scanned and then calling out within 30 minutes; one row per callback.
WITH once AS (
    SELECT DISTINCT ON (msg_offset) msg_offset, value FROM netsec_messages
), objects AS (
    SELECT msg_offset, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM once
), decoded AS (
    SELECT msg_offset, json_extract_string(j, '$.sensor') AS sensor,
           CASE WHEN json_type(j, '$.payload.ruleid') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.payload.ruleid') AS BIGINT) END AS rule_id,
           json_extract_string(j, '$.payload.sip') AS sip, json_extract_string(j, '$.payload.dip') AS dip,
           CASE WHEN json_type(j, '$.payload.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp(CAST(json_extract(j, '$.payload.timestamp') AS BIGINT) * 1000) END AS event_time
    FROM objects WHERE json_type(j, '$.payload') = 'OBJECT'
), usable AS (
    SELECT * FROM decoded WHERE rule_id IS NOT NULL AND sip IS NOT NULL AND dip IS NOT NULL AND event_time IS NOT NULL
), scans AS (
    SELECT dip AS host, * FROM usable WHERE rule_id = 41472
), callbacks AS (
    SELECT sip AS host, * FROM usable WHERE rule_id = 41533
), assigned AS (
    SELECT s.*, (SELECT c FROM callbacks c WHERE c.host = s.host
                   AND (c.event_time > s.event_time OR (c.event_time = s.event_time AND c.msg_offset > s.msg_offset))
                 ORDER BY c.event_time, c.msg_offset LIMIT 1) AS cb
    FROM scans s
)
SELECT host, min(event_time) AS start_time, cb.event_time AS end_time,
       arg_min(sip, (event_time, msg_offset)) AS scan_sip, arg_min(dip, (event_time, msg_offset)) AS scan_dip,
       cb.dip AS callback_dip, count(*) AS scans, cb.msg_offset AS callback_offset
FROM assigned WHERE cb IS NOT NULL AND cb.event_time - event_time < INTERVAL 30 MINUTE
GROUP BY host, cb
