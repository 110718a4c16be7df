-- Intrusion-sensor messages with an object payload, as typed rows.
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
)
SELECT * FROM decoded
