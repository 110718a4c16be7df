-- The declared fields of every message, each record once.
SELECT DISTINCT ON (record_id) record_id, arrival_time, CAST(value->>'id' AS BIGINT) AS id, value->>'name' AS name,
       CAST(value->>'age' AS INTEGER) AS age, CAST(value->>'logTime' AS TIMESTAMPTZ) AS log_time
FROM profile_messages
