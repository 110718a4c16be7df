-- Scaled ages of one person's messages.
SELECT CAST(value->>'id' AS BIGINT) AS id, value->>'name' AS name, CAST(value->>'age' AS DOUBLE) * 31 AS age
FROM (SELECT DISTINCT ON (record_id) value FROM profile_messages) WHERE CAST(value->>'id' AS BIGINT) = 1004
