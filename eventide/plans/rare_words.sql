-- Words occurring exactly once over all documents.
WITH words AS (
    SELECT unnest(list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda w: w <> '')) AS word
    FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS count FROM words GROUP BY word HAVING count(*) = 1
