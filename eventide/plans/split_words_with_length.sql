-- Space-separated pieces of each document with position and length; trailing empty pieces dropped.
WITH pieces AS (
    SELECT doc_id, CASE WHEN rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS p
    FROM documents WHERE text IS NOT NULL
)
SELECT doc_id, CAST(i AS INTEGER) AS position, p[i] AS piece, CAST(length(p[i]) AS INTEGER) AS length
FROM pieces, range(1, len(p) + 1) AS t(i)
