-- Three subqueries, each reduced per series and bucket and then combined per group.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, list_transform(string_split(line, ','), lambda x: trim(x)) AS f
    FROM sensor_lines
), shaped AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS ts, f[2] AS fan, f[3] AS model,
           unnest(['ambientTemperature', 'fuselageTemperature', 'windSpeed', 'powerGeneration']) AS metric,
           TRY_CAST(unnest([f[4], f[5], f[6], f[7]]) AS DOUBLE) AS v
    FROM lines WHERE len(f) = 7
), readings AS (
    SELECT line_id, metric, ts AS timestamp, CASE WHEN isnan(v) THEN NULL ELSE v END AS value,
           MAP {'fanNumber': fan, 'model': model} AS tags,
           CASE WHEN coalesce(ts <= 0, true) THEN 'timestamp'
                WHEN v IS NULL OR NOT isfinite(v) THEN 'value'
                WHEN fan = '' OR model = '' THEN 'tags' END AS error,
           fan AS fan_number, model AS model
    FROM shaped
), points AS (
    SELECT * FROM readings WHERE error IS NULL
)
SELECT 0 AS subquery, [model] AS group_values, bucket_start, max(v) AS value, count(*) AS series_count
FROM (SELECT fan_number, model, make_timestamp(timestamp // 600 * 600000000) AS bucket_start, max(value) AS v FROM points WHERE metric = 'fuselageTemperature' AND model LIKE 'MX-%' GROUP BY ALL)
GROUP BY ALL
UNION ALL
SELECT 1 AS subquery, CAST([] AS VARCHAR[]) AS group_values, bucket_start, avg(v) AS value, count(*) AS series_count
FROM (SELECT fan_number, model, make_timestamp(timestamp // 3600 * 3600000000) AS bucket_start, avg(value) AS v FROM points WHERE metric = 'windSpeed' GROUP BY ALL)
GROUP BY ALL
UNION ALL
SELECT 2 AS subquery, [model, fan_number] AS group_values, bucket_start, sum(v) AS value, count(*) AS series_count
FROM (SELECT fan_number, model, make_timestamp(timestamp // 86400 * 86400000000) AS bucket_start, sum(value) AS v FROM points WHERE metric = 'powerGeneration' AND model = 'MX-2500' GROUP BY ALL)
GROUP BY ALL
