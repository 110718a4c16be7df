-- Hourly mean power per turbine without its highest and lowest reading.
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
SELECT fan_number, make_timestamp(timestamp // 3600 * 3600000000) AS hour_start, count(*) AS readings,
       (sum(value) - max(value) - min(value)) / (count(*) - 2) AS trimmed_mean
FROM points WHERE metric = 'powerGeneration' GROUP BY ALL HAVING count(*) >= 3
