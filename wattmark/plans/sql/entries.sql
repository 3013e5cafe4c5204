-- Every entry of every readable document, with its measures as JSON (raw) and as numbers.
-- uses: bronze
WITH listed AS (
    SELECT doc_id, zone_id, feed, extracted_at,
           if(feed = 'weather', json_extract(payload, '$[*]'),
              json_extract(payload, '$.included[*]')) AS all_series
    FROM bronze WHERE extracted_at IS NOT NULL
), series AS (
    SELECT * EXCLUDE (all_series), unnest(all_series) AS body,
           generate_subscripts(all_series, 1) AS series_index
    FROM listed
), grid_series AS MATERIALIZED (
    SELECT * EXCLUDE (body),
           CASE WHEN feed = 'demand' THEN ''
                WHEN json_type(body, '$.attributes.title') NOT IN ('OBJECT', 'ARRAY')
                THEN json_extract_string(body, '$.attributes.title') END AS series_name,
           json_extract_string(body, '$.attributes.type') AS series_class,
           json_extract(body, '$.attributes.values[*]') AS points
    FROM series WHERE feed = 'generation' OR (feed = 'demand' AND series_index = 1)
), cities AS MATERIALIZED (
    SELECT * EXCLUDE (body),
           CASE WHEN json_type(body, '$.ciudad') NOT IN ('OBJECT', 'ARRAY')
                THEN json_extract_string(body, '$.ciudad') END AS series_name,
           json_extract_string(body, '$.daily.time[*]') AS times,
           json_extract(body, '$.daily.temperature_2m_max[*]') AS highs,
           json_extract(body, '$.daily.temperature_2m_min[*]') AS lows,
           json_extract(body, '$.daily.temperature_2m_mean[*]') AS means,
           json_extract(body, '$.daily.precipitation_sum[*]') AS rains
    FROM series WHERE feed = 'weather'
), untyped AS (
    SELECT doc_id, zone_id, feed, extracted_at, series_index, i AS value_index, series_name,
           series_class, json_extract_string(points[i], '$.datetime') AS day_text,
           [json_extract(points[i], '$.value'),
            if(feed = 'generation', json_extract(points[i], '$.percentage'), NULL)] AS raw
    FROM (SELECT *, generate_subscripts(points, 1) AS i FROM grid_series)
    UNION ALL
    SELECT doc_id, zone_id, feed, extracted_at, series_index, i, series_name, NULL, times[i],
           [highs[i], lows[i], means[i], rains[i]]
    FROM (
        SELECT *, unnest(generate_series(
            1, greatest(len(times), len(highs), len(lows), len(means), len(rains)))) AS i
        FROM cities
    )
)
SELECT *,
       CASE WHEN regexp_matches(day_text, '^\d{4}-\d\d-\d\d')
            THEN try_cast(day_text[:10] AS DATE) END AS local_date,
       [CASE WHEN json_type(item) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR regexp_full_match(json_extract_string(item, '$'), '-?\d+(\.\d+)?')
             THEN try_cast(json_extract_string(item, '$') AS DOUBLE) END
        FOR item IN raw] AS numbers,
       numbers[if(feed = 'weather', 3, 1)] AS measure,
       local_date IS NOT NULL AND series_name IS NOT NULL
           AND NOT (feed = 'generation' AND contains(lower(series_name), 'total')) AS is_loadable
FROM untyped
