-- uses: runs = all_runs, month_chunks, restatement_windows
WITH pieces AS (
    SELECT run_id, chunk_start, chunk_end FROM month_chunks
    UNION ALL
    SELECT run_id, window_start, least(window_end, last_day(window_start)) FROM restatement_windows
    UNION ALL
    SELECT run_id, last_day(window_start) + 1, window_end FROM restatement_windows
    WHERE month_count = 2
), wanted AS (
    SELECT * FROM pieces JOIN runs USING (run_id)
)
SELECT run_id, unnest(['demand', 'generation']) AS feed, chunk_start, NULL::BIGINT AS site_id,
       unnest(['demanda/evolucion', 'generacion/estructura-generacion']) AS endpoint,
       chunk_start || 'T00:00' AS start_param, chunk_end || 'T23:59' AS end_param,
       NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, 'time_trunc=day' AS other_params
FROM wanted WHERE feeds IS DISTINCT FROM 'weather'
UNION ALL
SELECT run_id, 'weather', chunk_start, site_id, 'archive', chunk_start::VARCHAR, chunk_end::VARCHAR,
       latitude, longitude,
       'daily=temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum'
           || '&timezone=Europe/Madrid'
FROM wanted JOIN weather_sites USING (zone_id) WHERE feeds IS DISTINCT FROM 'grid'
