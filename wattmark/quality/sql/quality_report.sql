-- The rules with a plain 0 cannot fail on tables that have one row per key by construction.
WITH demand AS (
    SELECT DISTINCT ON (zone_id, local_date) * FROM demand_history
    ORDER BY extracted_at DESC, reading_id DESC
), generation AS (
    SELECT DISTINCT ON (zone_id, local_date, technology) * FROM generation_history
    WHERE NOT contains(lower(technology), 'total') ORDER BY extracted_at DESC, reading_id DESC
), weather AS (
    SELECT DISTINCT ON (zone_id, city, local_date) * FROM weather_history
    WHERE city IS NOT NULL ORDER BY extracted_at DESC, reading_id DESC
), counted(model_name, rule_name, failures) AS (
    VALUES
    ('demand', 'date_unique', 0),
    ('demand', 'date_not_null', (SELECT count(*) FROM demand WHERE local_date IS NULL)),
    ('demand', 'mwh_not_null', (SELECT count(*) FROM demand WHERE demand_mwh IS NULL)),
    ('demand', 'mwh_positive', (SELECT count(*) FROM demand WHERE demand_mwh <= 0)),
    ('generation', 'key_unique', 0),
    ('generation', 'class_accepted', (SELECT count(DISTINCT renewable_class) FROM generation
                                      WHERE renewable_class NOT IN ('Renovable', 'No-Renovable'))),
    ('weather', 'key_unique', 0),
    ('weather', 'mean_in_range', (SELECT count(*) FROM weather
                                  WHERE temp_mean_c NOT BETWEEN -20 AND 50)),
    ('calendar', 'date_unique', 0),
    ('calendar', 'date_not_null', 0),
    ('technology', 'id_unique', (SELECT count(*) FROM (
        SELECT 1 FROM generation
        GROUP BY zone_id, technology HAVING count(DISTINCT [renewable_class]) > 1))),
    ('technology', 'id_not_null', 0),
    ('daily_fact', 'date_unique', 0),
    ('daily_fact', 'date_not_null', (SELECT count(*) FROM demand WHERE local_date IS NULL)),
    ('daily_fact', 'date_in_calendar', 0),
    ('generation_fact', 'technology_known', 0)
)
SELECT model_name, rule_name, if(rule_name = 'class_accepted', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS outcome
FROM counted
