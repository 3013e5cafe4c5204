-- uses: current_generation
WITH openings AS (
    SELECT *, row_number() OVER series AS place,
           count(*) OVER (PARTITION BY zone_id, technology) AS places
    FROM current_generation WINDOW series AS (PARTITION BY zone_id, technology ORDER BY local_date)
    QUALIFY place = 1 OR renewable_class IS DISTINCT FROM lag(renewable_class) OVER series
)
SELECT zone_id, technology, local_date AS valid_from, lead(local_date) OVER series - 1 AS valid_to,
       renewable_class, row_number() OVER series AS version_number,
       coalesce(lead(place) OVER series, places + 1) - place AS day_count
FROM openings WINDOW series AS (PARTITION BY zone_id, technology ORDER BY local_date)
