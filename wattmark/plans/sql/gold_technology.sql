-- uses: generation = current_generation
SELECT zone_id, md5(technology) AS technology_id, technology, renewable_class
FROM generation GROUP BY ALL
