-- uses: generation = current_generation
WITH days AS (
    SELECT *, coalesce(generation_mwh, 0)::DECIMAL(18, 6) AS mwh FROM generation
), ranks AS (
    SELECT zone_id, technology,
           least(7, row_number() OVER (PARTITION BY zone_id ORDER BY sum(mwh) DESC, technology) - 1)
               AS stack_rank
    FROM days GROUP BY zone_id, technology
), bands AS (
    SELECT zone_id, local_date - (isodow(local_date) - 1)::INTEGER AS week_start, stack_rank,
           if(stack_rank < 7, technology, 'Resto') AS band, sum(mwh) AS mwh
    FROM days JOIN ranks USING (zone_id, technology) GROUP BY ALL
)
SELECT zone_id, week_start, stack_rank, band AS technology, mwh::DOUBLE / 1000 AS generation_gwh,
       (sum(mwh) OVER side - mwh)::DOUBLE / 1000 AS stack_from,
       (sum(mwh) OVER side)::DOUBLE / 1000 AS stack_to
FROM bands WINDOW side AS (PARTITION BY zone_id, week_start, mwh < 0 ORDER BY stack_rank)
