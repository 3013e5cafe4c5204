-- Each zone's renewable and total generation per day.
-- uses: generation = current_generation
SELECT zone_id, local_date,
       sum(if(renewable_class = 'Renovable', generation_mwh, NULL)::DECIMAL(18, 6))::DOUBLE
           AS renewable_mwh,
       sum(generation_mwh::DECIMAL(18, 6))::DOUBLE AS total_mwh
FROM generation GROUP BY ALL
