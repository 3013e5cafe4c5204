-- uses: generation = current_generation
SELECT zone_id, local_date, md5(technology) AS technology_id, generation_mwh, mix_share
FROM generation
