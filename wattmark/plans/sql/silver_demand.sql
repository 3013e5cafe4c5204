-- uses: current_entries
SELECT zone_id, local_date, measure AS demand_mwh, extracted_at
FROM current_entries WHERE feed = 'demand'
