-- The runs that are not backfills.
SELECT * FROM extract_runs WHERE run_kind <> 'backfill'
