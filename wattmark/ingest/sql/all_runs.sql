-- Daily runs and backfills.
SELECT * FROM extract_runs
