"""Statistical models, fitted independently per zone with all zones processed in parallel."""
