"""Plans: ingest, warehouse models, reports, audits, checks and the jobs that run them."""
