"""Reading feeds and stored tables; ingest and CSV export."""
