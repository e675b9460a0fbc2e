"""Star schema jobs: CSV ingestion, full refreshes of the marts and incremental loads."""
