"""End-to-end batch jobs: ingest, reconciliation, compaction, production and the dashboard."""
