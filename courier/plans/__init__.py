"""End-to-end batch jobs: archive ingest, reports and incremental re-ingest."""
