"""DataFrame operators: ingest, traffic counts, response matching, threads and audits."""
