"""DataFrame-to-DataFrame operators: ingest, merges, summaries, rankings, quality checks, scoring."""
