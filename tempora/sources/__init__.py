"""Table readers, ingest jobs and stores."""
