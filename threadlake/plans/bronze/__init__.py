"""Topic ingestion and raw table monitoring."""
