"""Data sources and sinks: topics, tables and shared scratch storage."""
