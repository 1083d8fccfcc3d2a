"""Streaming queries that run until all available data is processed."""
