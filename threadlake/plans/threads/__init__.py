"""Queries that resolve replies to their root stories."""
