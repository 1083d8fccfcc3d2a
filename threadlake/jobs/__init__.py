"""Batch jobs that read and write lake layers at caller-provided locations."""
