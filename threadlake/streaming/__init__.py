"""Structured Streaming jobs.

Each `start_` function returns running queries that resume from the checkpoint stored alongside
their target table. If `every` is set to a trigger interval, such as "30 seconds", they run until
stopped. Otherwise they process all available data and terminate.
"""
