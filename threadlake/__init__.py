"""Medallion-architecture analytics for a discussion site's stories and comments, on Apache Spark."""
