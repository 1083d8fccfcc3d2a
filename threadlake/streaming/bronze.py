"""Streaming ingestion from topics into bronze tables."""

from pyspark.sql.streaming import StreamingQuery

from threadlake.operators.items import parse_items, get_rejected_records
from threadlake.sources.layers import Bronze
from threadlake.sources.topics import Topics
from threadlake.streaming.running import start_appending


def start_topic_ingest(
    topics: Topics, bronze: Bronze, topic: str, every: str | None = None
) -> StreamingQuery:
    """Parse a topic's records and append them to its bronze table with an ingestion timestamp.

    Duplicate and malformed records are stored too, since bronze is the complete ingestion history.
    """
    table = bronze.by_topic[topic]
    items = parse_items(topics.stream([topic], table.progress), topic)
    return start_appending(items, table, every)


def start_ingest(
    topics: Topics, bronze: Bronze, every: str | None = None
) -> list[StreamingQuery]:
    """Start one independent ingest stream per topic."""
    return [
        start_topic_ingest(topics, bronze, topic, every) for topic in bronze.by_topic
    ]


def start_quarantine(
    topics: Topics, bronze: Bronze, every: str | None = None
) -> StreamingQuery:
    """Quarantine the raw bytes of unparseable records so they outlive topic retention."""
    records = topics.stream(list(bronze.by_topic), bronze.rejects.progress)
    return start_appending(get_rejected_records(records), bronze.rejects, every)
