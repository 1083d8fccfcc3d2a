"""Publish newly fetched items to the topics, or backfill the topics from bronze."""

from threadlake.operators.collection import build_front_page_records, filter_unpublished
from threadlake.operators.copies import get_latest_records
from threadlake.operators.items import to_records
from threadlake.sources.layers import Bronze, ApiTables
from threadlake.sources.topics import Topics


def publish_front_page(api_tables: ApiTables, topics: Topics) -> None:
    """Publish front page stories and their first replies, skipping any already published.

    Records are deduplicated against the topics themselves, so this also works across restarts.
    """
    records_df = build_front_page_records(
        api_tables.polls.read(), api_tables.responses.read()
    )
    topics.publish(filter_unpublished(records_df, topics.read()))


def backfill_topic(bronze: Bronze, topics: Topics, topic: str) -> None:
    """Republish each item's latest bronze record to a topic whose retention has expired."""
    topics.publish(to_records(get_latest_records(bronze.by_topic[topic].read()), topic))
