"""Import historical items into bronze and compute bronze metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from threadlake.jobs.rebuilding import compute_control_totals
from threadlake.operators.items import convert_imported_items
from threadlake.sources.layers import Bronze


def import_items(
    bronze: Bronze, topic: str, items_df: DataFrame, arrival_col: str | None = None
) -> None:
    """Append items from any Spark source, such as a JSON dump or a Delta table, as one batch.

    Must run before the topic's ingest stream first starts, as it owns all later batch numbers.
    """
    table = bronze.by_topic[topic]
    if table.progress.exists():
        raise ValueError(
            f"{table.path} is already fed by a stream; publish the items instead"
        )
    table.append_batch(
        table.next_batch_no(),
        lambda: convert_imported_items(items_df, topic, arrival_col),
    )


def bronze_metrics(bronze: Bronze) -> DataFrame:
    """Return the row count and distinct id count of each raw table."""
    tables = bronze.by_topic.items()
    return compute_control_totals(
        {name: (table.read(), count_distinct("id")) for name, table in tables}
    )
