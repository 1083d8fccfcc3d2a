"""Data quality and health reports for a lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from threadlake.operators import audit
from threadlake.operators.items import count_rejects
from threadlake.operators.rows import union_with_label
from threadlake.operators.windows import reconcile_comment_counts
from threadlake.schemas import COMMENTS, STORIES
from threadlake.sources.layers import Bronze, Gold, Silver


def audit_reports(bronze: Bronze, silver: Silver, gold: Gold) -> dict[str, DataFrame]:
    """Report on bronze ingestion (newest first) and on each downstream stage that drops rows."""
    raw_dfs = {topic: table.read_or_empty() for topic, table in bronze.by_topic.items()}

    def union_table_reports(report_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return union_with_label(
            "table_name", {topic: report_fn(df) for topic, df in raw_dfs.items()}
        )

    return {
        "versions": union_table_reports(audit.commit_history).orderBy(
            desc("version_no")
        ),
        "batches": union_table_reports(audit.batch_health).orderBy(desc("batch_no")),
        "offsets": union_table_reports(audit.offset_coverage),
        "rejects": count_rejects(bronze.rejects.read_or_empty()),
        "cleaning": audit.count_cleaning_outcomes(raw_dfs[STORIES], raw_dfs[COMMENTS]),
        "lateness": reconcile_comment_counts(
            silver.comment_feed.read_or_empty(),
            gold.sentiment_real_time.read_or_empty(),
        ),
    }
