"""Event-time window aggregations of sentiment and keywords, for batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    window,
)

from threadlake.functions.times import (
    instant_from_utc,
    seconds_from_utc,
    utc_from_instant,
)
from threadlake.operators.keywords import KeywordRules, explode_keywords
from threadlake.operators.ranking import get_top_n_per_group
from threadlake.operators.sentiment import RATIO_COLUMNS, aggregate_sentiment

# Window durations, slide interval and watermark delay, in minutes.
SENTIMENT_WINDOW = 5
KEYWORD_WINDOW = 10
KEYWORD_SLIDE = 2
WATERMARK_DELAY = 10

WINDOW_SECONDS = 60 * KEYWORD_WINDOW
PANE_SECONDS = 60 * KEYWORD_SLIDE
HOUR_SECONDS = 3600

# An hour with up to this many comments, about a megabyte of text, is not worth splitting.
SMALL_HOUR_COMMENTS = 5_000


def sentiment_windows(labelled_comments: DataFrame) -> DataFrame:
    """Aggregate sentiment per tumbling window. Streams evict a window's state once it closes."""
    watermarked = (
        labelled_comments.filter(col("posted_at").isNotNull())
        .withColumn("event_time", instant_from_utc(col("posted_at")))
        .withWatermark("event_time", f"{WATERMARK_DELAY} minutes")
    )
    sentiment_counts = aggregate_sentiment(
        watermarked, window("event_time", f"{SENTIMENT_WINDOW} minutes")
    )
    return sentiment_counts.select(
        utc_from_instant(col("window.start")).alias("window_start"),
        utc_from_instant(col("window.end")).alias("window_end"),
        *(col(name).alias(output_name) for name, output_name in RATIO_COLUMNS.items()),
    )


def reconcile_comment_counts(
    comments: DataFrame, closed_windows: DataFrame
) -> DataFrame:
    """Reconcile timestamped comment counts in one row, once the sentiment stream has caught up.

    Each comment is counted in a closed window, pending in an open one, or dropped as late.
    Spark's own late-row metric undercounts because it is measured after partial aggregation.
    """
    event_times = comments.select(
        seconds_from_utc(col("posted_at")).alias("second")
    ).dropna()
    watermark = F.max("second") - 60 * WATERMARK_DELAY
    first_open_start = event_times.agg(
        watermark - pmod(watermark, lit(60 * SENTIMENT_WINDOW))
    ).scalar()
    closed_count = closed_windows.agg(
        coalesce(F.sum("total_comments"), lit(0))
    ).scalar()
    return (
        event_times.select((col("second") >= first_open_start).alias("is_open"))
        .agg(
            F.count("*").alias("arrived"), count_if("is_open").alias("in_open_windows")
        )
        .withColumn("in_closed_windows", closed_count)
        .withColumn(
            "dropped_late", expr("arrived - in_open_windows - in_closed_windows")
        )
    )


def keyword_windows(comments: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count keyword occurrences per sliding window over historical comments.

    Comment text is far smaller than its exploded keyword rows, so comments are partitioned by hour
    first, and panes and windows are then aggregated without another shuffle. Only skewed hours
    that are too large for one task are shuffled by keyword.
    """
    # Rows are exploded after this shuffle, so it needs more partitions than other shuffles.
    num_partitions = 4 * int(
        comments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hour = col("hour")
    with_hours = (
        _assign_panes(comments)
        .select("*", explode_pane_hours())
        .withColumn("hour", hour.cast("int"))
    )
    skewed_hours = (
        _find_skewed_hours(with_hours, num_partitions // 2) if rules.is_inline else {}
    )
    # Skip pre-partitioning if a join would reshuffle the words or most rows are in skewed hours.
    if not rules.is_inline or sum(skewed_hours.values()) > 0.5:
        return aggregate_panes_to_windows(
            count_keywords_per_pane(comments, rules)
        ).drop("hour")

    is_skewed = hour.isin(list(skewed_hours))
    non_skewed = with_hours.filter(~is_skewed).repartitionById(num_partitions, hour)
    windows = aggregate_panes_to_windows(
        count_keywords_per_pane(non_skewed, rules, "hour"), is_gathered=True
    )
    if skewed_hours:
        panes = _range_partition_panes(
            count_keywords_per_pane(with_hours.filter(is_skewed), rules, "hour").drop(
                "last_use"
            )
        )
        windows = windows.union(aggregate_panes_to_windows(panes, is_gathered=True))
    return windows.drop("hour")


def count_keywords_per_pane(
    comments: DataFrame, rules: KeywordRules, *group_cols: str
) -> DataFrame:
    """Count keyword occurrences per pane, a time bucket one slide interval long.

    Panes do not overlap, so each occurrence is counted once rather than five times. `pane_start`
    and `last_use` are in epoch seconds. `group_cols` are additional grouping columns.
    """
    occurrences = explode_keywords(
        _assign_panes(comments), rules, "second", "pane_start", *group_cols
    )
    return occurrences.groupBy("pane_start", "keyword", *group_cols).agg(
        F.count("*").alias("occurrences"), F.max("second").alias("last_use")
    )


def sum_panes(panes: DataFrame) -> DataFrame:
    return panes.groupBy("pane_start", "keyword").agg(
        F.sum("occurrences").alias("occurrences"), F.max("last_use").alias("last_use")
    )


def explode_pane_hours() -> Column:
    """Explode a pane into one or two rows, one per `hour` in which any of its windows starts."""
    start = col("pane_start")
    hours = array(
        _to_epoch_hour(start - WINDOW_SECONDS + PANE_SECONDS), _to_epoch_hour(start)
    )
    return explode(array_distinct(hours)).alias("hour")


def aggregate_panes_to_windows(
    panes: DataFrame, is_gathered: bool = False
) -> DataFrame:
    """Sum keyword counts per sliding window, including the `hour` in which the window starts.

    Panes are shuffled before being exploded into windows, so no later shuffle is needed. Set
    `is_gathered` if they already have `hour` from `explode_pane_hours` and are partitioned by it.
    """
    if not is_gathered:
        panes = _range_partition_panes(
            panes.select("pane_start", "keyword", "occurrences", explode_pane_hours())
        )
    lag = explode(lit(list(range(0, WINDOW_SECONDS, PANE_SECONDS))))
    start = col("start")
    return (
        panes.withColumn("lag", lag)
        .withColumn("start", col("pane_start") - col("lag"))
        .filter(_to_epoch_hour(start) == col("hour"))
        .groupBy("hour", "start", "keyword")
        .agg(F.sum("occurrences").alias("occurrences"))
        .select(
            utc_from_instant(timestamp_seconds(start)).alias("window_start"),
            utc_from_instant(timestamp_seconds(start + WINDOW_SECONDS)).alias(
                "window_end"
            ),
            "keyword",
            "occurrences",
            "hour",
        )
    )


def merge_window_counts(existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Sum existing and new keyword window counts, in the layout of `aggregate_panes_to_windows`."""
    return (
        existing_counts.withColumn(
            "hour", _to_epoch_hour(seconds_from_utc(col("window_start")))
        )
        .unionByName(new_counts)
        .repartitionByRange("hour", "keyword")
        .groupBy("hour", "window_start", "window_end", "keyword")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def compute_pane_watermark(panes: DataFrame) -> int:
    """Return the watermark in epoch seconds. If `panes` is empty, it precedes every window."""
    return (panes.agg(F.max("last_use")).first()[0] or 0) - 60 * WATERMARK_DELAY


def get_newly_closed_windows(
    panes: DataFrame, old_watermark: int, new_watermark: int
) -> DataFrame:
    """Return the keyword windows closed by advancing from `old_watermark` to `new_watermark`."""
    end = seconds_from_utc(col("window_end"))
    return aggregate_panes_to_windows(open_panes(panes, old_watermark)).filter(
        end.between(old_watermark + 1, new_watermark)
    )


def open_panes(panes: DataFrame, watermark: int) -> DataFrame:
    """Return the panes that belong to at least one open window."""
    return panes.filter(col("pane_start") + WINDOW_SECONDS > watermark)


def get_top_keywords_per_window(windows: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most frequent keywords in each window."""
    window_cols = ["window_start", "window_end"]
    counts = windows.select(*window_cols, "keyword", "occurrences")
    return get_top_n_per_group(
        counts, window_cols, [desc("occurrences"), asc("keyword")], n
    )


def _assign_panes(comments: DataFrame) -> DataFrame:
    """Drop comments without a timestamp and add `second` and `pane_start` in epoch seconds."""
    return (
        comments.filter(col("posted_at").isNotNull())
        .withColumn("second", seconds_from_utc(col("posted_at")))
        .withColumn("pane_start", col("second") - pmod("second", lit(PANE_SECONDS)))
    )


def _find_skewed_hours(df: DataFrame, num_partitions: int) -> dict[int, float]:
    """Map hours to row fractions above `1 / num_partitions`; fewer than `num_partitions` qualify."""
    row_counts = dict(
        df.rollup("hour").count().orderBy(desc("count")).take(num_partitions + 1)
    )
    total = row_counts.pop(None, 0)
    threshold = max(total / num_partitions, SMALL_HOUR_COMMENTS)
    return {
        hour: count / total for hour, count in row_counts.items() if count > threshold
    }


def _range_partition_panes(panes: DataFrame) -> DataFrame:
    """Range-partition panes so that small hours stay in one partition and skewed ones are split."""
    return panes.repartitionByRange("hour", "keyword")


def _to_epoch_hour(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / HOUR_SECONDS)
