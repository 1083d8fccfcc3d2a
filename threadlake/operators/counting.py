"""Term and document frequencies for array columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    posexplode_outer,
    size,
)


def count_term_and_doc_frequencies(
    comments: DataFrame, array_col: str, term_col: str, count_col: str
) -> DataFrame:
    """Count each term's occurrences (`count_col`) and the rows containing it (`comment_count`).

    Each array is concatenated with its distinct elements before exploding. Both metrics are then
    plain counts that benefit from map-side aggregation, unlike a distinct count of ids.
    """
    all_and_distinct = concat(array_col, array_distinct(array_col))
    exploded = comments.select(
        size(array_col).alias("size"), all_and_distinct.alias("listed_twice")
    ).select("size", posexplode_outer("listed_twice").alias("at", term_col))
    is_occurrence = col("at") < col("size")
    return (
        exploded.filter(col(term_col).isNotNull())
        .groupBy(term_col)
        .agg(
            count_if(is_occurrence).alias(count_col),
            count_if(~is_occurrence).alias("comment_count"),
        )
    )
