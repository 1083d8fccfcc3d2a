"""SQL access to the stored silver and gold tables."""

from pyspark.sql import DataFrame

from threadlake.operators.views import run_sql_with_views
from threadlake.sources.layers import Gold, Silver, list_stored_tables

# Pre-aggregate replies per story so that a very large thread cannot skew the join.
DOMAIN_SENTIMENT_SQL = """
    WITH replies AS (
        SELECT parent, count(*) AS size, count_if(sentiment_result = 'pos') AS friendly,
               count_if(sentiment_result = 'neg') AS hostile
        FROM comments_sentiment
        GROUP BY parent
    )
    SELECT domain, sum(size) AS comment_count, sum(friendly) AS positive, sum(hostile) AS negative,
           (20000 * sum(friendly) + sum(size)) DIV (2 * sum(size)) / 100 AS positive_pct
    FROM replies JOIN stories ON parent = id
    WHERE domain <> ''
    GROUP BY domain
    HAVING comment_count >= :min_comments
    ORDER BY comment_count DESC, domain
    LIMIT :places
"""


def execute_sql(
    silver: Silver, gold: Gold, statement: str, **params: object
) -> DataFrame:
    """Run Spark SQL with each stored silver and gold table exposed as a view of the same name."""
    views = {table.name: table.read() for table in list_stored_tables(silver, gold)}
    return run_sql_with_views(views, statement, **params)
