"""Run jobs against a data lake: a directory containing `bronze`, `silver` and `gold` layers."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from threadlake.jobs.audit import audit_reports
from threadlake.jobs.bronze import import_items
from threadlake.jobs.dashboard import Dashboard
from threadlake.jobs.end_to_end import run_pipeline_cycle
from threadlake.jobs.gold import TextProcessors, run_enrichment
from threadlake.jobs.publish import publish_front_page, backfill_topic
from threadlake.jobs.silver import rebuild_features, run_cleaning
from threadlake.jobs.sql import execute_sql
from threadlake.models.classifier import TermClassifier, fit_term_classifier
from threadlake.models.tagger import NameTagger, fit_tagger
from threadlake.operators.gazetteer import Gazetteer
from threadlake.operators.keywords import KeywordRules
from threadlake.operators.sentiment import LexiconLabeller
from threadlake.plans.catalog import discover_queries
from threadlake.schemas import COMMENTS, STORIES
from threadlake.session import create_cluster_session, create_local_session
from threadlake.sources.lake import Lake
from threadlake.sources.layers import ApiTables, LanguageResources, StorageConfig
from threadlake.sources.tables import PARQUET
from threadlake.sources.topics import FileTopics, KafkaTopics, Topics
from threadlake.sources.versions import IDS_PER_BLOCK
from threadlake.streaming import gold as live_gold
from threadlake.streaming.bronze import start_ingest, start_quarantine
from threadlake.streaming.current import start_incremental_refresh
from threadlake.streaming.running import await_streams, await_upstream_if_bounded
from threadlake.streaming.silver import start_comment_feed, start_story_feed

# argparse settings for each command parameter, keyed by parameter name.
ARGUMENTS = {
    "topic": {"choices": [STORIES, COMMENTS]},
    "path": {"help": "a table whose columns are named like the site's JSON fields"},
    "source": {"help": "its Spark format, e.g. json, parquet, orc or delta"},
    "arrival": {
        "help": "its timestamp column that tells which copy of an item is newest"
    },
    "statement": {
        "help": "Spark SQL over the stored silver and gold tables, by their names"
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "models": {"help": "the folder of the learned models"},
    "every": {"help": "keep running with this trigger, e.g. '30 seconds'"},
    "mergeable": {
        "action": "store_true",
        "help": "lay the tables out for later merges",
    },
    "rows": {"type": int, "help": "how many rows to print"},
}


class Commands:
    """Each public method is a CLI subcommand, and its parameters are that command's arguments."""

    def __init__(self, spark: SparkSession, lake: Lake, inputs: str, topics: Topics):
        self._spark = spark
        self._inputs = inputs
        self._topics = topics
        self._bronze = lake.bronze
        self._silver = lake.silver
        self._gold = lake.gold
        self._mergeable = Lake(
            spark, lake.folder, replace(lake.storage, mergeable=True)
        )
        self._language = LanguageResources(spark, inputs)

    def load(
        self, topic: str, path: str, source: str = "json", arrival: str | None = None
    ) -> None:
        """Import historical items into bronze."""
        import_items(
            self._bronze, topic, self._spark.read.load(path, format=source), arrival
        )

    def publish(self) -> None:
        """Publish the fetched front page stories and their first replies to the topics."""
        publish_front_page(ApiTables(self._spark, self._inputs), self._topics)

    def refill(self, topic: str) -> None:
        """Backfill a topic with the latest bronze record for each item."""
        backfill_topic(self._bronze, self._topics, topic)

    def ingest(self, every: str | None = None) -> None:
        """Stream both topics into bronze and quarantine malformed records."""
        quarantine_stream = start_quarantine(self._topics, self._bronze, every)
        await_streams(
            *start_ingest(self._topics, self._bronze, every), quarantine_stream
        )

    def silver(self, mergeable: bool = False) -> None:
        """Rebuild the clean stories and comments from bronze."""
        silver = self._mergeable.silver if mergeable else self._silver
        run_cleaning(self._bronze, silver).show()

    def features(self) -> None:
        """Rebuild the wide silver feature tables used for exploratory analysis."""
        rebuild_features(self._bronze, self._silver)

    def train(self, models: str) -> None:
        """Train a sentiment classifier and an entity tagger, and save them to a new directory."""
        comments_df = self._silver.comments.read()
        ratings_df = self._language.ratings.read()
        fit_term_classifier(comments_df, ratings_df).save(f"{models}/sentiment")
        fit_tagger(self._language.tagged.read()).save(f"{models}/names")

    def gold(self, models: str | None = None) -> None:
        """Rebuild the batch gold tables using word lists or trained models."""
        run_enrichment(self._silver, self._gold, self._tools(models)).show()

    def cycle(self, models: str | None = None) -> None:
        """Ingest new topic records, then rebuild silver and gold."""
        run_pipeline_cycle(
            self._topics, self._bronze, self._silver, self._gold, self._tools(models)
        ).show()

    def merge(self, models: str | None = None, every: str | None = None) -> None:
        """Merge new bronze rows into mergeable silver tables and refresh the batch gold tables."""
        silver = self._mergeable.silver
        gold = self._mergeable.gold
        await_streams(
            start_incremental_refresh(
                self._bronze, silver, gold, self._tools(models), every
            )
        )

    def live(self, models: str | None = None, every: str | None = None) -> None:
        """Clean new items and update the real-time sentiment, keyword and domain tables."""
        story_feed = self._silver.story_feed
        comment_feed = self._silver.comment_feed
        gold = self._gold
        processors = self._tools(models)
        keywords_table = gold.keywords_real_time
        await_streams(
            await_upstream_if_bounded(
                start_story_feed(self._bronze.stories, story_feed, every), every
            ),
            await_upstream_if_bounded(
                start_comment_feed(self._bronze.comments, comment_feed, every=every),
                every,
            ),
            *live_gold.start_live_sentiment(
                comment_feed, gold, processors.label, every
            ),
            live_gold.start_complete_keyword_windows(
                comment_feed, keywords_table, processors.rules, every
            ),
            live_gold.start_domain_totals(
                gold.label_feed, story_feed, gold.domains_real_time, every
            ),
        )

    def dashboard(self, rows: int = 30) -> None:
        """Print the dashboard's panels."""
        _show_reports(Dashboard(self._gold).panels(), rows)

    def audit(self, rows: int = 20) -> None:
        """Print bronze commit history, health metrics and counts of rows dropped downstream."""
        _show_reports(audit_reports(self._bronze, self._silver, self._gold), rows)

    def sql(self, statement: str, rows: int = 20) -> None:
        """Run a SQL statement against the stored silver and gold tables."""
        execute_sql(self._silver, self._gold, statement).show(rows, truncate=False)

    def query(self, name: str, rows: int = 20) -> None:
        """Run a predefined query against the inputs directory without modifying the lake."""
        discover_queries()[name](self._spark, self._inputs).show(rows)

    def _tools(self, models: str | None) -> TextProcessors:
        resources = self._language
        rules = KeywordRules(resources.stop_words.read(), resources.lemmas.read())
        if models:
            tagger = NameTagger.load(self._spark, f"{models}/names")
            return TextProcessors(
                TermClassifier.load(f"{models}/sentiment"), tagger, rules
            )
        labeller = LexiconLabeller(resources.lexicon.read())
        return TextProcessors(labeller, Gazetteer(resources.names.read()), rules)


def _show_reports(reports: Mapping[str, DataFrame], num_rows: int) -> None:
    for title, report_df in reports.items():
        print(title)
        report_df.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadlake", description=__doc__)
    parser.add_argument("--lake", default="lake", help="the folder of the layers")
    parser.add_argument(
        "--format", default=PARQUET, help="its tables' format: parquet or orc"
    )
    parser.add_argument(
        "--ids-per-block", type=int, default=IDS_PER_BLOCK, help="when mergeable"
    )
    parser.add_argument(
        "--inputs", help="fetched tables and word lists (default: LAKE/inputs)"
    )
    parser.add_argument(
        "--topics", help="the folder of a Parquet topic log (default: LAKE/topics)"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="use Kafka topics instead")
    parser.add_argument(
        "--kafka-prefix", default="", help="what their names start with"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
            else:
                option = f"--{parameter.name}"
                subparser.add_argument(
                    option, default=parameter.default, **ARGUMENTS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("threadlake").setLevel(logging.INFO)
    spark = spark or (
        create_local_session(args.local) if args.local else create_cluster_session()
    )
    lake = Lake(
        spark, args.lake, StorageConfig(args.format, ids_per_block=args.ids_per_block)
    )
    if args.kafka:
        topics = KafkaTopics(spark, args.kafka, args.kafka_prefix)
    else:
        topics = FileTopics(spark, args.topics) if args.topics else lake.topics
    commands = Commands(spark, lake, args.inputs or f"{lake.folder}/inputs", topics)
    command = getattr(commands, args.command)
    command(
        **{name: getattr(args, name) for name in inspect.signature(command).parameters}
    )
