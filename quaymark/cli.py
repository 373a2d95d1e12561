"""Build, update and query an order-fulfilment warehouse."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from inspect import getdoc
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

from quaymark.errors import DataCheckError, IncompleteTableError
from quaymark.layers.star import DATE_KEYS, Star
from quaymark.measures import catalog
from quaymark.measures.selection import Selection
from quaymark.plans import deliveries, marts, merge, publish, rebuild, stages
from quaymark.queries.registry import QUERIES
from quaymark.session import build_session
from quaymark.sources import schemas
from quaymark.sources.warehouse import TABLES, Warehouse
from quaymark.streaming.ingest import BronzeIngest, SilverUpsert
from quaymark.streaming.monitors import DailyLateRate, OrderTracker, QualityMonitor

STREAMS = {
    "bronze": BronzeIngest,
    "silver": SilverUpsert,
    "late-rate": DailyLateRate,
    "orders": OrderTracker,
    "quality": QualityMonitor,
}

log = logging.getLogger("quaymark")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code: 1 if the data failed a check, else 0."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(name, indent(getdoc(query).replace("\n\n", "\n"), "    "), sep="\n")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except (DataCheckError, IncompleteTableError) as exc:
        log.error("%s", exc)
        return 1
    if args.output:
        result.write.save(args.output, format=args.format, header=True, escape='"')
    else:
        result.show(args.rows, truncate=40)
    return 0


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a folder of tables."""
    return QUERIES[args.name](spark, args.data)


def _evaluate_measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate business measures for a grouping and filters of your own."""
    filters = defaultdict(list)
    for column, value in args.where:
        filters[column].append(value)
    selection = Selection(tuple(args.by), dict(filters), args.date_role)
    return catalog.evaluate_measures(
        Star.from_folder(spark, args.data), args.names, selection
    )


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build bronze, silver and gold from CSV files and publish the views."""
    return rebuild.rebuild_warehouse(
        spark, args.source, args.warehouse, args.resume, args.database
    )


def _load_incremental(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the CSV files that are not loaded yet to all layers, without a rebuild."""
    warehouse = Warehouse(spark, args.warehouse)
    deliveries.ingest_new_files(warehouse, args.source)
    return warehouse.row_counts(*rebuild.ROW_COUNT_TABLES)


def _merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a feed to the star and its customers, and restate the stored OTIF months."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_df = spark.read.schema(schemas.to_ddl(schemas.FEED_SCHEMA)).parquet(args.feed)
    affected_months = merge.merge_feed(warehouse, feed_df)
    if warehouse.has("otif_monthly"):
        marts.restate_otif(warehouse, Star.from_warehouse(warehouse), affected_months)
    merge.upsert_customers(warehouse, feed_df)
    return warehouse.read("line_changes").groupBy("merge_action").count()


def _rebuild_marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the flat export, the dashboard table, the sketches and the monthly OTIF table."""
    return marts.write_marts(Warehouse(spark, args.warehouse))


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the gold layer in the catalog and count the rows behind every name."""
    publish.publish_warehouse(Warehouse(spark, args.warehouse), args.database)
    return publish.smoke_test_views(spark, args.database)


def _preview_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show five rows of a warehouse table."""
    return stages.preview_table(Warehouse(spark, args.warehouse), args.table)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Follow the files that land in a folder, resuming where the job last stopped."""
    job = STREAMS[args.job](spark, args.state)
    job.start(args.landing, args.every, args.batch_bytes).awaitTermination()
    return job.result()


def _parse_filter(text: str) -> tuple[str, str | int | None]:
    column, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("write a filter as COLUMN=VALUE")
    if not value:
        return column, None
    return column, int(value) if schemas.DIM_DATE_SCHEMA.get(column) == "int" else value


def _build_parser() -> ArgumentParser:
    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write the whole result to this new folder"
    )
    output_options.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    output_options.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    data_options = ArgumentParser(add_help=False)
    data_options.add_argument(
        "--data", required=True, help="a folder of <table>.parquet, such as a layer"
    )
    warehouse_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the folder that holds the layers"
    )
    database_options = ArgumentParser(add_help=False)
    database_options.add_argument(
        "--database", default=publish.DATABASE, help="where to publish the views"
    )

    parser = ArgumentParser(prog="quaymark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="List the ready-made queries and what each is for."
    )

    def add_command(
        name: str, handler: Callable, *options: ArgumentParser
    ) -> ArgumentParser:
        help_text = getdoc(handler)
        parents = [*options, output_options]
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", _run_query, data_options)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )

    measures_parser = add_command("measures", _evaluate_measures, data_options)
    measures_parser.add_argument(
        "names",
        nargs="+",
        choices=catalog.MEASURES,
        metavar="MEASURE",
        help="any of %(choices)s",
    )
    measures_parser.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    measures_parser.add_argument(
        "--where",
        type=_parse_filter,
        action="append",
        default=[],
        metavar="COLUMN=VALUE",
        help="repeat a column to allow several values; an empty value stands for null",
    )
    measures_parser.add_argument("--date-role", choices=DATE_KEYS, default="order_date")

    rebuild_parser = add_command(
        "rebuild", _rebuild, warehouse_options, database_options
    )
    rebuild_parser.add_argument(
        "--source", required=True, help="a CSV file, or a folder of them"
    )
    rebuild_parser.add_argument(
        "--resume", action="store_true", help="skip the finished stages"
    )

    incremental_parser = add_command("add", _load_incremental, warehouse_options)
    incremental_parser.add_argument(
        "--source", required=True, help="a CSV file, or a folder of them"
    )

    merge_parser = add_command("merge", _merge_feed, warehouse_options)
    merge_parser.add_argument(
        "--feed", required=True, help="Parquet files of feed messages"
    )

    add_command("marts", _rebuild_marts, warehouse_options)
    add_command("publish", _publish, warehouse_options, database_options)
    add_command("peek", _preview_table, warehouse_options).add_argument(
        "table", choices=TABLES, metavar="TABLE"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--state", required=True, help="the job's own tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="read at most this much per batch"
    )
    return parser
