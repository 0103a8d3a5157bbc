"""Turn wafer test measurements into maps, images, verdicts and yield reports."""

from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Sequence
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import SparkSession

from waferline.plans.maintenance import backfill_maps, onboard_products
from waferline.plans.refresh import LAYERS, refresh_layers
from waferline.plans.silver import update_images
from waferline.queries.catalog import all_queries
from waferline.schema import (
    CHIP_LIMITS_SCHEMA,
    MAP_SOURCE,
    PRODUCT_RULES_SCHEMA,
    START_TIME_COL,
)
from waferline.session import build_session
from waferline.settings import Bounds, Scoring, Selection
from waferline.sources.namespace import Namespace
from waferline.sources.readers import scan_table
from waferline.streaming.silver_update import update_silver


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the requested subcommand; see ``--help`` for the list."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
    elif args.command == "query":
        _run_query(build_session(args.local), args)
    else:
        _run_job(build_session(args.local), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    query, options = all_queries()[args.name], {}
    if args.namespace:
        if "namespace" not in signature(query).parameters:
            raise SystemExit(f"{args.name} keeps no tables; use --output")
        options["namespace"] = Namespace(spark, args.namespace, args.location)
    result_df = query(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_job(spark: SparkSession, args: Arguments) -> None:
    rules_df = scan_table(spark, args.rules, PRODUCT_RULES_SCHEMA)
    limits_df = scan_table(spark, args.limits, CHIP_LIMITS_SCHEMA)
    namespace = Namespace(spark, args.namespace, args.location)
    source = args.source
    selection = Selection(args.process, args.series_suffix, args.since)
    bounds = Bounds(args.low, args.high)
    if args.command == "update":
        files_per_batch = args.files_per_batch
        update_silver(
            namespace, source, rules_df, limits_df, selection, bounds, files_per_batch
        )
    elif args.command == "refresh":
        as_of_col = START_TIME_COL if args.date_by == "start" else None
        scoring = Scoring(args.threshold, args.model_version, as_of_col)
        refresh_layers(
            namespace,
            source,
            rules_df,
            limits_df,
            selection,
            bounds,
            scoring,
            args.only,
        )
    elif args.command == "onboard":
        measurements_df = scan_table(spark, source, MAP_SOURCE)
        new_rules_df = scan_table(spark, args.new_rules, PRODUCT_RULES_SCHEMA)
        maps_df = onboard_products(
            namespace,
            measurements_df,
            rules_df,
            new_rules_df,
            limits_df,
            selection,
            bounds,
        )
        maps_df.groupBy("chip", "image_state").count().show()
    else:
        backfill_maps(
            namespace, scan_table(spark, source, MAP_SOURCE), rules_df, selection
        )
        update_images(namespace, limits_df, bounds)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="waferline", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    job_parents = [_build_job_options_parser()]

    update = subparsers.add_parser(
        "update", parents=job_parents, help="add new rows to maps and images"
    )
    update.add_argument(
        "--files-per-batch", type=int, help="split a backlog into batches"
    )

    refresh = subparsers.add_parser(
        "refresh", parents=job_parents, help="rebuild the silver and gold tables"
    )
    refresh.add_argument("--only", nargs="+", choices=[table.name for table in LAYERS])
    refresh.add_argument("--threshold", type=float, default=Scoring.threshold)
    refresh.add_argument("--model-version", default=Scoring.model_version)
    refresh.add_argument(
        "--date-by",
        choices=["start", "now"],
        default="start",
        help="what dates a prediction",
    )

    subparsers.add_parser(
        "backfill", parents=job_parents, help="add the runs from before --since"
    )

    onboard = subparsers.add_parser(
        "onboard", parents=job_parents, help="add products and their history"
    )
    onboard.add_argument(
        "--new-rules", required=True, help="their rules: table name or path"
    )

    subparsers.add_parser("list", help="describe the ready-made queries")
    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; otherwise its head is shown"
    )
    _add_namespace_arguments(query, required=False)
    return parser


def _build_job_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--source", required=True, help="measurements: table name or path"
    )
    parser.add_argument(
        "--rules", required=True, help="product rules: table name or path"
    )
    parser.add_argument(
        "--limits", required=True, help="chip limits: table name or path"
    )
    _add_namespace_arguments(parser, required=True)
    parser.add_argument("--process", default=Selection.process)
    parser.add_argument("--series-suffix", default=Selection.series_suffix)
    parser.add_argument(
        "--since",
        type=_parse_timestamp,
        default=Selection.earliest_start,
        help="earliest start, in UTC",
    )
    parser.add_argument("--low", type=float, help="centred value drawn as black")
    parser.add_argument("--high", type=float, help="centred value drawn as white")
    return parser


def _add_namespace_arguments(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--namespace", required=required, help="namespace of the tables to keep"
    )
    parser.add_argument(
        "--location", help="the namespace's folder, if not in the warehouse"
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
