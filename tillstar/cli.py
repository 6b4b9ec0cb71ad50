"""Run a job, query metrics, search security findings, watch a directory for CSV files, or compact a lake."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstar.contract import RETAIL
from tillstar.plans.cost.budgets import cost_metrics
from tillstar.plans.daily.upkeep import compact_lake
from tillstar.plans.loyalty.metric_model import loyalty_metrics
from tillstar.plans.models.catalog import Models
from tillstar.plans.search import requests
from tillstar.registry import JOBS
from tillstar.session import build_session
from tillstar.settings import Settings
from tillstar.sources.inputs import create_literal_df, read_input
from tillstar.sources.tables import MIN_FILES_TO_COMPACT, Lake
from tillstar.streaming.landing import land_new_files


class _WarningCounter(logging.StreamHandler):
    """Log handler that prints and counts job warnings, such as an aborted load or a failed assertion."""

    count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1
        super().emit(record)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 if the job completed with data quality issues, so schedulers can detect them."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logger = logging.getLogger("tillstar")
    warning_counter = _WarningCounter()
    logger.addHandler(warning_counter)
    try:
        _execute(args)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))
    finally:
        logger.removeHandler(warning_counter)
    return 1 if warning_counter.count else 0


def _execute(args: argparse.Namespace) -> None:
    if (args.save_as or args.database) and not args.lake:
        raise ValueError("--save-as and --database need --lake")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    settings = Settings(
        now=args.now or datetime.now(UTC),
        lake_dir=args.lake,
        reporting_database=args.database,
    )
    settings = replace(settings, check_suites=tuple(args.suites))
    result_df = args.action(spark, args, settings)
    if args.save_as:
        result_df = Lake(spark, args.lake).publish(args.save_as, result_df)
    result_df.show(args.rows, truncate=60)


def _run_job(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    job = JOBS[args.job]
    if not args.batch_id:
        return job(spark, args.data, settings)
    if "batch_id" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} takes no --batch-id")
    return job(spark, args.data, settings, args.batch_id)


def _query_metrics(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    if args.model == "cost":
        metering_df = read_input(spark, args.data, "warehouse_metering")
        model = cost_metrics(
            metering_df, settings.budget_rules, settings.warehouse_prefix
        )
    else:
        model = loyalty_metrics(Models.for_reporting(spark, args.data, settings))
    return model.query(args.metrics, args.by, dict(args.where)).orderBy(
        *args.by, *args.metrics
    )


def _search(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    filters = dict(args.where)
    schema = ", ".join(
        ["query_id int", "text string", *(f"`{name}` string" for name in filters)]
    )
    query_df = create_literal_df(spark, [(1, args.question, *filters.values())], schema)
    search_fn = (
        requests.findings_by_meaning
        if args.by_meaning
        else requests.findings_by_keyword
    )
    return search_fn(query_df, args.data, settings).drop("query_id").orderBy("position")


def _watch(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    return land_new_files(spark, args.data, RETAIL[args.dataset], settings, args.every)


def _compact(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    return compact_lake(spark, settings, args.min_files)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--lake", help="the folder to publish tables to; without it, nothing is kept"
    )
    common_parser.add_argument(
        "--database",
        help="a catalog database that gets a view of each governance report",
    )
    common_parser.add_argument(
        "--now",
        type=_parse_timestamp,
        help="the time of the run, in UTC unless it has an offset",
    )
    common_parser.add_argument(
        "--suites",
        nargs="+",
        default=Settings.check_suites,
        help="the check suites that reports show",
    )
    common_parser.add_argument(
        "--save-as", metavar="TABLE", help="also publish the whole result in the lake"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if not run by spark-submit"
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    input_parser.add_argument(
        "--data", required=True, help="the folder of input tables or CSV files"
    )
    filter_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    filter_parser.add_argument(
        "--where", nargs="+", type=_parse_key_value, default=[], metavar="NAME=VALUE"
    )

    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", parents=[input_parser], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--batch-id", help="the batch that a folder of CSV files belongs to"
    )
    run_parser.set_defaults(action=_run_job)

    metrics_parser = subparsers.add_parser(
        "metrics",
        parents=[filter_parser],
        help="give named metrics by named dimensions",
    )
    metrics_parser.add_argument("metrics", nargs="+", metavar="METRIC")
    metrics_parser.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics_parser.add_argument(
        "--model", choices=["loyalty", "cost"], default="loyalty"
    )
    metrics_parser.set_defaults(action=_query_metrics)

    search_parser = subparsers.add_parser(
        "search", parents=[filter_parser], help="search the security findings"
    )
    search_parser.add_argument("question")
    search_parser.add_argument(
        "--by-meaning",
        action="store_true",
        help="rank by topic rather than by shared words",
    )
    search_parser.set_defaults(action=_search)

    watch_parser = subparsers.add_parser(
        "watch",
        parents=[input_parser],
        help="land each new CSV file of one dataset's folder",
    )
    watch_parser.add_argument("dataset", choices=[dataset.name for dataset in RETAIL])
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching, for example every '1 minute'",
    )
    watch_parser.set_defaults(action=_watch)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[common_parser],
        help="merge the small files that daily runs leave",
    )
    compact_parser.add_argument(
        "--min-files",
        type=int,
        default=MIN_FILES_TO_COMPACT,
        help="the fewest files worth merging",
    )
    compact_parser.set_defaults(action=_compact)
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value
