"""Command-line interface: ``python -m tillhouse --help``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import Period
from tillhouse.plans.bronze import ingest_drop_folder
from tillhouse.plans.daily_run import STEPS, DailyRun
from tillhouse.plans.gold import backfill_mart, refresh_mart
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import MARTS, SALES_MARTS
from tillhouse.plans.repairs import erase_customers, retract_loads
from tillhouse.plans.run_lock import exclusive_run
from tillhouse.plans.silver import update_silver
from tillhouse.plans.staging import stage_posts, submit
from tillhouse.queries import discover_queries
from tillhouse.schemas import POSTS_SCHEMA
from tillhouse.serving.date_ranges import to_json_records, read_mart_range
from tillhouse.serving.health import check_marts
from tillhouse.session import build_session, run_concurrently
from tillhouse.sources.compaction import compact
from tillhouse.sources.till_files import DropFolder, malformed_lines
from tillhouse.streaming.ingest import pick_up_staging, pick_up_till_files
from tillhouse.streaming.runner import StreamRunner

_MARTS_BY_NAME = {mart.name: mart for mart in MARTS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Results are printed to stdout as JSON lines."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.command(build_session(), args) or 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume the daily run."""
    run = DailyRun(
        _open_lakehouse(spark, args), args.products, args.till_files, args.run_at
    )
    for report in run.execute([args.step] if args.step else STEPS):
        print(json.dumps(asdict(report)))


def _post(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate one transaction and stage it for the next run."""
    lake = _open_lakehouse(spark, args)
    now = datetime.now(timezone.utc)
    errors = submit(lake.staging, args.body, now)
    print(json.dumps({"faults": errors} if errors else {"staged_at": now.isoformat()}))
    return 1 if errors else 0


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a Parquet log of posted transactions and stage the valid ones."""
    lake = _open_lakehouse(spark, args)
    posts = spark.read.schema(POSTS_SCHEMA).parquet(args.posts)
    print(json.dumps({"staged": stage_posts(lake.staging, posts)}))


def _check_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Quarantine till file lines that don't match the schema."""
    with DropFolder(spark, args.till_files).lines() as lines:
        malformed_count = _open_lakehouse(spark, args).malformed_lines.append(
            malformed_lines(lines)
        )
    print(json.dumps({"malformed_lines": malformed_count}))
    return 1 if malformed_count else 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a folder's till files and product file, and report the result for every file in it."""
    lake = _open_lakehouse(spark, args)
    with exclusive_run(lake):
        _print_json_records(
            ingest_drop_folder(lake, args.folder, datetime.now(timezone.utc))
        )


def _ingest_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new till files and staged transactions into bronze, silver and the sales marts exactly once."""
    lake = _open_lakehouse(spark, args)

    def build_runner(name: str) -> StreamRunner:
        return StreamRunner(f"{lake.root}/_streams/{name}")

    with exclusive_run(lake):
        if args.till_files:
            pick_up_till_files(
                lake, args.till_files, build_runner("till_files")
            ).awaitTermination()
        if lake.staging.exists():
            pick_up_staging(lake, build_runner("staging")).awaitTermination()
        if lake.bronze.exists():
            print(json.dumps(asdict(update_silver(lake, datetime.now(timezone.utc)))))
            run_concurrently(spark, partial(refresh_mart, lake), SALES_MARTS)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a mart's rows for a date range, by default the last 30 days."""
    table = _MARTS_BY_NAME[args.mart].table(_open_lakehouse(spark, args))
    _print_json_records(read_mart_range(table, args.start, args.end))


def _check_health(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that the marts can be read."""
    health = check_marts(_open_lakehouse(spark, args))
    _print_json_records(health)
    return 0 if health.first().status == "ok" else 1


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute one mart for a date range."""
    lake = _open_lakehouse(spark, args)
    mart = _MARTS_BY_NAME[args.mart]
    period = Period(args.start, args.end)
    with exclusive_run(lake):
        print(
            json.dumps(
                {"rows": backfill_mart(lake, mart, mart.source(lake).read(), period)}
            )
        )


def _roll_back_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the loads in an ingestion date range across all layers."""
    lake = _open_lakehouse(spark, args)
    period = Period(args.start, args.end)
    with exclusive_run(lake):
        _print_json_records(
            retract_loads(lake, period, datetime.now(timezone.utc))
            .groupBy("outcome")
            .count()
        )


def _erase_inactive_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the IDs of inactive customers, and list the replaced files that still contain them."""
    lake = _open_lakehouse(spark, args)
    with exclusive_run(lake):
        print(json.dumps(asdict(erase_customers(lake, args.inactive_since))))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the transaction tables."""
    lake = _open_lakehouse(spark, args)
    with exclusive_run(lake):
        for table in (lake.bronze, lake.silver_rejects, lake.silver):
            table.recover()
            if table.exists():
                print(
                    json.dumps({"table": table.path, "rows_rewritten": compact(table)})
                )


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders no longer used by any table. Nothing is deleted."""
    lake = _open_lakehouse(spark, args)
    with exclusive_run(lake):
        for folder in lake.replaced_folders():
            print(json.dumps({"folder": folder}))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the lakehouse tables and print the result."""
    lake = _open_lakehouse(spark, args)
    ingestion_tables = [lake.staging, lake.products, lake.bronze, lake.silver_rejects]
    derived_tables = [
        lake.silver,
        lake.enriched,
        lake.run_metrics,
        *(mart.table(lake) for mart in MARTS),
    ]
    for table in ingestion_tables + derived_tables:
        if table.exists():
            table.read().createOrReplaceTempView(table.path.rpartition("/")[2])
    _print_json_records(spark.sql(args.statement))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on an extract and write the result as Parquet."""
    discover_queries()[args.name](spark, args.extract).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail sales lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if requires_lake:
            subparser.add_argument("lake", help="root folder of the lakehouse")
            subparser.add_argument(
                "--namespace", help="also publish the tables in the catalog"
            )
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--products", required=True, help="the product file, as Parquet"
    )
    run_parser.add_argument("--till-files", help="folder of CSV files")
    run_parser.add_argument(
        "--run-at",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc),
        help="the run's time, in UTC unless it says otherwise; give it again to resume",
    )
    run_parser.add_argument("--step", choices=STEPS, help="run only this step")

    add_command("catch-up", _ingest_incremental).add_argument(
        "--till-files", help="folder of CSV files"
    )
    add_command("post", _post).add_argument("body", help="one JSON object")
    add_command("stage", _stage).add_argument(
        "posts", help="request_id, received_at and body"
    )
    add_command("check-files", _check_files).add_argument(
        "till_files", help="folder of CSV files"
    )
    for name, handler in (("report", _report), ("backfill", _backfill)):
        mart_parser = add_command(name, handler)
        mart_parser.add_argument("mart", choices=_MARTS_BY_NAME)
        for flag in ("--start", "--end"):
            mart_parser.add_argument(
                flag, type=date.fromisoformat, required=handler is _backfill
            )
    add_command("take-in", _ingest).add_argument(
        "folder", help="CSV files and products.parquet"
    )
    retract_parser = add_command("retract", _roll_back_loads)
    for flag in ("--start", "--end"):
        retract_parser.add_argument(flag, type=date.fromisoformat, required=True)
    add_command("erase", _erase_inactive_customers).add_argument(
        "--inactive-since", type=_parse_timestamp, required=True
    )
    add_command("health", _check_health)
    add_command("compact", _compact)
    add_command("unused", _list_unused_folders)
    add_command("sql", _run_sql).add_argument("statement")

    query_parser = add_command("query", _run_query, requires_lake=False)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "extract", help="folder with one <table>.parquet for each input"
    )
    query_parser.add_argument("output", help="a folder that does not exist yet")
    return parser


def _open_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, args.lake, args.namespace)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _print_json_records(df: DataFrame) -> None:
    for (record,) in to_json_records(df).toLocalIterator():
        print(record)
