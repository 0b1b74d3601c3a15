"""Exactly-once streaming ingestion of till files and staged transactions into bronze."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.bronze import (
    append_run,
    from_staging,
    from_till_lines,
    warn_skipped_files,
)
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.schemas import BRONZE_SCHEMA
from tillhouse.session import MaterializedSteps
from tillhouse.sources.till_files import DropFolder, add_line_numbers
from tillhouse.streaming.runner import StreamRunner


def pick_up_till_files(
    lake: Lakehouse, csv_dir: str, runner: StreamRunner
) -> StreamingQuery:
    """Stream till files from a directory into bronze, regardless of file age.

    Files whose names start with ``_`` or ``.`` are discovered at startup and after each batch.
    """
    drop_folder = DropFolder(lake.spark, csv_dir)
    copy_dir = f"{runner.checkpoint}/hidden-files"

    def append_batch(batch: DataFrame, batch_key: str) -> None:
        with MaterializedSteps() as steps:
            _append_to_bronze(
                lake, from_till_lines(add_line_numbers(batch, steps)), batch_key
            )
        DropFolder(lake.spark, csv_dir).copy_hidden_files(copy_dir)

    warn_skipped_files(drop_folder)
    drop_folder.copy_hidden_files(copy_dir)
    # Create bronze up front so downstream streams can start before any data arrives.
    lake.bronze.create(BRONZE_SCHEMA)
    return runner.start(drop_folder.stream_lines(copy_dir), append_batch)


def pick_up_staging(lake: Lakehouse, runner: StreamRunner) -> StreamingQuery:
    """Append staged transactions to bronze incrementally, avoiding a full reload on every run."""
    lake.bronze.create(BRONZE_SCHEMA)
    staged = lake.staging.read_stream()
    return runner.start(
        staged, lambda batch, key: _append_to_bronze(lake, from_staging(batch), key)
    )


def _append_to_bronze(lake: Lakehouse, df: DataFrame, batch_key: str) -> None:
    append_run(lake.bronze, df, datetime.now(timezone.utc), once=batch_key)
