"""Bronze layer: raw ingested records with their source and ingestion time.

Within a run, ``row_id`` increases in arrival order and breaks ties between versions of a
transaction. Till files come first, by file name and line number, followed by staged records, so a
posted correction supersedes the original till record.
"""

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    split,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import utc_date
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.schemas import LINEAGE_FIELDS, PRODUCTS_SCHEMA, SOURCE_FIELDS
from tillhouse.sources.extract import read_product_file
from tillhouse.sources.tables import Table, Totals
from tillhouse.sources.till_files import DropFolder, parse_lines

log = logging.getLogger(__name__)

STAGING_SOURCE = "staging"
PRODUCT_FILE = "products.parquet"

_STAGING_ORDER = ("staged_at", "request_id", "stage_id")
_FIRST_STAGED_ID = 2**62


@dataclass(frozen=True)
class IngestReport:
    """Row counts for an ingestion run. Malformed lines are loaded and included in ``csv_rows``."""

    rows_written: int = 0
    csv_rows: int = 0
    csv_malformed: int = 0
    staged_rows: int = 0


def load_products(table: Table, products: DataFrame, run_at: datetime) -> int:
    """Overwrite the bronze product table with a product snapshot and return the row count."""
    return table.overwrite(
        products.select(*PRODUCTS_SCHEMA.names, lit(run_at).alias("_ingested_at"))
    )


def ingest(
    lake: Lakehouse, csv_folder: str | None, run_at: datetime, once: str | None = None
) -> IngestReport:
    """Append a folder's till files and all staged rows to bronze. ``once`` is an idempotency key.

    Either source may be missing. Neither is cleared, so a later run appends the same rows again and
    silver deduplicates them. The streaming jobs ingest each row only once.
    """
    with ExitStack() as stack:
        sources = []
        if csv_folder:
            drop_folder = DropFolder(lake.spark, csv_folder)
            warn_skipped_files(drop_folder)
            sources.append(from_till_lines(stack.enter_context(drop_folder.lines())))
        if lake.staging.exists():
            staged = from_staging(lake.staging.read())
            sources.append(staged.withColumn("_malformed", lit(False)))
        if not sources:
            return IngestReport()

        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
        is_staged = col("row_id") >= _FIRST_STAGED_ID
        counts = [
            count_if(~is_staged).alias("csv_rows"),
            count_if("_malformed").alias("csv_malformed"),
            count_if(is_staged).alias("staged_rows"),
        ]
        if once and lake.bronze.has_appended(once):
            return IngestReport(0, *df.agg(*counts).first())
        observation = Observation()
        rows_written = append_run(
            lake.bronze, df.observe(observation, *counts), run_at, once
        )
        return IngestReport(rows_written, **observation.get)


def ingest_drop_folder(lake: Lakehouse, folder: str, run_at: datetime) -> DataFrame:
    """Load a folder's till files and product file, and report the outcome for each file."""
    drop_folder = DropFolder(lake.spark, folder)
    with drop_folder.lines() as lines:
        append_run(lake.bronze, from_till_lines(lines), run_at)
    product_count = 0
    if PRODUCT_FILE in drop_folder.names:
        products = read_product_file(lake.spark, f"{folder}/{PRODUCT_FILE}")
        product_count = load_products(lake.products, products, run_at)

    ingested_at = lit(run_at)
    loaded = lake.bronze.read().where(col("ingestion_date") == utc_date(ingested_at))
    loaded = loaded.where(col("_ingested_at") == ingested_at)
    totals = loaded.groupBy(col("_source_file").alias("file_name")).agg(
        *Totals.of(loaded)
    )
    file_name = col("file_name")
    outcome = when(file_name == PRODUCT_FILE, "products").when(
        file_name.isin(drop_folder.other_files), "skipped"
    )
    rows_loaded = when(file_name == PRODUCT_FILE, product_count).otherwise(
        zeroifnull("row_count")
    )
    # File names cannot contain a slash, so any number can be passed as one slash-delimited literal.
    files = lake.spark.tvf.explode(split(lit("/".join(drop_folder.names)), "/")).toDF(
        "file_name"
    )
    return (
        files.where(file_name != "")
        .join(totals, "file_name", "left")
        .select(file_name, outcome.otherwise("transactions"), rows_loaded, "amount")
        .toDF("file_name", "outcome", "rows_loaded", "amount")
    )


def warn_skipped_files(drop_folder: DropFolder) -> None:
    if drop_folder.other_files:
        log.warning(
            "left out, not being till files: %s", ", ".join(drop_folder.other_files)
        )


def append_run(
    bronze: Table, df: DataFrame, run_at: datetime, once: str | None = None
) -> int:
    """Add ingestion metadata to a run's rows and append them. ``once`` is an idempotency key."""
    # All rows in a run have the same ingestion date, so there is no need to repartition.
    return bronze.append(
        with_ingestion_metadata(df.drop("_malformed"), run_at), once=once, as_is=True
    )


def from_till_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into transactions with a ``_malformed`` flag, skipping blanks and headers."""
    return parse_lines(lines.where(col("line_no") > 1)).select(
        "row_id",
        *SOURCE_FIELDS,
        col("file_name").alias("_source_file"),
        col("reason").isNotNull().alias("_malformed"),
    )


def from_staging(staged: DataFrame) -> DataFrame:
    """Assign row IDs in staging order and set the source to ``STAGING_SOURCE``."""
    order = [column for column in _STAGING_ORDER if column in staged.columns]
    row_id = (_FIRST_STAGED_ID + monotonically_increasing_id()).alias("row_id")
    return with_source_file(staged.orderBy(*order).select(row_id, "*"), STAGING_SOURCE)


def with_source_file(df: DataFrame, source_name: str) -> DataFrame:
    """Set ``_source_file`` for rows that don't come from a till file."""
    return df.withColumn("_source_file", lit(source_name))


def with_ingestion_metadata(df: DataFrame, run_at: datetime) -> DataFrame:
    """Add the ingestion timestamp and its UTC date, and move the lineage columns to the end."""
    ingested_at = lit(run_at)
    with_metadata = df.withColumns(
        {"_ingested_at": ingested_at, "ingestion_date": utc_date(ingested_at)}
    )
    return with_metadata.select(
        *(c for c in df.columns if c not in LINEAGE_FIELDS), *LINEAGE_FIELDS
    )
