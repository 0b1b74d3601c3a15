"""Health checks that verify the marts exist and are readable."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import MARTS
from tillhouse.schemas import BIGINT, BOOLEAN, TEXT, struct_of
from tillhouse.session import build_report_df
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

_HEALTH_SCHEMA = struct_of(
    table_name=TEXT, available=BOOLEAN, row_count=BIGINT, status=TEXT
)


def count_readable_rows(table: Table) -> int | None:
    """Return the table's row count if every value can be decoded, otherwise None.

    All columns are hashed because a plain count uses only Parquet footers and misses corrupt pages.
    """
    try:
        df = table.read()
        return df.agg(F.count("*"), F.max(xxhash64(*df.columns))).first()[0]
    except (OSError, ValueError, LookupError, PySparkException, Py4JJavaError) as error:
        log.warning("%s is unavailable: %s", table.path, type(error).__name__)
        return None


def check_marts(lake: Lakehouse) -> DataFrame:
    """Return one row per mart. ``status`` is ``ok`` if all are available, otherwise ``degraded``."""
    counts = {mart.name: count_readable_rows(mart.table(lake)) for mart in MARTS}
    status = "degraded" if None in counts.values() else "ok"
    rows = [(name, count is not None, count, status) for name, count in counts.items()]
    return build_report_df(lake.spark, _HEALTH_SCHEMA, rows)
