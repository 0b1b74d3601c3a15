"""Tables registered as external tables in the Spark catalog, so they can be queried by name."""

import threading
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse.functions.dates import is_in_dates
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import Day, Table

_PATH_PROPERTY = "tillhouse.path"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(Table):
    """A table whose folder is registered as an external table and read through the catalog.

    New columns and added or dropped partitions are synced to the catalog. Overwriting a partition
    needs no catalog change, and altering or dropping the catalog entry never touches data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        root: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self._root = Folder(spark, root).full_path()
        self._namespace = _quote_identifier(namespace)
        self.name = f"{self._namespace}.{_quote_identifier(name)}"
        self._registering = threading.Lock()
        super().__init__(spark, f"{self._root}/{name}", partition_by, cluster_by)

    def read(self, dates: Collection[Day] | None = None) -> DataFrame:
        self.register()
        df = self.spark.table(self.name).select(*self.schema().names)
        if dates is None or self.dates() <= set(dates):
            return df
        return df.where(is_in_dates(col(self.partition_by), dates))

    def register(self) -> None:
        """Sync the catalog's schema and partitions with storage. Safe to retry after a failure."""
        with self._registering:
            self._register_columns(self.schema())
            if self.partition_by:
                self._register_dates()
            self.spark.catalog.refreshTable(self.name)

    def _publish(
        self,
        staging_folder: Folder,
        replaced: Iterable[str],
        idempotency_key: str | None,
    ) -> None:
        super()._publish(staging_folder, replaced, idempotency_key)
        self.register()

    def _register_columns(self, schema: StructType) -> None:
        if self.spark.catalog.tableExists(self.name):
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            if properties.get(_PATH_PROPERTY) != self.path:
                raise ValueError(f"the name {self.name} belongs to another table")
            catalog_types = dict(self.spark.table(self.name).dtypes)
            if catalog_types.items() <= {
                (field.name, field.dataType.simpleString()) for field in schema
            }:
                if new_fields := [
                    field for field in schema if field.name not in catalog_types
                ]:
                    self._alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")
                return
            # An overwrite has dropped or retyped a column, which the catalog cannot do in place.
            self.spark.sql(f"DROP TABLE {self.name}")

        partition_clause = (
            self.partition_by
            and f"PARTITIONED BY ({_quote_identifier(self.partition_by)})"
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} LOCATION {_quote_literal(self._root)}"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet {partition_clause or ''}"
            f" LOCATION {_quote_literal(self.path)}"
            f" TBLPROPERTIES ('{_PATH_PROPERTY}' = {_quote_literal(self.path)})"
        )

    def _register_dates(self) -> None:
        def format_partition_spec(day: Day) -> str:
            value = _quote_literal(day) if day else "NULL"
            return f"PARTITION ({_quote_identifier(self.partition_by)} = {value})"

        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        catalog_dates = {self.day_of(name) for (name,) in partitions}
        stored_dates = self.dates()
        if stored_dates - catalog_dates:
            self._alter(
                "ADD IF NOT EXISTS "
                + " ".join(map(format_partition_spec, stored_dates - catalog_dates))
            )
        if catalog_dates - stored_dates:
            self._alter(
                "DROP IF EXISTS "
                + ", ".join(map(format_partition_spec, catalog_dates - stored_dates))
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """List the tables in a catalog namespace with their partition columns and row counts."""

    def describe_table(
        df: DataFrame, name: str | None, partition_column: str | None
    ) -> DataFrame:
        return df.select(
            lit(name).cast("string").alias("table_name"),
            lit(partition_column).cast("string").alias("partition_column"),
            count("*").alias("row_count"),
        )

    summaries = [describe_table(spark.range(0), None, None).limit(0)]
    for table in spark.catalog.listTables(_quote_identifier(namespace)):
        if not table.isTemporary:
            name = f"{_quote_identifier(namespace)}.{_quote_identifier(table.name)}"
            columns = spark.catalog.listColumns(name)
            partition_column = ", ".join(
                column.name for column in columns if column.isPartition
            )
            summaries.append(
                describe_table(spark.table(name), table.name, partition_column or None)
            )
    return reduce(DataFrame.union, summaries)
