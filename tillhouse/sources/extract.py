"""A directory of Parquet exports, with one ``<table>.parquet`` per lakehouse input."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schemas

TABLES = {
    "bronze_transactions": schemas.BRONZE_SCHEMA,
    "csv_lines": schemas.CSV_LINES_SCHEMA,
    "api_payloads": schemas.POSTS_SCHEMA,
    "staged_transactions": schemas.STAGED_SCHEMA,
    "extended_transactions": schemas.EXTENDED_SOURCE_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "product_snapshots": schemas.PRODUCT_SNAPSHOTS_SCHEMA,
    "report_requests": schemas.REPORT_REQUESTS_SCHEMA,
    "sale_reviews": schemas.SALE_REVIEWS_SCHEMA,
}


def read_product_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a full product snapshot using the declared schema."""
    return spark.read.schema(schemas.PRODUCTS_SCHEMA).parquet(path)


def write_product_file(products: DataFrame, path: str) -> None:
    """Write a product snapshot to a new path. Fails if a value cannot be cast to the schema."""
    products.to(schemas.PRODUCTS_SCHEMA).write.parquet(path)


@dataclass(frozen=True)
class Extract:
    """Reader for the input tables used by the built-in queries."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def bronze(self) -> DataFrame:
        """Read the append-only bronze table populated by previous runs."""
        return self._read("bronze_transactions")

    def bronze_split(self, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Split bronze into rows ingested before ``cutoff`` and rows ingested at or after it."""
        before_cutoff = col("_ingested_at") < cutoff
        return self.bronze().where(before_cutoff), self.bronze().where(~before_cutoff)

    def csv_lines(self) -> DataFrame:
        """Read the raw lines of the till files pending ingestion."""
        return self._read("csv_lines")

    def posts(self) -> DataFrame:
        """Read the log of unvalidated transactions posted to the API."""
        return self._read("api_payloads")

    def staged(self) -> DataFrame:
        """Read the accepted posts pending ingestion."""
        return self._read("staged_transactions")

    def extended(self) -> DataFrame:
        """Read a batch from newer tills, which includes columns not in the bronze schema."""
        return self._read("extended_transactions")

    def products(self) -> DataFrame:
        """Read the current product snapshot."""
        return self._read("products")

    def product_snapshots(self) -> DataFrame:
        """Read the historical product snapshots."""
        return self._read("product_snapshots")

    def report_requests(self) -> DataFrame:
        """Read the log of date-range requests to the marts."""
        return self._read("report_requests")

    def sale_reviews(self) -> DataFrame:
        """Read the outcomes of loss prevention's transaction reviews."""
        return self._read("sale_reviews")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))
