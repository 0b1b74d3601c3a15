"""Table locations and partitioning for a lakehouse."""

import uuid

from pyspark.sql import SparkSession

from tillhouse.schemas import STAGING_SCHEMA
from tillhouse.session import new_scratch_path
from tillhouse.sources.catalog import CatalogTable
from tillhouse.sources.files import Folder
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.swaps import REPLACED_DIR
from tillhouse.sources.tables import Table


class Lakehouse:
    """The tables under one root folder. Each table is created on first write.

    With a ``namespace``, the bronze, silver and gold tables are also registered in the Spark
    catalog and read by name. Landing and quarantine tables are always accessed by path.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._tables: dict[tuple, Table] = {}

        self.staging = Inbox(spark, f"{self.root}/staging_transactions", STAGING_SCHEMA)
        self.rejected_posts = Table(spark, f"{self.root}/quarantine_posts")
        self.malformed_lines = Table(spark, f"{self.root}/quarantine_lines")
        self.silver_rejects = Table(spark, f"{self.root}/silver_rejects")
        self.run_metrics = Table(spark, f"{self.root}/run_metrics")

        self.products = self.table("bronze_products")
        self.bronze = self.table("bronze_sales_transactions", "ingestion_date")
        self.silver = self.table("silver_sales_transactions", "event_date")
        self.enriched = self.table("silver_transactions_enriched", "event_date")
        self.history = self.table("silver_transaction_history", "ingestion_date")
        self.posted_revenue = self.table("live_posted_revenue", "received_date")
        self.post_attempts = self.table("live_post_attempts", "received_date")

    @classmethod
    def scratch(cls, spark: SparkSession, named: bool = False) -> "Lakehouse":
        """Create an empty lakehouse in the shared folder, with a unique namespace if ``named``."""
        namespace = f"retail_{uuid.uuid4().hex}" if named else None
        return cls(spark, new_scratch_path(spark, "lakehouse"), namespace)

    def table(
        self, name: str, partition_by: str | None = None, *cluster_by: str
    ) -> Table:
        """Return a table by name, backed by the catalog if the lakehouse has a namespace."""
        key = name, partition_by, cluster_by
        if key not in self._tables:
            self._tables[key] = (
                CatalogTable(
                    self.spark,
                    self.namespace,
                    name,
                    self.root,
                    partition_by,
                    cluster_by,
                )
                if self.namespace
                else Table(self.spark, f"{self.root}/{name}", partition_by, cluster_by)
            )
        return self._tables[key]

    def replaced_folders(self) -> list[str]:
        """List the folders holding files replaced by writes, which no table needs any more."""
        replaced_dir = Folder(self.spark, f"{self.root}/{REPLACED_DIR}")
        return [
            f"{self.root}/{REPLACED_DIR}/{name}"
            for name in replaced_dir.names()
            if (replaced_dir / name).names()
        ]
