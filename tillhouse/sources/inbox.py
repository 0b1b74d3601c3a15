"""An append-only Parquet table that supports concurrent writers without locking."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.session import file_stream_reader
from tillhouse.sources.files import Folder


class Inbox:
    """Stores each batch as a directory, committed with a single rename once fully written.

    Batches are immutable, so a stream reads each row exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.folder.names())

    def read(self) -> DataFrame:
        """Read all batches. Columns missing from a batch are null."""
        return self._through(self.spark.read)

    def read_stream(self) -> DataFrame:
        self.folder.make()
        return self._through(file_stream_reader(self.spark))

    def append(self, df: DataFrame, *, once: str | None = None) -> int:
        """Append a batch and return the number of rows written.

        ``once`` is an idempotency key: the write is skipped if a batch with that key exists.
        """
        batch_name = f"batch={once or uuid.uuid4()}"
        observation = Observation()
        if self.folder.holds(batch_name):
            return 0
        with self.folder.draft() as temp_path:
            df.observe(observation, count("*").alias("rows")).write.parquet(temp_path)
            self._publish(temp_path, batch_name)
        return observation.get["rows"]

    def _publish(self, temp_path: str, batch_name: str) -> None:
        self.folder.publish(temp_path, batch_name)

    def _through(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
