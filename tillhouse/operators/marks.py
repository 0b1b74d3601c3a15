"""Position bitmaps for selecting Parquet rows on a few columns and reading them without a shuffle.

A row is identified by its file and row index. A selection takes one bit per row of those files, so
hundreds of millions of rows fit in a broadcast that would hold only a million keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    broadcast,
    col,
    conv,
    floor,
    get,
    getbit,
    lit,
    regexp_extract_all,
    shiftright,
    transform,
)

from tillhouse.operators.joins import BROADCAST_BYTES, fits_broadcast, lookup_join
from tillhouse.session import MaterializedSteps

POSITION_COLUMNS = ("_file", "_row")

_BITMAP_ROWS = 32768


def with_positions(scan: DataFrame, file_column: Column | None = None) -> DataFrame:
    """Add ``POSITION_COLUMNS`` to a file scan. Files are identified by name by default."""
    file_column = col("_metadata.file_name") if file_column is None else file_column
    return scan.withColumns({"_file": file_column, "_row": col("_metadata.row_index")})


class PositionBitmap:
    """A bitmap of row positions. Joins fall back to a shuffle if it is too large to broadcast."""

    def __init__(
        self,
        positions: DataFrame,
        steps: MaterializedSteps,
        limit_bytes: int = BROADCAST_BYTES,
    ):
        bitmap = bitmap_construct_agg(col("_row") % _BITMAP_ROWS)
        hex_words = regexp_extract_all(F.hex(bitmap), lit(".{16}"), 0)
        words = transform(hex_words, lambda word: conv(word, 16, -10).cast("long"))
        aggregates = words.alias("_words"), bitmap_count(bitmap).alias("_marked")
        self._blocks = steps.store(
            _with_block(positions).groupBy("_block", "_file").agg(*aggregates)
        )
        self.is_small = fits_broadcast(self._blocks, limit_bytes)

    def by_file(self) -> dict[str, int]:
        """Return the number of marked rows per file, omitting files with none."""
        return dict(self._blocks.groupBy("_file").sum("_marked").collect())

    def marked(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_semi")

    def unmarked(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        bit_index = (col("_row") % _BITMAP_ROWS).cast("int")
        # Words were parsed as big-endian, so XOR with 56 to reverse the byte order.
        is_set = (
            getbit(
                get("_words", shiftright(bit_index, 6)), (bit_index % 64).bitwiseXOR(56)
            )
            == 1
        )
        blocks = broadcast(self._blocks) if self.is_small else self._blocks
        joined = lookup_join(
            _with_block(df), blocks, ["_block", "_file"], how, where=is_set
        )
        return joined.drop("_block")


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("_block", floor(col("_row") / _BITMAP_ROWS))
