"""Merging loads so large that shuffling their rows by key, and again by date, is the main cost.

Such a load is stored once, as it comes. Only keys and positions are shuffled, and the rows that
they pick are read from the stored load. That takes more jobs, which a small load does not repay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillhouse.operators.joins import BROADCAST_BYTES, lookup_join
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.marks import POSITION_COLUMNS, PositionBitmap, with_positions
from tillhouse.session import SPLIT_BYTES, MaterializedSteps, limit_split_size
from tillhouse.sources.tables import FILE_ROWS, Table

BULK_ROWS = 500_000

_MIN_SPLIT_ROWS = 1_000


def is_bulk(row_count: int) -> bool:
    return row_count > BULK_ROWS


class BulkLoad:
    """Rows on their way into a table, stored so that each has a position."""

    def __init__(self, table: Table, rows: DataFrame, steps: MaterializedSteps):
        options = {"compression": "zstd", "parquet.block.size": str(SPLIT_BYTES)}
        with limit_split_size(rows.sparkSession):
            self.rows = with_positions(steps.store(rows, options))
        self._table, self._steps = table, steps

    def files(self) -> set[str]:
        return {path.rpartition("/")[2] for path in self.rows.inputFiles()}

    def marks(self, positions: DataFrame) -> PositionBitmap:
        with limit_split_size(positions.sparkSession):
            return PositionBitmap(positions, self._steps, BROADCAST_BYTES)

    def laid_out(self, marks: PositionBitmap) -> DataFrame:
        """The marked rows, ready to be written to the table as they are.

        Where a file holds many rows of a date, or a quarter of them, the task that reads them
        writes them. Only the rest, which would make many small files, is shuffled by date.
        """
        rows = marks.marked(self.rows)
        day = self._table.partition_by
        if not (day and marks.is_small):
            return self._table.laid_out(rows.drop(*POSITION_COLUMNS))

        quarter = F.sum("count").over(Window.partitionBy(day)) / 4
        enough = least(lit(FILE_ROWS), greatest(lit(_MIN_SPLIT_ROWS), quarter))
        groups = rows.groupBy("_file", day).count().withColumn("_enough", enough)
        groups = groups.where(col("count") >= col("_enough")).select("_file", day)
        # There are no more of these than the write will make files.
        groups = broadcast(self._steps.store(groups))
        together, scattered = (
            lookup_join(rows, groups, groups.columns, how, match_nulls=True).drop(
                *POSITION_COLUMNS
            )
            for how in ("left_semi", "left_anti")
        )
        return together.union(self._table.laid_out(scattered))


def upsert_latest_in_bulk(
    table: Table, versions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> int:
    """Do for a large load what ``upsert_latest`` does; return the keys inserted or replaced."""
    table.recover()
    with MaterializedSteps() as steps:
        load = BulkLoad(table, versions, steps)
        claims = latest_per_key(
            load.rows.select(*keys, *order, *POSITION_COLUMNS), keys, order
        )
        if not table.exists():
            return table.overwrite(load.laid_out(load.marks(claims)), as_is=True)

        stored = with_positions(table.read(), table.file_column())
        changing = load.marks(_resolve_version_conflicts(claims, stored, keys, order))
        counts = changing.by_file()
        files = counts.keys() - load.files()
        kept = changing.unmarked(
            with_positions(table.read_files(files), table.file_column())
        )
        kept = (
            kept.drop(*POSITION_COLUMNS)
            if changing.is_small
            else table.laid_out(kept.drop(*POSITION_COLUMNS))
        )
        table.replace_files(files, kept.unionByName(load.laid_out(changing), True))
        return sum(count for name, count in counts.items() if name not in files)


def _resolve_version_conflicts(
    claims: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The positions of the claims that no stored row outranks, and of the stored rows they beat."""

    def versions(rows: DataFrame, name: str) -> DataFrame:
        version = struct(
            struct(*order).alias("rank"), struct(*POSITION_COLUMNS).alias("at")
        )
        return rows.select(*keys, version.alias(name))

    met = versions(claims, "_claim").join(versions(stored, "_held"), list(keys), "left")
    is_beaten = col("_held.rank") <= col("_claim.rank")
    wins = bool_and(isnull("_held") | is_beaten).over(Window.partitionBy(*keys))
    both = array(when(col("_wins"), col("_claim.at")), when(is_beaten, col("_held.at")))
    return met.withColumn("_wins", wins).select(inline(both)).where(isnotnull("_file"))
