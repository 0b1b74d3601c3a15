"""Copy-on-write updates and upserts by key, with a cost that scales with the batch size.

Only the target's key columns are scanned, and only files containing a changed row are rewritten.
If either the changed keys or a position bitmap for those files can be broadcast, unchanged rows
are copied to the new files without a shuffle. Otherwise they are shuffled once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, struct

from tillhouse.operators.joins import BROADCAST_BYTES, fits_broadcast, lookup_join
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.marks import POSITION_COLUMNS, PositionBitmap, with_positions
from tillhouse.operators.merge import find_ambiguous_keys, build_upsert_rows
from tillhouse.session import MaterializedSteps
from tillhouse.sources.tables import Table


class AmbiguousMergeError(ValueError):
    """Multiple source rows match one target row, so the result would depend on their order."""


class Batch:
    """Materialized rows to join to a table on ``keys``, broadcast if they are small enough."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], is_small: bool | None = None
    ):
        self.rows, self.keys = rows, keys
        self.is_small = (
            fits_broadcast(rows, BROADCAST_BYTES) if is_small is None else is_small
        )

    def joined(self, target: DataFrame, how: str) -> DataFrame:
        rows = broadcast(self.rows) if self.is_small else self.rows
        return lookup_join(target, rows, self.keys, how)

    def narrowed(self, rows: DataFrame) -> "Batch":
        """Return a batch for a subset of the keys, skipping the size check if this one is small."""
        return Batch(rows.select(*self.keys), self.keys, self.is_small or None)

    def reach(self, table: Table) -> DataFrame:
        """Read the partitions that could contain the batch's keys, adding ``POSITION_COLUMNS``."""
        dates = None
        if table.partition_by in self.keys:
            dates = {
                day
                for (day,) in self.rows.select(table.partition_by).distinct().collect()
            }
        return with_positions(table.read(dates), table.file_column())


def rewrite_matching(
    table: Table,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    needs_values: bool = True,
    added: DataFrame | None = None,
) -> int:
    """Replace the rows matching the materialized ``keys`` with the output of ``transform``.

    ``transform`` receives the matched rows, or only their keys if ``needs_values`` is false. Rows
    in ``added`` are included in the same write and must already have the table's layout. Returns
    the number of rows written, including those copied from the rewritten files.
    """
    table.recover()
    batch = Batch(keys, keys.columns)
    with MaterializedSteps() as steps:
        matched_keys = batch.joined(batch.reach(table), "left_semi")
        matched_keys = steps.store(matched_keys.select(*batch.keys, *POSITION_COLUMNS))
        files = _collect_file_names(matched_keys)
        matched, unchanged = _split_matched_rows(
            table, files, matched_keys, batch, steps
        )
        rows = table.laid_out(
            transform(matched if needs_values else matched_keys.drop(*POSITION_COLUMNS))
        )
        if added is not None:
            rows = rows.unionByName(added, True)
        return table.replace_files(files, unchanged.unionByName(rows, True))


def upsert(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    *,
    action_column: str | None = None,
    distinct_keys: bool = False,
) -> int:
    """Upsert rows by key, creating the table if needed, and return the number of rows written.

    See ``merge_rows`` for the merge semantics. An ambiguous merge fails before anything is written.
    Set ``distinct_keys`` to skip that check when the source is already unique on the keys.
    """
    table.recover()
    if not table.exists():
        insert_action = {action_column: lit("inserted")} if action_column else {}
        return table.overwrite(source.withColumns(insert_action))

    def merge(matched: DataFrame) -> DataFrame:
        ambiguous_key = (
            None
            if distinct_keys
            else find_ambiguous_keys(matched, source, keys).first()
        )
        if ambiguous_key is not None:
            raise AmbiguousMergeError(
                f"several source rows match {ambiguous_key.asDict()}"
            )
        return build_upsert_rows(matched, source, keys, update_columns, action_column)

    columns_to_update = source.columns if update_columns is None else update_columns
    preserved_columns = set(table.schema().names) - {
        *keys,
        *columns_to_update,
        action_column,
    }
    with MaterializedSteps() as steps:
        source = steps.store(source)
        return rewrite_matching(
            table, source.select(*keys), merge, needs_values=bool(preserved_columns)
        )


def upsert_latest(
    table: Table, versions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> int:
    """Upsert versions, keeping the latest existing or incoming row per key according to ``order``.

    Versions may be duplicated or out of order, so replays and late batches are safe. Only the key
    and order columns are compared, and files with no superseded rows are not rewritten.
    Returns the number of keys inserted or replaced.
    """
    table.recover()
    latest = latest_per_key(versions, keys, order)
    if not table.exists():
        return table.overwrite(latest)

    with MaterializedSteps() as steps:
        latest = steps.store(latest)
        incoming = Batch(latest.select(*keys, struct(*order).alias("_claim")), keys)
        is_superseded = struct(*order) <= col("_claim")
        matched_keys = incoming.joined(incoming.reach(table), "inner")
        matched_keys = steps.store(
            matched_keys.select(
                *keys, *POSITION_COLUMNS, is_superseded.alias("_beaten")
            )
        )

        stale_incoming = incoming.narrowed(matched_keys.where(~col("_beaten")))
        superseded = matched_keys.where("_beaten").drop("_beaten")
        upserts = stale_incoming.joined(latest, "left_anti")
        files = _collect_file_names(superseded)
        if incoming.is_small:
            target = table.read_files(files)
            unchanged = lookup_join(
                target, broadcast(incoming.rows), keys, "left_anti", where=is_superseded
            )
        else:
            _, unchanged = _split_matched_rows(
                table, files, superseded, incoming, steps
            )
        table.replace_files(files, unchanged.unionByName(table.laid_out(upserts), True))
        return upserts.count()


def _split_matched_rows(
    table: Table,
    files: Sequence[str],
    positions: DataFrame,
    batch: Batch,
    steps: MaterializedSteps,
) -> tuple[DataFrame, DataFrame]:
    """Split the files' rows into those matching the batch, listed in ``positions``, and the rest."""
    target = table.read_files(files)
    if not files:
        return target, target
    if batch.is_small:
        return batch.joined(target, "left_semi"), batch.joined(target, "left_anti")

    target = with_positions(target, table.file_column())
    bitmap = PositionBitmap(positions, steps, BROADCAST_BYTES)
    if bitmap.is_small:
        unmatched = bitmap.unmarked(target)
    else:
        # A join would spread a file's rows across partitions and need a second shuffle to regroup.
        flags = positions.select(*POSITION_COLUMNS, lit(True).alias("_goes"))
        is_matched = F.max("_goes").over(Window.partitionBy(*POSITION_COLUMNS))
        unmatched = (
            target.unionByName(flags, True)
            .repartition("_file")
            .withColumn("_goes", is_matched)
        )
        unmatched = unmatched.where(isnull("_goes")).drop("_goes")
    return bitmap.marked(target).drop(*POSITION_COLUMNS), unmatched.drop(
        *POSITION_COLUMNS
    )


def _collect_file_names(rows: DataFrame) -> list[str]:
    """Collect the distinct file names, at most as many as Spark already listed to plan the scan."""
    return [path for (path,) in rows.select("_file").distinct().collect()]
