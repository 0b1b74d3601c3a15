"""Track transaction versions across pipeline runs.

The input is first deduplicated to one version per transaction and run. A window partitioned by
transaction therefore has at most one row per run, however many input rows share its ID.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    equal_null,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.sketches import fingerprint
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.marks import POSITION_COLUMNS
from tillhouse.plans.bulk import BulkLoad, is_bulk
from tillhouse.plans.merging import rewrite_matching
from tillhouse.plans.silver import (
    MERGE_KEYS,
    VERSION_ORDER,
    filter_with_transaction_id,
    cast_and_validate,
)
from tillhouse.schemas import SOURCE_FIELDS
from tillhouse.session import MaterializedSteps
from tillhouse.sources.tables import Table


def get_latest_versions_per_run(bronze: DataFrame) -> DataFrame:
    """Return the latest row for each transaction within each run."""
    return latest_per_key(
        filter_with_transaction_id(bronze), [*MERGE_KEYS, "_ingested_at"], ["row_id"]
    )


def build_change_feed(bronze: DataFrame) -> DataFrame:
    """Emit an insert for each first version, and a preimage and postimage for each actual change."""

    def build_change_record(change_type: str, image_col: str) -> Column:
        return struct(
            lit(change_type).alias("change_type"), col(image_col).alias("image")
        )

    update_records = array(
        build_change_record("update_preimage", "previous"),
        build_change_record("update_postimage", "fields"),
    )
    change_records = when(
        col("effect") == "inserted", array(build_change_record("insert", "fields"))
    )
    change_records = change_records.when(col("effect") == "updated", update_records)
    versions = _classify_changes(bronze, struct(*SOURCE_FIELDS))
    changes = versions.select(
        col("_ingested_at").alias("changed_at"), inline(change_records)
    )
    return changes.select("changed_at", "change_type", "image.*")


def compute_merge_metrics(bronze: DataFrame) -> DataFrame:
    """Count each run's null-key rows, duplicates, inserts, updates and no-ops.

    Versions are only compared for equality, so a fingerprint is shuffled instead of the fields.
    """
    merge_effects = ("inserted", "updated", "unchanged")
    key_status = when(col("transaction_id").isNull(), "null_key").otherwise("keyed")
    events = _classify_changes(bronze, fingerprint(SOURCE_FIELDS)).select(
        "_ingested_at", "effect"
    )
    events = events.union(bronze.select("_ingested_at", key_status))

    def count_events(*effects: str) -> Column:
        return count_if(col("effect").isin(*effects))

    return events.groupBy("_ingested_at").agg(
        count_events("null_key", "keyed").alias("rows_read"),
        count_events("null_key").alias("null_key_rows"),
        (count_events("keyed") - count_events(*merge_effects)).alias("duplicate_rows"),
        *(count_events(effect).alias(effect) for effect in merge_effects),
    )


def find_affected_dates(bronze: DataFrame) -> DataFrame:
    """Find the sale dates affected by each run, including the old date when a correction changes it."""
    previous_version = lag(struct("event_date")).over(_version_window("_ingested_at"))
    versions = get_latest_versions_per_run(cast_and_validate(bronze)).withColumn(
        "before", previous_version
    )
    date_changed = col("before").isNotNull() & ~equal_null(
        "before.event_date", "event_date"
    )
    new_date = struct("event_date", lit(False).alias("moved"))
    old_date = struct("before.event_date", lit(True).alias("moved"))
    affected_dates = when(date_changed, array(new_date, old_date)).otherwise(
        array(new_date)
    )
    return (
        versions.select("_ingested_at", inline(affected_dates))
        .groupBy("_ingested_at", "event_date")
        .agg(count("*").alias("transactions"), count_if("moved").alias("moved_out"))
    )


def find_reverted_corrections(bronze: DataFrame) -> DataFrame:
    """Find transactions that have reverted to their values from before a correction.

    Merges are last-write-wins, so reloading a file silently undoes later corrections, even those
    made in the same run as the original. In that case the current values come from a file that
    already supplied them before the correction. Old values from another source, such as a posted
    transaction, are treated as an intentional revert and are not reported.
    """
    version_order = struct(*VERSION_ORDER)
    versions_by_source = (
        filter_with_transaction_id(bronze)
        .groupBy(
            *MERGE_KEYS,
            "_source_file",
            "total_amount",
            fingerprint(SOURCE_FIELDS).alias("fields"),
        )
        .agg(F.min(version_order).alias("first"), F.max(version_order).alias("last"))
    )
    return (
        versions_by_source.groupBy(*MERGE_KEYS)
        .agg(
            F.max(struct("first", "fields", "total_amount")).alias("correction"),
            F.max(struct("last", "first", "fields", "total_amount")).alias("current"),
        )
        .where(col("current.fields") != col("correction.fields"))
        .select(
            *MERGE_KEYS,
            col("correction.first._ingested_at").alias("corrected_at"),
            col("correction.total_amount").alias("corrected_amount"),
            col("current.last._ingested_at").alias("reloaded_at"),
            col("current.total_amount").alias("current_amount"),
            col("current.first._ingested_at").alias("first_loaded_at"),
        )
    )


def merge_scd2_history(history: Table, bronze: DataFrame) -> int:
    """Merge a batch into the SCD Type 2 history: close superseded rows and insert changed versions.

    Batches must arrive in time order. The merge is idempotent. Returns the number of rows written.
    """
    history.recover()
    with MaterializedSteps() as steps:
        bulk_inserts = None
        if is_bulk(bronze.count()):
            single_versions, bronze = _split_single_versions(history, bronze, steps)
            bulk_inserts = _to_current_scd2_rows(single_versions, version_no=1)
        incoming = _to_current_scd2_rows(get_latest_versions_per_run(bronze))
        if not history.exists():
            versions = history.laid_out(_link_versions(incoming))
            return history.overwrite(
                versions if bulk_inserts is None else versions.union(bulk_inserts),
                as_is=True,
            )

        def merge_versions(existing: DataFrame) -> DataFrame:
            open_versions = existing.where(col("is_current")).unionByName(incoming)
            return existing.where(~col("is_current")).unionByName(
                _link_versions(open_versions)
            )

        incoming = steps.store(incoming)
        return rewrite_matching(
            history, incoming.select(*MERGE_KEYS), merge_versions, added=bulk_inserts
        )


def _split_single_versions(
    history: Table, bronze: DataFrame, steps: MaterializedSteps
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into new single-row transactions, in the table's write layout, and the rest.

    Single-row transactions have no other version to compare with, so they skip the shuffle by key.
    """
    keyed_rows = filter_with_transaction_id(bronze).select(
        *SOURCE_FIELDS, *VERSION_ORDER, "ingestion_date"
    )
    bulk_load = BulkLoad(history, keyed_rows, steps)
    keys_df = bulk_load.rows.select(*MERGE_KEYS, *POSITION_COLUMNS)
    if history.exists():
        keys_df = keys_df.unionByName(
            history.read().select(*MERGE_KEYS), allowMissingColumns=True
        )
    keys_df = keys_df.groupBy(*MERGE_KEYS).agg(
        count("*").alias("n"), *(F.max(c).alias(c) for c in POSITION_COLUMNS)
    )
    single_version_marks = bulk_load.marks(
        keys_df.where((col("n") == 1) & isnotnull("_file"))
    )
    return bulk_load.laid_out(single_version_marks), single_version_marks.unmarked(
        bulk_load.rows
    ).drop(*POSITION_COLUMNS)


def _to_current_scd2_rows(
    versions: DataFrame, version_no: int | None = None
) -> DataFrame:
    """Convert bronze rows to the history schema as current rows with a null ``valid_to``."""
    return versions.select(
        *SOURCE_FIELDS,
        lit(version_no).cast("int").alias("version_no"),
        col("_ingested_at").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        lit(True).alias("is_current"),
        "ingestion_date",
    )


def _link_versions(versions: DataFrame) -> DataFrame:
    """Number and end-date each transaction's stored current row, if any, and later changed versions."""
    ordered_window = _version_window("valid_from", desc_nulls_last("version_no"))
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_stored = col("version_no").isNotNull()
    stored_valid_from = F.max(when(is_stored, col("valid_from"))).over(unbounded_window)
    is_new = stored_valid_from.isNull() | (col("valid_from") > stored_valid_from)
    fields = struct(*SOURCE_FIELDS)
    for condition in (
        is_stored | is_new,
        ~fields.eqNullSafe(lag(fields).over(ordered_window)),
    ):
        versions = (
            versions.withColumn("_keep", condition).where(col("_keep")).drop("_keep")
        )

    first_version_no = coalesce(F.max("version_no").over(unbounded_window), lit(1))
    valid_to = lead("valid_from").over(ordered_window)
    return versions.withColumns(
        {
            "version_no": first_version_no + row_number().over(ordered_window) - 1,
            "valid_to": valid_to,
            "is_current": valid_to.isNull(),
        }
    )


def _classify_changes(bronze: DataFrame, fields: Column) -> DataFrame:
    """Compare each version's ``fields`` with the ``previous`` ones to get its ``effect`` on silver."""
    effect = (
        when(col("previous").isNull(), "inserted")
        .when(col("previous") == col("fields"), "unchanged")
        .otherwise("updated")
    )
    versions = get_latest_versions_per_run(
        bronze.select(*MERGE_KEYS, *VERSION_ORDER, fields.alias("fields"))
    )
    versions = versions.withColumn(
        "previous", lag("fields").over(_version_window("_ingested_at"))
    )
    return versions.withColumn("effect", effect)


def _version_window(*order: Column | str) -> WindowSpec:
    return Window.partitionBy(*MERGE_KEYS).orderBy(*order)
