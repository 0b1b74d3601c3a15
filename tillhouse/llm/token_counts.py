"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of changes is recorded as signed ledger entries: positive for additions and negative for
reversals. Their sums are added to the previous batch's totals, so no text is tokenized twice.
Entries are periodically compacted into per-document balances, so the cost of reversing a document's
counts does not grow with the length of the history.
"""

from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, some, zeroifnull

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.documents import FINDINGS_BROADCAST_BYTES
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.tokens import ENCODING_BATCH_BYTES, Vocabulary
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import MaterializedSteps
from tillhouse.sources.files import Folder

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_LEDGER_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` per row and version.

    ``tokenizers`` maps each version to its file path. Null or empty text has zero tokens, and other
    nulls are preserved. Duplicate rows are counted separately, long texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """

    def count_for_version(version: str, path: str) -> DataFrame:
        count_batch = partial(_count_batch_tokens, Vocabulary(docs.sparkSession, path))
        n_tokens = apply_text_udf(
            docs, count_batch, "long", ENCODING_BATCH_BYTES
        ).alias("n_tokens")
        return docs.select(
            "doc_id", "source", "lang", lit(version).alias("tokenizer"), n_tokens
        )

    return reduce(
        DataFrame.unionByName, (count_for_version(*item) for item in tokenizers.items())
    )


class TokenRollup:
    """Token totals stored in a folder and maintained by a single job, e.g. from ``foreachBatch``.

    A commit compacts the ledger first if it would scan more than ``open_batches`` batches.
    """

    def __init__(self, spark: SparkSession, folder: str, open_batches: int = 32):
        self._spark = spark
        self._path = folder
        self._folder = Folder(spark, folder)
        self._open_batches = open_batches

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._numbered("batch-")

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``.

        A null source or language forms its own group. Groups without documents are omitted.
        """
        return self._read(
            _TOTALS_SCHEMA,
            [f"batch-{latest_id}/totals" for latest_id in self.batch_ids()[-1:]],
        )

    def commit(
        self,
        batch_id: int,
        *,
        inserted: DataFrame | None = None,
        revised: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. Return False without changes if it was already committed.

        ``inserted`` and ``revised`` use the ``count_tokens`` output schema. Every row is counted,
        including duplicates, and a null count is treated as zero. A revision replaces earlier
        batches' counts for its ``doc_id`` and ``tokenizer``, even if the source or language changed.
        ``deleted`` reverses any earlier counts for a ``doc_id`` once, across all tokenizers. All
        null IDs are treated as one document. Batch IDs must be increasing.
        """
        committed_ids = self.batch_ids()
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {committed_ids[-1]}")

        entries = [self._read(_LEDGER_SCHEMA, [])]
        ledger = (
            entries[0]
            if revised is None and deleted is None
            else self._ledger(committed_ids)
        )
        with MaterializedSteps() as steps, self._folder.draft() as staging_path:
            if inserted is not None:
                entries.append(_to_ledger_entries(inserted))
            if deleted is not None:
                deleted_ids = steps.store(deleted.select("doc_id").distinct())
                entries.append(
                    _build_reversal_entries(_get_entries_for_keys(ledger, deleted_ids))
                )
                ledger = _join_on_keys(ledger, deleted_ids, "left_anti")
            if revised is not None:
                new_entries = steps.store(_to_ledger_entries(revised))
                stale_entries = _get_entries_for_keys(
                    ledger, new_entries.select("doc_id", "tokenizer")
                )
                entries += [new_entries, _build_reversal_entries(stale_entries)]
            reduce(DataFrame.unionByName, entries).write.parquet(
                f"{staging_path}/entries"
            )

            delta = self._spark.read.schema(_TOTALS_SCHEMA).parquet(
                f"{staging_path}/entries"
            )
            _aggregate_net_counts(
                self.totals().unionByName(delta), _GROUP_KEYS
            ).write.parquet(f"{staging_path}/totals")
            self._folder.publish(staging_path, f"batch-{batch_id}")
        return True

    def _ledger(self, batch_ids: list[int]) -> DataFrame:
        """Return the latest balance snapshot plus later entries, compacting them if needed."""
        snapshot_ids = self._numbered("balances-")[-1:]
        entry_paths = [
            f"batch-{batch_id}/entries"
            for batch_id in batch_ids
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
        ledger = self._read(
            _LEDGER_SCHEMA,
            [*(f"balances-{batch_id}" for batch_id in snapshot_ids), *entry_paths],
        )
        if len(entry_paths) <= self._open_batches:
            return ledger
        # Sort by doc_id so that document lookups can skip files using min/max statistics.
        balances = _aggregate_net_counts(ledger, ["doc_id", *_GROUP_KEYS]).orderBy(
            "doc_id"
        )
        with self._folder.draft() as staging_path:
            balances.write.parquet(staging_path)
            self._folder.publish(staging_path, name := f"balances-{batch_ids[-1]}")
        return self._read(_LEDGER_SCHEMA, [name])

    def _numbered(self, prefix: str) -> list[int]:
        names = (name for name in self._folder.names() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def _read(self, schema: str, names: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{name}" for name in names)
        )


def _count_batch_tokens(vocabulary: Vocabulary, texts: RaggedArray) -> pa.Array:
    return pa.array(vocabulary.encode(texts).lengths)


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    return counts.select(
        col("doc_id").cast("long"),
        *(col(name).cast("string") for name in _GROUP_KEYS),
        lit(1).cast("long").alias("n_docs"),
        zeroifnull("n_tokens").cast("long").alias("n_tokens"),
    )


def _get_entries_for_keys(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Return entries matching ``keys``, pushing down the ``doc_id`` range to skip row groups."""
    doc_id = col("doc_id")
    min_id, max_id, has_null_id = keys.agg(
        F.min(doc_id), F.max(doc_id), some(doc_id.isNull())
    ).first()
    id_filter = doc_id.between(min_id, max_id) | (
        doc_id.isNull() & lit(bool(has_null_id))
    )
    return _join_on_keys(ledger.where(id_filter), keys, "left_semi")


def _join_on_keys(ledger: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        equal_null(f"ledger.{name}", f"keys.{name}") for name in keys.columns
    ]
    keys = broadcast_if_small(keys, FINDINGS_BROADCAST_BYTES)
    return ledger.alias("ledger").join(keys.alias("keys"), join_conditions, how)


def _build_reversal_entries(entries: DataFrame) -> DataFrame:
    negated = {name: -col(name) for name in ("n_docs", "n_tokens")}
    return _aggregate_net_counts(entries, ["doc_id", *_GROUP_KEYS]).withColumns(negated)


def _aggregate_net_counts(entries: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    return entries.groupBy(*keys).agg(*sums).where(col("n_docs") != 0)
