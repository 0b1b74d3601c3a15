"""Distributed sample sort for records too numerous to shuffle as rows, e.g. one per corpus byte.

Data is stored in *blocks*: rows with a ``block`` id and a ``payload`` of compressed integer arrays.
The sort range-partitions each block's records and returns their ranks to the source block.
If the number of ranges exceeds the fan-out, records are first partitioned into coarse ranges and
gathered into new blocks, which are sorted recursively. This keeps task memory and splitter lists
bounded regardless of input size.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, monotonically_increasing_id

from tillhouse.llm.arrays import combined_hash
from tillhouse.llm.tasks import map_batches, map_groups
from tillhouse.session import MaterializedSteps

Arrays = Sequence[np.ndarray]

_BLOCK_SCHEMA = "block long, payload binary"
_MESSAGE_SCHEMA = "receiver long, sender long, payload binary"
_HEADER = struct.Struct("<QBQ")
_CODEC = "zstd"

# Sentinel sender id that sorts a block's own payload ahead of the messages it receives.
_OWN_PAYLOAD = -(2**63)

_SAMPLES_PER_RANGE = 64
# Headroom for sampling error: a range is extremely unlikely to reach this multiple of its target size.
_RANGE_SLACK = 8

# Parquet's defaults assume small values and would buffer 100 payloads before checking the page size.
_LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
}


@dataclass(frozen=True)
class SortSizes:
    """Target number of ``records`` sorted at once per task, and of ranges each block fans out to."""

    records: int = 2**19
    fan_out: int = 1024

    def __post_init__(self):
        if self.records < _SAMPLES_PER_RANGE or self.fan_out < 2:
            raise ValueError(f"{self} is too small")


def pack(arrays: Arrays) -> bytes:
    """Serialize non-negative integer arrays, splitting them into byte planes before compression."""
    chunks = []
    for array in arrays:
        width = max(1, (int(array.max(initial=0)).bit_length() + 7) // 8)
        downcast = np.ascontiguousarray(array, _unsigned_dtype(width))
        planes = np.ascontiguousarray(
            downcast.view(np.uint8).reshape(-1, downcast.itemsize).T[:width]
        )
        compressed = pa.compress(planes.ravel(), _CODEC)
        chunks += [_HEADER.pack(len(array), width, len(compressed)), compressed]
    return b"".join(chunks)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize a payload into arrays, each using the narrowest unsigned dtype that fits."""
    arrays, remaining = [], memoryview(payload)
    while remaining:
        count, width, size = _HEADER.unpack_from(remaining)
        compressed = remaining[_HEADER.size :][:size]
        remaining = remaining[_HEADER.size + size :]
        planes = np.frombuffer(
            pa.decompress(compressed, count * width, _CODEC), np.uint8
        )
        array = np.zeros(count, _unsigned_dtype(width))
        for byte_index, plane in enumerate(planes.reshape(width, count)):
            array.view(np.uint8)[byte_index :: array.itemsize] = plane
        arrays.append(array)
    return arrays


def store_blocks(blocks: DataFrame, steps: MaterializedSteps) -> DataFrame:
    """Materialize blocks, assigning new ids if the ``block`` column is missing."""
    if "block" not in blocks.columns:
        blocks = blocks.select(monotonically_increasing_id().alias("block"), "payload")
    return steps.store(blocks, _LARGE_VALUE_WRITE_OPTIONS)


def map_blocks(
    blocks: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    schema: str = _BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each block's id and unpacked payloads. It must yield lists of columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for block_id, *payloads in zip(*batch.columns):
                yield from func(block_id.as_py(), *_unpack_payloads(payloads))

    return map_batches(blocks, process_batches, schema)


@dataclass(frozen=True)
class Ranking:
    """Sort results for one block's records, in their original order."""

    _slots: np.ndarray
    _ranks: np.ndarray
    _tied: np.ndarray
    _leading: np.ndarray

    def ranks(self) -> np.ndarray:
        """Return global ranks that preserve record order and equality across all blocks."""
        return self._ranks[self._slots]

    def tied(self) -> np.ndarray:
        """Return a mask of the records that have at least one duplicate."""
        return self._tied.view(bool)[self._slots]

    def leading(self) -> np.ndarray:
        """Return a mask selecting one record per distinct value, from the same block where possible."""
        first_indices = np.full(len(self._leading), len(self._slots))
        np.minimum.at(first_indices, self._slots, np.arange(len(self._slots)))
        mask = np.zeros(len(self._slots), bool)
        mask[first_indices] = self._leading
        return mask


@dataclass(frozen=True)
class SortResult:
    """Lazily evaluated sort output, as rank messages addressed to the source blocks."""

    answers: DataFrame

    def to_rows(
        self,
        blocks: DataFrame,
        func: Callable[[Arrays, Ranking], Sequence],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its ranking, matched on block id, to build output columns."""
        return self.with_blocks(blocks, lambda _, *args: func(*args), schema)

    def to_blocks(
        self, blocks: DataFrame, func: Callable[[Arrays, Ranking], Arrays]
    ) -> DataFrame:
        """Like ``to_rows``, but pack the arrays returned by ``func`` as each block's new payload."""
        return self.with_blocks(
            blocks, lambda n, *args: ([n], [pack(func(*args))]), _BLOCK_SCHEMA
        )

    def with_blocks(self, blocks: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Like ``to_rows``, but pass the block id as the first argument to ``func``."""

        def apply_ranking(messages: pa.Table) -> Iterator[Sequence]:
            block, (slots,), *replies = _unpack_payloads(messages["payload"])
            ranking = Ranking(slots, *_concat_tables(replies or [[slots] * 3]))
            yield func(messages["receiver"][0].as_py(), block, ranking)

        block_messages = blocks.select("block", lit(_OWN_PAYLOAD), "payload")
        return map_groups(
            self.answers.union(block_messages),
            "receiver",
            apply_ranking,
            schema,
            ["sender"],
        )


def sample_sort(
    blocks: DataFrame,
    records_of: Callable[[Arrays], Arrays],
    order: Callable[[Arrays], np.ndarray],
    sizes: SortSizes,
    steps: MaterializedSteps,
    part_blocks: int | None = None,
) -> SortResult:
    """Sort records globally across materialized blocks.

    ``records_of`` extracts a block's records as unsigned columns. ``order`` assigns any n records
    ranks in [0, n). Records are deduplicated within each block before the shuffle, so even under
    heavy skew a task receives at most one copy of a record per sender.

    If set, ``part_blocks`` is the number of consecutive block ids in each already ordered partition.
    """
    num_shards = math.ceil((part_blocks or blocks.count()) / sizes.fan_out) or 1
    ranges_per_part = _RANGE_SLACK * sizes.fan_out
    part_id = lit(0) if part_blocks is None else expr(f"block div {part_blocks}")

    sampler = partial(
        _sample_records,
        records_of=records_of,
        rate=_SAMPLES_PER_RANGE / (num_shards * sizes.records),
    )
    select_splitters = partial(_select_splitters, order=order, most=ranges_per_part - 1)
    sample = map_blocks(blocks, sampler).withColumn("part", part_id)
    splitters = map_groups(
        sample, "part", select_splitters, "part long, splitters binary", ["block"]
    )
    # A single partition has only one row of splitters, so it is safe to broadcast.
    splitters = broadcast(splitters) if part_blocks is None else splitters

    def partition_block(
        block_id: int, arrays: Arrays, splitters: Arrays
    ) -> Iterator[Sequence]:
        slots, payloads = _range_partition(records_of(arrays), splitters, order)
        range_offset = block_id // part_blocks * ranges_per_part if part_blocks else 0
        shard = (int(combined_hash([np.array([block_id])])[0]) >> 32) % num_shards
        # Route the slots (the inverse index) to a dedicated negative receiver that returns them unchanged.
        receivers = [
            -1 - block_id,
            *((range_offset + index) * num_shards + shard for index in payloads),
        ]
        yield receivers, [block_id] * len(receivers), [
            pack([slots]),
            *payloads.values(),
        ]

    blocks_with_splitters = (
        blocks.withColumn("part", part_id).join(splitters, "part").drop("part")
    )
    messages = map_blocks(blocks_with_splitters, partition_block, _MESSAGE_SCHEMA)
    if num_shards == 1:
        rank_range = partial(
            _rank_range, order=order, stride=_RANGE_SLACK * sizes.records
        )
        return SortResult(
            map_groups(messages, "receiver", rank_range, _MESSAGE_SCHEMA, ["sender"])
        )

    gathered = store_blocks(
        map_groups(messages, "receiver", _gather, _BLOCK_SCHEMA, ["sender"]), steps
    )
    slots = gathered.where("block < 0")
    gathered = gathered.where("block >= 0")
    inner_sort = sample_sort(
        gathered, lambda block: block[:-3], order, sizes, steps, part_blocks=num_shards
    )
    replies = inner_sort.with_blocks(gathered, _build_rank_replies, _MESSAGE_SCHEMA)
    return SortResult(
        replies.union(slots.select(-1 - col("block"), "block", "payload"))
    )


def _sample_records(
    block_id: int, arrays: Arrays, records_of: Callable, rate: float
) -> Iterator[Sequence]:
    records = records_of(arrays)
    rng = np.random.default_rng(block_id)
    count = len(records[0])
    indices = rng.choice(count, rng.binomial(count, rate), replace=False)
    yield [block_id], [pack([column[indices] for column in records])]


def _select_splitters(
    samples: pa.Table, order: Callable, most: int
) -> Iterator[Sequence]:
    """Select the sampled records that serve as lower bounds for a partition's ranges."""
    sample = _concat_tables(_unpack_payloads(samples["payload"]))
    step = max(_SAMPLES_PER_RANGE, math.ceil(len(sample[0]) / most))
    indices = np.argsort(order(sample))[step::step]
    yield samples["part"][:1].to_pylist(), [
        pack([column[indices] for column in sample])
    ]


def _range_partition(
    records: Arrays, splitters: Arrays, order: Callable
) -> tuple[np.ndarray, dict]:
    """Deduplicate records and return the inverse index and a packed payload per non-empty range."""
    ranks, splitter_ranks = np.split(
        order(_concat_tables([records, splitters])), [len(records[0])]
    )
    slots, counts = _to_dense_ranks(ranks)
    distinct_indices = np.empty(len(counts), np.int64)
    distinct_indices[slots] = np.arange(len(slots))
    distinct = [*(column[distinct_indices] for column in records), counts > 1]
    offsets = [
        0,
        *np.searchsorted(ranks[distinct_indices], splitter_ranks),
        len(counts),
    ]
    return slots, {
        range_index: pack([column[start:end] for column in distinct])
        for range_index, (start, end) in enumerate(pairwise(offsets))
        if start < end
    }


def _merge_received_records(messages: pa.Table) -> Arrays:
    """Concatenate received records and tie flags, then append sender ids and per-sender counts."""
    tables = _unpack_payloads(messages["payload"])
    counts = np.array([len(table[0]) for table in tables])
    return [*_concat_tables(tables), messages["sender"].to_numpy(), counts]


def _gather(messages: pa.Table) -> Iterator[Sequence]:
    receiver_id = messages["receiver"][0].as_py()
    payload = (
        messages["payload"][0].as_py()
        if receiver_id < 0
        else pack(_merge_received_records(messages))
    )
    yield [receiver_id], [payload]


def _rank_range(messages: pa.Table, order: Callable, stride: int) -> Iterator[Sequence]:
    receiver_id = messages["receiver"][0].as_py()
    if receiver_id < 0:
        yield [-1 - receiver_id], [receiver_id], messages["payload"].combine_chunks()
        return
    merged = _merge_received_records(messages)
    slots, counts = _to_dense_ranks(order(merged[:-3]))
    if len(counts) > stride:
        raise OverflowError(f"range {receiver_id} has {len(counts)} distinct records")
    ranks = receiver_id * stride + np.arange(len(counts))
    yield _build_rank_replies(
        receiver_id, merged, Ranking(slots, ranks, counts > 1, counts > 0)
    )


def _build_rank_replies(receiver_id: int, merged: Arrays, ranking: Ranking) -> Sequence:
    *_, tied_in_source, senders, counts = merged
    results = ranking.ranks(), ranking.tied() | tied_in_source, ranking.leading()
    offsets = [0, *np.cumsum(counts)]
    payloads = [
        pack([column[start:end] for column in results])
        for start, end in pairwise(offsets)
    ]
    return senders, [receiver_id] * len(senders), payloads


def _unpack_payloads(payloads: Iterable[pa.Scalar]) -> list[Arrays]:
    return [unpack(payload.as_buffer()) for payload in payloads]


def _to_dense_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based dense ranks and the record count for each rank."""
    counts = np.bincount(ranks)
    return (np.cumsum(counts > 0) - 1)[ranks], counts[counts > 0]


def _concat_tables(tables: Iterable[Arrays]) -> list[np.ndarray]:
    return [np.concatenate(columns) for columns in zip(*tables)]


def _unsigned_dtype(width: int) -> str:
    return f"<u{1 << (width - 1).bit_length()}"
