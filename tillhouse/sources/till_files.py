"""File discovery, line numbering and parsing for the CSV files delivered by tills."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    from_csv,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from tillhouse.functions.numbers import finite_or_null, parse_double, parse_int
from tillhouse.functions.rules import is_blank
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import DOUBLE, INT, SOURCE_FIELDS, SOURCE_TYPES, TEXT
from tillhouse.session import MaterializedSteps, file_stream_reader, shared_folder
from tillhouse.sources.files import Folder, is_hidden

HEADER = ",".join(SOURCE_FIELDS)

_SUFFIX = ".csv"
_COPY_PREFIX = "copy-of-"
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
_NOT_A_NUMBER = "NaN"


class DropFolder:
    """Read-only access to a landing directory in which every ``.csv`` file is a till file.

    Files are read as text because Spark's CSV reader would skip whitespace-only lines and treat the
    next line as the header. Spark's readers ignore names starting with ``_`` or ``.``, so those
    files are read from a copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)

    @cached_property
    def names(self) -> list[str]:
        """All directory entry names, cached on first access."""
        if not self._folder.holds(""):
            raise FileNotFoundError(self._path)
        return self._folder.names(hidden_too=True)

    @cached_property
    def till_files(self) -> list[str]:
        return list(filter(self._is_till_file, self.names))

    @property
    def other_files(self) -> list[str]:
        return sorted(set(self.names) - set(self.till_files))

    @contextmanager
    def lines(self) -> Iterator[DataFrame]:
        """Yield the lines of all till files, numbered by ``add_line_numbers``.

        The DataFrame is only valid inside the ``with`` block.
        """
        scratch_dir = Folder(self._spark, shared_folder(self._spark))
        with scratch_dir.draft("copies") as copy_dir, MaterializedSteps() as steps:
            visible = [
                f"{self._path}/{name}"
                for name in self.till_files
                if not is_hidden(name)
            ]
            scans = (
                self._spark.read.text(
                    [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
                )
                for paths in (visible, self.copy_hidden_files(copy_dir))
            )
            yield add_line_numbers(_read_lines_with_file_metadata(*scans), steps)

    def stream_lines(self, copy_dir: str) -> DataFrame:
        """Stream lines from new till files, including copies of hidden files in ``copy_dir``."""
        Folder(self._spark, copy_dir).make()
        reader = file_stream_reader(self._spark).option("pathGlobFilter", f"*{_SUFFIX}")
        return _read_lines_with_file_metadata(
            reader.text(self._path), reader.text(copy_dir)
        )

    def copy_hidden_files(self, copy_dir: str) -> list[str]:
        """Ensure each hidden till file has a copy in ``copy_dir``, and return the copies' paths."""
        target_dir = Folder(self._spark, copy_dir)
        hidden_files = [
            name for name in self.names if is_hidden(name) and self._is_till_file(name)
        ]
        for name in hidden_files:
            if not target_dir.holds(_COPY_PREFIX + name):
                self._folder.copy(name, target_dir, _COPY_PREFIX + name)
        return [f"{copy_dir}/{_COPY_PREFIX}{name}" for name in hidden_files]

    def _is_till_file(self, name: str) -> bool:
        return name.endswith(_SUFFIX) and self._folder.holds_file(name)


def add_line_numbers(lines: DataFrame, steps: MaterializedSteps) -> DataFrame:
    """Number lines, returning ``row_id``, ``file_name``, ``line_no`` and ``raw_line``.

    ``lines`` must still be in scan order. ``line_no`` starts at 1 in each file, and ``row_id`` is
    sequential across all files ordered by name. Files are scanned once and only one row per input
    split is sorted. The numbering does not depend on how the files were split.
    """
    lines = steps.store(lines.withColumn("position", monotonically_increasing_id()))
    split_keys = ["file_name", "split_start"]
    line_count = F.sum("lines")
    running_counts = {
        "row_id": line_count.over(Window.orderBy(*split_keys)),
        "line_no": line_count.over(
            Window.partitionBy("file_name").orderBy("split_start")
        ),
    }
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            *split_keys,
            *((n - col("last")).alias(name) for name, n in running_counts.items()),
        )
    )
    index_cols = {name: col(name) + col("position") for name in running_counts}
    lines = lookup_join(lines, offsets, split_keys).withColumns(index_cols)
    return lines.select("row_id", "file_name", "line_no", "raw_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed source fields and a ``reason`` column with each line's first error, if any.

    Fields are mapped by position, regardless of the header. Missing fields and unparseable numbers
    are null. Line 1 is only checked against the expected header, and later blank lines are dropped.
    """
    # The parser returns null for both empty and missing fields. Append a newline, which no line
    # can contain, as a sentinel field to detect where the line ended.
    columns = [*SOURCE_FIELDS, "line_end"]
    parsed = from_csv(
        concat("raw_line", lit(",\n")),
        ", ".join(f"{c} string" for c in columns),
        _CSV_OPTIONS,
    )
    is_header = col("line_no") == 1
    df = lines.where(is_header | ~is_blank(col("raw_line")))
    df = df.select("*", inline(array(parsed)))
    sentinel_pos = array_position(
        array(*(col(name).endswith("\n") for name in columns)), True
    )
    numeric_fields = [name for name, dtype in SOURCE_TYPES.items() if dtype != TEXT]
    reason = (
        when(is_header, when(col("raw_line") != HEADER, "header"))
        .when(sentinel_pos.between(1, len(SOURCE_FIELDS)), "too_few_fields")
        .when(sentinel_pos == 0, "too_many_fields")
        .when(greatest(*map(_is_invalid_number, numeric_fields)), "bad_number")
    )
    typed_cols = (_cast_field(name).alias(name) for name in SOURCE_FIELDS)
    return df.select(*lines.columns, *typed_cols, reason.alias("reason"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ingestion would silently coerce, each with its first error."""
    malformed = parse_lines(lines).where(col("reason").isNotNull())
    return malformed.select("file_name", "line_no", "reason", "raw_line")


def _read_lines_with_file_metadata(
    visible_df: DataFrame, copied_df: DataFrame
) -> DataFrame:
    # Spark percent-encodes file names but leaves plus signs literal, so escape them first.
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    original_name = substr(name, lit(len(_COPY_PREFIX) + 1))
    other_cols = "_metadata.file_block_start", "value"
    lines = visible_df.select(name, *other_cols).union(
        copied_df.select(original_name, *other_cols)
    )
    return lines.toDF("file_name", "split_start", "raw_line")


def _cast_field(name: str) -> Column:
    """Cast a field explicitly, since the CSV parser would accept ``10f`` or ``Inf`` as amounts."""
    without_sentinel = nullif(regexp_replace(name, r",?\n", ""), lit(""))
    text = when(col(name).endswith("\n"), without_sentinel).otherwise(col(name))
    if SOURCE_TYPES[name] == INT:
        return parse_int(text)
    if SOURCE_TYPES[name] == DOUBLE:
        return when(text == _NOT_A_NUMBER, float("nan")).otherwise(
            finite_or_null(parse_double(text))
        )
    return text


def _is_invalid_number(name: str) -> Column:
    text = col(name)
    if SOURCE_TYPES[name] == INT:
        return text.isNotNull() & parse_int(text).isNull()
    return text.isNotNull() & (text != _NOT_A_NUMBER) & parse_double(text).isNull()
