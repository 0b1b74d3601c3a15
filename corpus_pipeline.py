"""From raw documents to packed training sequences, in five stages.

Each stage is materialized before the next reads it, so losing an executor recomputes at most part
of one stage. Cheap filters run first and packing last, so only the training data is tokenized.

Each stage handles nulls, duplicate rows, long texts and empty tables as documented by its
operator. All stages except the last preserve their input columns, regardless of column name.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import packing_layout, read_table
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import MaterializedSteps, build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines from the documents and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Those that had no lines pass through unchanged.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster.

    Uses SimHash over 4-word shingles with a maximum Hamming distance of 4.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item from ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the layout of document chunks in 2,048-token sequences. Null text counts as empty."""
    return packing_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Only the final result stays materialized."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with MaterializedSteps() as steps:
        for _, stage in filter_stages:
            docs = steps.store(stage(spark, docs, sf_dir))
            steps.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args()
    run_pipeline(build_session(), options.tables).write.parquet(options.output)
