"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import MaterializedSteps, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node id) and the component's ``size``.

    ``edges`` has endpoints ``a`` and ``b``. Each iteration relabels every node with the lowest-hash
    node among itself and its neighbours, then drops self-loops. Reseeding the hash each iteration
    shrinks the graph by a constant factor, so even a long chain converges in O(log n) iterations
    (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020).
    """
    labelled = nodes.select("node", F.col("node").alias("label"))
    with MaterializedSteps() as steps:
        mappings, edges = [], steps.store(_normalise_edges(edges))
        while not edges.isEmpty():
            mapping = steps.store(_find_min_neighbours(edges, seed=len(mappings)))
            mappings.append(mapping)
            relabelled_edges = _rename(_rename(edges, "a", mapping), "b", mapping)
            edges = steps.store(_normalise_edges(relabelled_edges))

        # Compose the mappings in reverse so each join is only as large as that iteration's mapping.
        if mappings:
            final_mapping = mappings.pop()
            while mappings:
                final_mapping = _rename(mappings.pop(), "new", final_mapping)
            labelled = _rename(labelled, "label", materialize(final_mapping))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labelled, components, ["label"]).drop("label")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), col), F.col(col).alias("node")) for col in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("old"), least(*endpoints).alias("least")
        )
        .groupBy("old")
        .agg(F.min("least")["node"].alias("new"))
    )


def _rename(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(F.col("old").alias(column), F.col("new").alias("_renamed"))
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_renamed", column)).drop("_renamed")
