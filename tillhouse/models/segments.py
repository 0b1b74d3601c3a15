"""Customer segmentation using k-means on recency, frequency and spend."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    floor,
    lit,
    log,
    stddev_pop,
    struct,
)

from tillhouse.analytics.customers import compute_customer_activity
from tillhouse.periods import Period
from tillhouse.session import materialize, run_concurrently

CELL_WIDTH = 0.1
"""Grid cell width in standard deviations. Customers in a cell form one weighted training point."""


def segment_customers(
    sales: DataFrame,
    period: Period,
    num_segments: int = 5,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return each customer's activity and ``segment``, numbered in ascending order of spend.

    K-means is trained on non-empty grid cells, whose number doesn't scale with the customer count.
    The lowest-cost model across ``seeds`` is used to assign each customer to the nearest centre.
    """
    customers = materialize(compute_customer_activity(sales, period))
    features = _standardise(
        customers, [F.col("recency_days"), log("frequency"), log("spend")]
    )
    centres = _fit_cluster_centres(customers, features, num_segments, seeds)
    distances = [
        sum(
            (feature - coordinate) ** 2 for feature, coordinate in zip(features, centre)
        )
        for centre in sorted(centres, key=lambda centre: centre[::-1])
    ]
    distances = array(*distances).cast("array<double>")
    nearest_index = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _standardise(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Return each feature as a z-score, or 0 if it is constant within floating-point error."""
    moments = df.select(
        *(struct(avg(col), stddev_pop(col)) for col in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _fit_cluster_centres(
    df: DataFrame, features: Sequence[Column], k: int, seeds: Sequence[int]
) -> list[list[float]]:
    mean = array(*(avg(feature) for feature in features))
    cell = array(*(floor(feature / CELL_WIDTH) for feature in features)).alias("cell")
    cells = materialize(
        df.groupBy(cell)
        .agg(mean.alias("mean"), count("*").alias("weight"))
        .orderBy("cell")
    )
    if cells.count() <= k:
        return [cell["mean"] for cell in cells.collect()]
    points = cells.select(array_to_vector("mean").alias("features"), "weight")

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="weight", maxIter=100, tol=0.005, seed=seed).fit(
            points
        )

    models = run_concurrently(df.sparkSession, fit, seeds)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]
