"""Product recommendations based on each customer's category affinity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, struct

from tillhouse.operators.fan_out import explode_range
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import top_n_per_key
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import materialize


def recommend_products(
    sales: DataFrame, top_k: int = 5, prior_weight: float = 5.0
) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, ranked by ``pick_rank``.

    ``score`` estimates the probability that a product is the customer's next new purchase: their
    share of purchases in its category times its share of the category's buyers. Category affinity
    is smoothed towards the chain-wide mix, which counts as ``prior_weight`` purchases.

    Customers are never cross-joined with the catalogue. If a customer has bought n products in a
    ranking, its first n + ``top_k`` contain ``top_k`` new ones. Candidates are taken to that depth
    from the overall ranking and the customer's category rankings, so cost is linear in purchases.
    """
    purchases = materialize(
        sales.where(col("product_id").isNotNull())
        .select(
            "customer_id", "product_id", coalesce("category", lit("")).alias("category")
        )
        .distinct()
    )
    products = materialize(_rank_products(purchases))
    purchased_pairs = purchases.drop("category")

    purchase_count = F.sum("in_category").over(Window.partitionBy("customer_id"))
    category_counts = materialize(
        lookup_join(
            purchased_pairs, products.select("product_id", "category"), ["product_id"]
        )
        .groupBy("customer_id", "category")
        .agg(count("*").alias("in_category"))
        .withColumn("purchases", purchase_count)
    )
    smoothed_count = col("in_category") + prior_weight * col("mix")
    score = col("share") * smoothed_count / (col("purchases") + prior_weight)

    def get_candidates(
        customers: DataFrame, count_col: str, *join_keys: str
    ) -> DataFrame:
        ranks = explode_range(customers, join_keys[-1], col(count_col) + top_k)
        candidates = lookup_join(ranks, products, join_keys)
        return candidates.select("customer_id", "product_id", score.alias("score"))

    # Score the overall ranking assuming no purchases in the category. A product this underestimates
    # either gets its full score from its category's ranking or is outranked there anyway.
    customer_totals = category_counts.select(
        "customer_id", "purchases", lit(0).alias("in_category")
    ).distinct()
    unpurchased = (
        get_candidates(customer_totals, "purchases", "place")
        .union(
            get_candidates(
                category_counts, "in_category", "category", "place_in_category"
            )
        )
        .unionByName(
            purchased_pairs.withColumn("owned", lit(True)), allowMissingColumns=True
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .where(col("owned").isNull())
    )
    order_by = [desc("score"), asc("product_id")]
    recommendations = top_n_per_key(
        unpurchased, ["customer_id"], order_by, top_k, "pick_rank"
    )
    return recommendations.select("customer_id", "pick_rank", "product_id", "score")


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Rank each product overall and within its most frequent category. ``share`` is its fraction
    of that category's purchases, and ``mix`` is the category's fraction of all purchases.
    """
    products = (
        purchases.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.max(struct("count", "category"))["category"].alias("category"),
            F.sum("count").alias("buyers"),
        )
    )
    order_by = [desc("buyers"), asc("product_id")]
    ranked = with_running_totals(
        products, order_by, products=lit(1), buyers=col("buyers")
    )
    ranked = with_running_totals(ranked, ["category", *order_by], by_category=lit(1))
    categories = ranked.groupBy("category").agg(
        F.min("running_by_category").alias("first"),
        F.sum("buyers").alias("category_buyers"),
    )
    return lookup_join(ranked, categories, ["category"]).select(
        "product_id",
        "category",
        col("running_products").alias("place"),
        (col("running_by_category") - col("first") + 1).alias("place_in_category"),
        (col("buyers") / col("category_buyers")).alias("share"),
        (col("category_buyers") / col("overall_buyers")).alias("mix"),
    )
