"""Product recommendations based on what similar customers buy.

Customers are clustered by purchase history, and each is recommended the most popular products in
their cluster. There are no pairwise comparisons of customers or products, so the cost is linear in
the number of purchases.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import before_year
from tallystar.models.training import (
    SEED,
    has_distinct_features,
    repartition_deterministically,
)
from tallystar.reports.customers import get_purchases
from tallystar.sources.scratch import checkpointed, materialized

_PREFERENCE_DIMENSIONS = 4096


def recommend_products(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    year: int,
    k: int = 5,
    num_clusters: int = 16,
) -> DataFrame:
    """Recommend the top ``k`` products for each stored customer who bought before ``year``.

    Candidates are products that only other customers have bought. ``score`` estimates the share of
    the customer's cluster that buys the product.
    """
    purchase_history = (
        get_purchases(sales.where(before_year(F.col("sale_date"), year)), products)
        .groupBy("customer_name")
        .agg(F.collect_set("product_id").alias("owned"))
        .join(customers, "customer_name")
        .select("customer_id", "owned")
    )
    buyers, buyer_count = repartition_deterministically(purchase_history, "customer_id")
    buyers = checkpointed(_with_preference_cluster(buyers, num_clusters))
    rankings = materialized(
        _rank_products_by_cluster(buyers, buyer_count, num_clusters)
    )

    # A cluster's top size(owned) + k products always include the customer's top k unpurchased ones.
    candidate_ranks = F.explode(F.sequence(F.lit(1), F.size("owned") + k))
    return (
        buyers.withColumn("place", candidate_ranks)
        .join(rankings, ["taste", "place"])
        .where(~F.array_contains("owned", F.col("product_id")))
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("place")),
        )
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "product_id", "score")
    )


def _with_preference_cluster(buyers: DataFrame, num_clusters: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="owned",
        outputCol="features",
        numFeatures=_PREFERENCE_DIMENSIONS,
        binary=True,
    )
    featurized = hashing_tf.transform(buyers)
    if not has_distinct_features(featurized):
        return buyers.withColumn("taste", F.lit(0))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="taste",
        distanceMeasure="cosine",
        seed=SEED,
        maxIter=10,
    )
    return kmeans.fit(featurized).transform(featurized).drop("features")


def _rank_products_by_cluster(
    buyers: DataFrame, buyer_count: int, num_clusters: int
) -> DataFrame:
    """Compute the ``score`` and rank (``place``) of every purchased product in each cluster."""
    cluster = F.col("taste")
    product_stats = (
        buyers.select(cluster, F.explode("owned").alias("product_id"))
        .groupBy("product_id")
        .agg(
            F.array(*(F.count_if(cluster == n) for n in range(num_clusters))).alias(
                "per_group"
            ),
            (F.count("*") / buyer_count).alias("overall_share"),
        )
    )
    # Smooth with one average pseudo-customer per cluster, to rank products that it never bought.
    score = (F.col("group_buyers") + F.col("overall_share")) / (F.col("count") + 1)
    rank_window = Window.partitionBy(cluster).orderBy(F.desc("score"), "product_id")
    return (
        product_stats.select(
            "*", F.posexplode("per_group").alias("taste", "group_buyers")
        )
        .join(buyers.groupBy(cluster).count(), "taste")
        .select(cluster, "product_id", score.alias("score"))
        .withColumn("place", F.row_number().over(rank_window))
    )
