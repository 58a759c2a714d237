"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.models.training import (
    SEED,
    has_distinct_features,
    repartition_deterministically,
)
from tallystar.reports.customers import lifetime_totals

_COLUMNS = ["customer_name", "recency_days", "sale_count", "revenue"]


def segment_customers(
    sales: DataFrame, products: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster customer names with dated sales, using k-means on standardized log RFM features.

    Recency is relative to the latest sale overall. Segments are numbered from 0 in ascending order
    of revenue.
    """
    latest_sale_date = sales.select(F.max("sale_date")).scalar()
    totals = lifetime_totals(sales, products).withColumn(
        "recency_days", F.datediff(latest_sale_date, "last_sale")
    )
    customers, _ = repartition_deterministically(
        totals.select(*_COLUMNS), "customer_name"
    )
    log_rfm = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _COLUMNS[1:]
    ]
    featurized = customers.withColumn(
        "features", array_to_vector(_standardize_features(customers, log_rfm))
    )
    if not has_distinct_features(featurized):
        return customers.withColumn("segment", F.lit(0))

    model = KMeans(k=num_segments, seed=SEED, maxIter=50, tol=0.01).fit(featurized)
    revenues = [center[-1] for center in model.clusterCenters()]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(featurized).select(
        *_COLUMNS, segment.cast("int").alias("segment")
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    # Round so that the result does not depend on floating-point summation order across tasks.
    moments = [
        F.struct(F.round(F.avg(c), 9), F.round(F.stddev_pop(c), 9)) for c in features
    ]
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, df.agg(*moments).collect()[0])
    ]
    return F.array(*scaled)
