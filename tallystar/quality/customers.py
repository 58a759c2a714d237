"""Data-quality checks for customers: country conflicts and near-duplicate names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.names import normalized_name
from tallystar.operators.components import with_component
from tallystar.operators.joins import join_summary
from tallystar.operators.one_edit import build_one_edit_edges
from tallystar.sources.scratch import checkpointed, materialized


def find_country_conflicts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers with sales in a country other than their stored one, which may be null."""
    country, count = F.col("country"), F.col("count")
    is_conflict = ~country.eqNullSafe(F.col("stored_country"))
    return (
        sales.where(country.isNotNull())
        .groupBy("customer_name", country)
        .count()
        .join(customers.withColumnRenamed("country", "stored_country"), "customer_name")
        .groupBy("customer_id", "stored_country")
        .agg(
            F.min_by(country, F.struct(-count, country)).alias("main_country"),
            F.sum(count).alias("sale_count"),
            F.sum(F.when(is_conflict, count)).alias("conflicting_sales"),
            F.count("*").alias("country_count"),
        )
        .where(F.col("conflicting_sales").isNotNull())
    )


def cluster_customer_names(customers: DataFrame) -> DataFrame:
    """Cluster likely duplicate customers by fuzzy name matching.

    Normalized names match if their edit distance is at most 1, and clusters are the connected
    components of those matches. A cluster takes the id and name of its member with the lowest id.
    """
    normalized = checkpointed(
        customers.select(
            "customer_id", normalized_name(F.col("customer_name")).alias("spelling")
        )
    )
    first_id = F.min("customer_id").alias("first_id")
    distinct_names = materialized(normalized.groupBy("spelling").agg(first_id))
    edges = build_one_edit_edges(distinct_names, "first_id", "spelling")
    clustered = with_component(distinct_names, "first_id", edges, "cluster_id")
    members = checkpointed(
        normalized.join(clustered, "spelling").select("customer_id", "cluster_id")
    )

    names = customers.select("customer_id", "customer_name").toDF(
        "cluster_id", "cluster_name"
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    clusters = names.join(sizes, "cluster_id")
    return join_summary(members, clusters, ["cluster_id"]).select(
        "customer_id", *clusters.columns
    )
