"""Lapse (churn) prediction: the risk that an active customer buys nothing in the coming year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.plans.store import filter_dated_sales
from tallystar.sources.scratch import checkpointed


def predict_lapse(sales: DataFrame, year: int) -> DataFrame:
    """Predict the lapse probability in ``year`` for each customer name active the year before.

    A logistic regression is trained on all earlier years whose outcomes were known at the start of
    ``year``. The returned ``lapsed`` is the actual outcome and does not leak into the prediction.
    """
    customer_years = checkpointed(_build_customer_year_features(sales, year))
    history = customer_years.where(F.col("year") < year - 1)
    active = customer_years.where(F.col("year") == year - 1)

    row_count, lapse_count = history.agg(F.count("*"), F.count_if("lapsed")).collect()[
        0
    ]
    if 0 < lapse_count < row_count:
        training_data = history.withColumn("label", F.col("lapsed").cast("double"))
        active = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(training_data)
            .transform(active)
        )
        # Round so that the result does not depend on floating-point summation order across tasks.
        probability = F.round(vector_to_array("probability")[1], 6)
    else:
        probability = F.lit((lapse_count + 1) / (row_count + 2))
    return active.select(
        "customer_name", "lapsed", probability.alias("lapse_probability")
    )


def _build_customer_year_features(sales: DataFrame, max_year: int) -> DataFrame:
    """Build features per customer and year, labelled ``lapsed`` if the next year has no sales."""
    year = F.col("year")
    sale_date = F.col("sale_date")
    days_to_year_end = F.datediff(F.make_date(year, F.lit(12), F.lit(31)), sale_date)
    yearly_stats = (
        filter_dated_sales(sales)
        .where(F.col("customer_name").isNotNull() & (year <= max_year))
        .groupBy("customer_name", year)
        .agg(
            F.count("*").alias("sales"),
            F.count_if(F.quarter(sale_date) == 4).alias("late_sales"),
            F.min(days_to_year_end).alias("days_since_last"),
            F.max(days_to_year_end).alias("days_since_first"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, month(sale_date))"))).alias(
                "months"
            ),
        )
    )

    def get_sale_count(year_offset: int) -> Column:
        window = (
            Window.partitionBy("customer_name")
            .orderBy(year)
            .rangeBetween(year_offset, year_offset)
        )
        return F.coalesce(F.max("sales").over(window), F.lit(0))

    recency = F.col("days_since_last") / 365
    active_months = F.col("months")
    features = F.array(
        recency,
        F.log1p("days_since_last"),
        # Inactivity is a stronger signal for customers who used to buy frequently.
        F.log1p(recency * active_months),
        F.col("days_since_first") / 365,
        F.log(active_months),
        F.log("sales"),
        F.log1p("late_sales"),
        F.log1p(get_sale_count(-1)),
    )
    return yearly_stats.select(
        "customer_name",
        year,
        array_to_vector(features).alias("features"),
        (get_sale_count(1) == 0).alias("lapsed"),
    )
