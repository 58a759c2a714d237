"""Queries that train a model on the stored sales and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.models import forecast, lapse, recommend, segments
from tallystar.sources.dataset import Dataset

HELD_OUT_YEAR = 2023


def forecast_product_units(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast each product's monthly units for ``year`` from earlier years' sales."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_units(data.sales, data.products, year)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    data = Dataset(spark, data_dir)
    return segments.segment_customers(data.sales, data.products)


def recommend_products(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Recommend five products new to each customer, from similar customers' sales before ``year``."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_products(data.sales, data.products, data.customers, year)


def predict_customer_lapse(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict each prior-year customer's probability of churn (no purchases in ``year``)."""
    return lapse.predict_lapse(Dataset(spark, data_dir).sales, year)
