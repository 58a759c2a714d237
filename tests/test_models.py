"""Evaluate models against held-out sales and simple baselines."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallystar.queries import models
from tallystar.queries.shared_sql import FACTS_CTES, round_to_cents
from tallystar.sources.dataset import TABLES
from tests.support import assert_same_rows, read_table, run_sql, write_dataset

MONTHLY_UNITS_SQL = f"""
WITH {FACTS_CTES}
SELECT product_id, m,
    coalesce(sum(qty) FILTER (year = 2023 AND month(sale_date) = m), 0),
    coalesce(sum(qty) FILTER (year = 2022 AND month(sale_date) = m), 0)
FROM dated, range(1, 13) months(m) WHERE product_id IS NOT NULL
GROUP BY ALL HAVING min(year) < 2023
"""
CUSTOMER_TOTALS_SQL = f"""
WITH {FACTS_CTES}
SELECT customer_name, (SELECT max(sale_date) FROM dated) - max(sale_date), count(*),
    {round_to_cents("coalesce(sum(amount), 0)")}
FROM dated WHERE customer_name IS NOT NULL GROUP BY customer_name
"""
PURCHASES_SQL = f"""
WITH {FACTS_CTES}
SELECT DISTINCT customer_id, product_id, year = 2023 AS held_out
FROM dated JOIN stored_customers USING (customer_name)
WHERE qty > 0 AND product_id IS NOT NULL AND year <= 2023
"""
CHURN_LABELS_SQL = f"""
WITH {FACTS_CTES}
SELECT customer_name, NOT bool_or(year = 2023) FROM dated WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING bool_or(year = 2022)
"""


def load_purchases(data_dir, held_out):
    rows = run_sql(data_dir, PURCHASES_SQL)[1]
    purchases = [row[:2] for row in rows if row[2] == held_out]
    return pd.DataFrame(purchases, columns=["customer_id", "product_id"])


def test_forecasts_cover_every_product_and_month(spark, data_dir):
    forecast = models.forecast_product_units(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in forecast], run_sql(data_dir, MONTHLY_UNITS_SQL)[1]
    )
    assert all(0 <= row.forecast_units < np.inf for row in forecast)


def test_forecasts_beat_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = models.forecast_product_units(spark, sample_dir).toPandas()
    errors = forecast_pdf[["forecast_units", "last_year_units"]].sub(
        forecast_pdf.actual_units, axis=0
    )
    assert (
        errors.forecast_units.abs().sum() <= 0.95 * errors.last_year_units.abs().sum()
    )


def test_every_customer_gets_a_segment(spark, data_dir):
    customers = models.segment_customers(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in customers], run_sql(data_dir, CUSTOMER_TOTALS_SQL)[1]
    )
    assert {row.segment for row in customers} <= set(range(5))


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    customers_pdf = models.segment_customers(spark, sample_dir).toPandas()
    features = np.log1p(
        customers_pdf[["recency_days", "sale_count", "revenue"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers_pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), customers_pdf.segment
    ]
    assert centroids.index.tolist() == list(range(5))
    assert centroids.revenue.is_monotonic_increasing
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (features.to_numpy() ** 2).sum()


def test_recommendations_are_ranked_and_exclude_past_purchases(spark, data_dir):
    train_pdf = load_purchases(data_dir, held_out=False)
    recs_pdf = models.recommend_products(spark, data_dir).orderBy("rank").toPandas()
    assert set(recs_pdf.customer_id) <= set(train_pdf.customer_id)
    for customer_id, purchased in train_pdf.groupby("customer_id").product_id:
        candidates = set(train_pdf.product_id) - set(purchased)
        customer_recs = recs_pdf[recs_pdf.customer_id == customer_id]
        assert customer_recs["rank"].tolist() == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len(candidates.intersection(customer_recs.product_id)) == len(
            customer_recs
        )
        assert (
            customer_recs.score.is_monotonic_decreasing
            and np.isfinite(customer_recs.score).all()
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train_pdf = load_purchases(sample_dir, held_out=False)
    held_out_pairs = set(
        load_purchases(sample_dir, held_out=True).itertuples(index=False)
    )
    buyer_counts = train_pdf.product_id.value_counts().sort_index()
    popularity = buyer_counts.sort_values(ascending=False, kind="stable")
    baseline = {
        (customer_id, product_id)
        for customer_id, purchased in train_pdf.groupby("customer_id").product_id
        for product_id in popularity.index.drop(purchased)[:5]
    }
    recs_df = models.recommend_products(spark, sample_dir).select(
        "customer_id", "product_id"
    )
    assert len(held_out_pairs & set(map(tuple, recs_df.collect()))) >= 1.25 * len(
        held_out_pairs & baseline
    )


def test_every_active_customer_gets_a_churn_probability(spark, data_dir):
    predictions = models.predict_customer_lapse(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in predictions], run_sql(data_dir, CHURN_LABELS_SQL)[1]
    )
    assert all(0 <= row.lapse_probability <= 1 for row in predictions)


def test_churn_probabilities_meet_auc_and_calibration_thresholds(spark, sample_dir):
    predictions_pdf = models.predict_customer_lapse(spark, sample_dir).toPandas()
    churned, retained = (
        predictions_pdf.lapse_probability[predictions_pdf.lapsed == label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(churned.values, retained.values)).mean() + 1) / 2
    assert auc >= 0.72
    assert (
        abs(predictions_pdf.lapse_probability.mean() - predictions_pdf.lapsed.mean())
        <= 0.1
    )


@pytest.fixture(scope="module")
def rewritten_future_dir(sample_dir, tmp_path_factory):
    """Copy the sample with sales in reverse order and synthetic quantities and dates from 2023 on."""
    tables = {
        name: read_table(sample_dir, name)
        for name in TABLES
        if name.startswith("stored")
    }
    tables["stored_sales"].reverse()
    for sale in tables["stored_sales"]:
        if sale["sale_date"] and sale["sale_date"].year >= 2023:
            sale.update(qty=999, sale_date=date(2023 + sale["sale_id"] % 4, 6, 1))
    return write_dataset(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize(
    "query",
    [
        models.forecast_product_units,
        models.recommend_products,
        models.predict_customer_lapse,
    ],
    ids=lambda query: query.__name__,
)
def test_predictions_are_independent_of_future_data_and_row_order(
    spark, sample_dir, rewritten_future_dir, query
):
    label_cols = ["actual_units", "lapsed"]
    expected_df = query(spark, sample_dir).drop(*label_cols)
    assert_same_rows(query(spark, rewritten_future_dir).drop(*label_cols), expected_df)


def test_segments_are_independent_of_partition_count(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected_df = models.segment_customers(spark, sample_dir)
    assert_same_rows(models.segment_customers(session, sample_dir), expected_df)


def test_models_handle_a_single_sale(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        stored_sales=[(1, 1, 1, "Acme", "Bolt", "Chile", date(2022, 12, 31), 1)],
        stored_products=[(1, "Bolt", 2, "USD")],
        stored_customers=[(1, "Acme", "Chile")],
    )
    assert models.forecast_product_units(spark, data_dir).count() == 12
    assert_same_rows(models.segment_customers(spark, data_dir), [("Acme", 0, 1, 2, 0)])
    assert_same_rows(models.recommend_products(spark, data_dir), [])
    assert_same_rows(
        models.predict_customer_lapse(spark, data_dir), [("Acme", True, 0.5)]
    )


@pytest.mark.parametrize(
    "query", [models.forecast_product_units, models.predict_customer_lapse]
)
def test_oldest_sales_affect_predictions(spark, tmp_path, query):
    def collect_predictions(dataset_name, num_extra_sales):
        purchases = [
            (f"c{n}", y) for n in range(12) for y in range(2015, 2023) if (n + y) % 5
        ]
        purchases += [(f"once {n}", 2015) for n in range(num_extra_sales)]
        sales = [
            (n, n, 1, customer, "Bolt", "Peru", date(year, n % 12 + 1, 1), 1)
            for n, (customer, year) in enumerate(purchases)
        ]
        tables = {"stored_sales": sales, "stored_products": [(1, "Bolt", 2, "USD")]}
        return sorted(
            query(spark, write_dataset(tmp_path / dataset_name, **tables)).collect()
        )

    assert collect_predictions("few", 0) != collect_predictions("many", 30)
