"""Compare approximate aggregations with exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallystar.queries import estimates
from tallystar.reports.estimates import heavy_keys
from tests.support import assert_same_rows, read_table, run_sql, write_dataset


def index_by_key(rows):
    return {(key1, key2): value for key1, key2, value in rows}


def test_approx_customer_reach_is_within_tolerance(spark, data_dir):
    exact = index_by_key(run_sql(data_dir, estimates.EXACT_CUSTOMER_REACH_SQL)[1])
    approx = index_by_key(estimates.approx_customer_reach(spark, data_dir).collect())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[key] - count) <= 0.03 * count for key, count in exact.items())


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_group = index_by_key(
        run_sql(data_dir, estimates.SORTED_SALE_AMOUNTS_SQL)[1]
    )
    approx = estimates.approx_sale_amount_quantiles(spark, data_dir).collect()
    assert len(approx) == len(amounts_by_group)
    for country, year, count, *values in approx:
        amounts = amounts_by_group[country, year]
        assert count == len(amounts)
        assert values == sorted(values)
        for quantile, value in zip([0.5, 0.9, 0.99], values):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    price = Decimal("987654321.123457")
    qty = 2**31 - 1
    data_dir = write_dataset(
        tmp_path,
        stored_sales=[(1, 1, 1, "Acme", "Bolt", None, date(2022, 1, 1), qty)],
        stored_products=[(1, "Bolt", price, "USD")],
    )
    actual_df = estimates.approx_sale_amount_quantiles(spark, data_dir)
    assert_same_rows(actual_df, [(None, 2022, 1, *[price * qty] * 3)])


def test_approx_heavy_keys_are_within_tolerance(spark, data_dir):
    total_rows = len(read_table(data_dir, "stored_sales"))
    exact = index_by_key(run_sql(data_dir, estimates.EXACT_KEY_COUNTS_SQL)[1])
    approx = index_by_key(estimates.approx_heavy_keys(spark, data_dir).collect())
    assert {
        key for key, count in exact.items() if count >= 0.01 * total_rows
    } <= approx.keys()
    for key, count in approx.items():
        assert exact[key] >= 0.008 * total_rows
        assert abs(count - exact[key]) <= 0.002 * total_rows


def test_heavy_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = F.expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 IN (1, 2, 3, 4, 5, 6, 7) THEN -2"
        " WHEN id % 10 = 9 THEN NULL ELSE id END"
    )
    ((_, key, count),) = heavy_keys(
        spark.range(500_000).select(key_expr.alias("v")), ["v"]
    ).collect()
    assert key == "-1"
    assert math.isclose(count, 5_000, abs_tol=1_000)
