"""Report tests on a small synthetic dataset, with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tallystar.queries import checks, reps, store
from tests.support import assert_same_rows, make_raw_txn, write_dataset


def january(day):
    return datetime(2024, 1, day)


def make_rep_record(day, territory, commission):
    rep_fields = ("r1", "Okoro", "Ana", "555-0100", "Feb 03 2019")
    return ("f", day, january(day), *rep_fields, commission, territory, None)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("small"),
        rep_records=[
            make_rep_record(5, "North", "7%"),
            make_rep_record(6, "North", "7%"),
            make_rep_record(10, "South", "7%"),
            make_rep_record(20, "South", "8%"),
        ],
        txn_records=[
            make_raw_txn(1, txn_id="1", sale_date="1/4/2024", qty="1"),
            make_raw_txn(
                2, txn_id="02", sale_date="1/9/2024", qty="10", product_name=" bolt"
            ),
            make_raw_txn(3, txn_id="4", qty="many"),
            make_raw_txn(4, txn_id="7", sale_date="1/10/2024", qty="100"),
        ],
        stored_reps=[
            {
                "rep_id": 1,
                "hire_date": date(2022, 3, 1),
                "territory": "West",
                "commission": -0.0,
            },
            {"rep_id": 2, "commission": 0.0},
            {"rep_id": 3, "commission": float("nan")},
        ],
        stored_products=[(5, "Bolt", 2, "USD")],
        stored_sales=[
            (1, 1, 1, "Acme", "Bolt", "Peru", date(2022, 2, 1), 9),
            (2, 2, 1, "Acme", "Bolt", "Peru", date(2022, 3, 1), 4),
            (3, 3, 1, "Acme", "Bolt", "Peru", date(2022, 3, 2), -4),
            (4, 4, 1, "Birch", "Bolt", "Peru", date(2022, 3, 2), -1),
        ],
    )


def test_rep_history_adds_version_on_territory_or_commission_change(spark, small_dir):
    expected = [
        (1, 1, "North", 0.07, january(5), january(10)),
        (1, 2, "South", 0.07, january(10), january(20)),
        (1, 3, "South", 0.08, january(20), None),
    ]
    assert_same_rows(store.rep_history(spark, small_dir), expected)


def test_sale_is_attributed_to_territory_as_of_sale_date(spark, small_dir):
    expected = [
        ("West", 2024, 1, 1, 1),
        ("North", 2024, 1, 1, 10),
        ("South", 2024, 1, 1, 100),
    ]
    assert_same_rows(reps.territory_units_as_of(spark, small_dir), expected)


def test_return_is_matched_to_latest_purchase(spark, small_dir):
    expected = [
        ("Acme", "Bolt", date(2022, 3, 2), 4, date(2022, 3, 1), 4),
        ("Birch", "Bolt", date(2022, 3, 2), 1, None, None),
    ]
    assert_same_rows(checks.returns_with_purchase(spark, small_dir), expected)


def test_sales_before_hire_excludes_hire_date(spark, small_dir):
    expected = [(1, date(2022, 3, 1), date(2022, 2, 1), 1, 9)]
    assert_same_rows(checks.sales_before_hire(spark, small_dir), expected)


def test_feed_checks_report_rejects_near_duplicates_and_id_gaps(spark, small_dir):
    expected_rejects = [("f", "bad_value", "qty", 1, 3, 0.25)]
    assert_same_rows(checks.feed_reject_summary(spark, small_dir), expected_rejects)
    assert_same_rows(
        checks.lookalike_products(spark, small_dir), [(" bolt", 1, 5, "Bolt")]
    )
    assert_same_rows(checks.find_missing_txn_ranges(spark, small_dir), [(3, 6, 1, 3)])


def test_txn_id_gap_can_span_full_int64_range(spark, tmp_path):
    boundary_txns = [
        make_raw_txn(1, txn_id=str(-(2**63))),
        make_raw_txn(2, txn_id=str(2**63 - 1)),
    ]
    gaps_df = checks.find_missing_txn_ranges(
        spark, write_dataset(tmp_path, txn_records=boundary_txns)
    )
    assert_same_rows(gaps_df, [(1 - 2**63, 2**63 - 2, 0, 2**64 - 2)])


def test_profile_normalizes_signed_zero_and_excludes_nan_from_range(spark, small_dir):
    profile = checks.profile_store_tables(spark, small_dir).collect()
    stats_by_column = {row.column_name: row[2:] for row in profile}
    assert stats_by_column["commission"] == (3, 0, 2, 2, 0.0, 0.0, None, None, None)
    assert stats_by_column["territory"] == (3, 2, 1, 1, None, None, None, None, 4)
    assert stats_by_column["customer_id"] == (0, 0, 0, 0, *[None] * 5)
