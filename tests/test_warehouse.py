"""End-to-end warehouse tests on a small drop folder, with hand-calculated expected results."""

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.plans import facts
from tallystar.plans.export import export_report
from tallystar.plans.full_load import YearSplitResult, load_folder, split_by_year
from tallystar.plans.star import Star, build_star, compute_control_totals
from tallystar.plans.store import Store
from tallystar.plans.warehouse import run_warehouse, get_standard_answers
from tallystar.queries.store import build_reps
from tallystar.reports.standing import Questions
from tallystar.sources.drop_folder import read_folder
from tallystar.sources.filesystem import Location
from tallystar.sources.table import Table, IncompleteWriteError
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    make_dataframe,
    get_executed_plan,
    read_table,
    stopping,
    match_table_name,
)
from tests.xml_samples import SMALL_FOLDER, txn, txns, write_folder

QUESTIONS = Questions(
    "Bolt", revenue_year=2022, top_rep_year=2022, country="Peru", units_year=2022
)
EXPECTED_ANSWERS = [
    ("quarter_revenue", "1", Decimal("40.00"), None),
    ("quarter_revenue", "2", Decimal("20.00"), None),
    ("top_rep", "Ana Okoro", Decimal("60.15"), None),
    ("country_units", "Peru", None, 8),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    counts = load_folder(
        spark, write_folder(root / "drop", SMALL_FOLDER), f"{root}/store"
    )
    assert counts == {2022: 7, 2023: 1}
    return Store(Location(spark, f"{root}/store"))


@pytest.fixture(scope="module")
def star(spark, store):
    return build_star(
        spark, store.location.path, store.location.with_suffix("-star").path
    )


def test_deduplication_keeps_first_price_and_country(store):
    expected_products = [
        (1, "Bolt", Decimal("2.5"), "USD"),
        (2, "Nut", Decimal("0.05"), "USD"),
    ]
    expected_customers = [
        (1, "Acme", "Chile"),
        (2, "Birch", "Peru"),
        (3, "O'Hara", "Chile"),
    ]
    assert_same_rows(store.products.read(), expected_products)
    assert_same_rows(store.customers.read(), expected_customers)


def test_rep_is_certified_whenever_element_is_present(store):
    expected = [(1, 0.07, True), (2, 1.15, False), (3, 0.125, True), (4, 0.0, True)]
    assert_same_rows(
        store.reps.read().select("rep_id", "commission", "certified"), expected
    )


def test_control_totals(star):
    assert_same_rows(
        compute_control_totals(star),
        [
            ("product_dim", None, 2, None, None),
            ("time_dim", None, 5, None, None),
            ("country_dim", None, 2, None, None),
            ("sales_facts", 2022, 6, Decimal("110.15"), 1027),
            ("sales_facts", 2023, 1, Decimal("5.00"), 2),
            ("reps_facts", 2022, 5, Decimal("110.15"), None),
            ("reps_facts", 2023, 1, Decimal("5.00"), None),
        ],
    )


def test_standard_answers_merge_reps_with_same_name(star):
    assert_same_rows(get_standard_answers(star, QUESTIONS), EXPECTED_ANSWERS)


def test_questions_without_sales_return_no_rows_or_null_units(star):
    no_sales_params = Questions(
        "Nut", 2023, top_rep_year=1999, country="Peru", units_year=2023
    )
    assert_same_rows(
        get_standard_answers(star, no_sales_params),
        [("country_units", "Peru", None, None)],
    )


def test_each_standard_question_prunes_fact_partitions_by_year(star):
    plan = get_executed_plan(get_standard_answers(star, QUESTIONS))
    assert plan.count("PartitionFilters: [isnotnull(year") == 3


def test_export_overwrites_all_four_tables(spark, star, folder):
    export_report(spark, star.location.path, folder.path)
    top_products, _, _, rep_quarters = export_report(
        spark, star.location.path, folder.path
    )
    expected_names = [
        "product_country",
        "product_quarter",
        "rep_quarter",
        "top_products",
    ]
    assert [table.name for table in folder.children()] == expected_names
    assert_same_rows(
        top_products.read(),
        [(1, "Bolt", Decimal("65.00")), (2, "Nut", Decimal("50.15"))],
    )
    # Averaging this rep's daily averages would give 7.53 instead.
    assert rep_quarters.read().where("rep_id = 1").first().average_sales == Decimal(
        "8.03"
    )


def test_failed_quality_checks_exclude_years_per_fact_table(
    spark, store, folder, caplog
):
    quality_checks = {
        "sales_facts": {"too_many": F.col("total_units") > 999},
        "reps_facts": {"new_years_eve": F.col("date_id") == 20231231},
    }
    build_star(spark, store.location.path, folder.path)
    star = build_star(spark, store.location.path, folder.path, quality_checks)
    assert [table.partition_counts() for table in star.facts] == [{2023: 1}, {2022: 5}]
    assert [table.read().count() for table in star.dimensions] == [2, 5, 2]
    assert "sales_facts of 2022 held back: 1 break too_many" in caplog.text
    assert not star.is_built_from(store.version())


def test_every_rep_record_is_loaded_or_rejected(spark, data_dir, folder):
    reps_df = build_reps(spark, data_dir, folder.path)
    rejects_df = Store(folder).rejects.read()
    assert reps_df.count() + rejects_df.count() == len(
        read_table(data_dir, "rep_records")
    )


def test_reloads_changed_file_with_same_mtime_and_size(tmp_path, folder):
    for qty in (5, 7):
        write_folder(tmp_path / "drop", {"SalesTxn.xml": txns(txn(qty=qty))})
        os.utime(tmp_path / "drop" / "SalesTxn.xml", (1e9, 1e9))
        star = run_warehouse(
            read_folder(folder / "drop"), f"{tmp_path}/store", f"{tmp_path}/star"
        )
        assert_same_rows(star.sales_facts.read().select("total_units"), [(qty,)])


def test_split_by_year_reports_undated_sales(spark, folder):
    sale_dates = [date(2021, 1, 1), None, date(2022, 1, 1), date(2021, 12, 31)]
    staged_rows = [
        {"sale_id": i, "sale_date": sale_date} for i, sale_date in enumerate(sale_dates)
    ]
    result = split_by_year(
        make_dataframe(spark, schemas.STAGED_SALES, staged_rows), Store(folder).sales
    )
    assert result == YearSplitResult({2021: 2, 2022: 1}, undated_rows=1)


def test_warehouse_resumes_after_failure_and_reflects_source_changes(
    spark, tmp_path, folder
):
    store = Store(folder / "store")
    star = Star(folder / "star")

    def run_pipeline(dir_name):
        return run_warehouse(
            read_folder(folder / dir_name), store.location.path, star.location.path
        )

    write_folder(tmp_path / "drop", SMALL_FOLDER)
    with stopping(Table, "replace", match_table_name("products")):
        run_pipeline("drop")
    with pytest.raises(IncompleteWriteError):
        build_star(spark, store.location.path, star.location.path)
    with stopping(Table, "replace", match_table_name("reps_facts")):
        run_pipeline("drop")
    with pytest.raises(IncompleteWriteError):
        get_standard_answers(star, QUESTIONS)

    store_mtimes = get_parquet_mtimes(store.location)
    assert_same_rows(
        get_standard_answers(run_pipeline("drop"), QUESTIONS), EXPECTED_ANSWERS
    )
    star_mtimes = get_parquet_mtimes(star.location)
    run_pipeline("drop")
    assert get_parquet_mtimes(folder) == store_mtimes | star_mtimes

    write_folder(tmp_path / "other", {"SalesTxn.xml": txns(txn(date="1/1/2030"))})
    run_pipeline("other")
    assert store.sales.partitions() == star.sales_facts.partitions() == [2030]

    write_folder(tmp_path / "nothing", {})
    run_pipeline("nothing")
    for table in (
        store.sales,
        store.products,
        store.customers,
        *star.dimensions,
        *star.facts,
    ):
        assert table.read().isEmpty()
        assert dict(table.read().dtypes) == table.schema
