"""Incremental loads match a full load regardless of interruptions and retries."""

from pathlib import Path

import pytest

from tallystar import schemas
from tallystar.plans import deliveries, facts
from tallystar.plans.corrections import CurrentTxns
from tallystar.plans.full_load import split_by_year
from tallystar.plans.resumable_load import ResumableLoad
from tallystar.plans.store import Store
from tallystar.plans.warehouse import run_warehouse
from tallystar.reports.standing import top_rep_of_year
from tallystar.sources.dataset import Dataset
from tallystar.sources.drop_folder import read_folder
from tallystar.sources.table import Table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_parquet_mtimes,
    make_dataframe,
    make_raw_txn,
    read_table,
    read_appended_rows,
    stopping,
    match_table_name,
)
from tests.xml_samples import reps, txn, txns, write_folder


def build_warehouse(folder, files):
    write_folder(Path(folder.path, "drop"), files)
    store_dir = folder / "store"
    star_dir = folder / "star"
    return Store(store_dir), run_warehouse(
        read_folder(folder / "drop"), store_dir.path, star_dir.path
    )


def test_upsert_reps_is_idempotent(spark, odd_dir, folder):
    dataset = Dataset(spark, odd_dir)
    reps = Store(folder).reps.replace(dataset.reps)
    first_result = (
        deliveries.upsert_reps(dataset.rep_records, reps).drop("action").collect()
    )
    assert_same_rows(
        deliveries.upsert_reps(dataset.rep_records, reps).drop("action"), first_result
    )


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_corrections_are_independent_of_batch_order_and_replays(spark, folder, order):
    original = make_raw_txn(9, txn_id="007", qty="5")
    corrected = make_raw_txn(1, day=2, txn_id="7", qty="6")
    batches = {
        "a": [original, original, make_raw_txn(2, txn_id=str(-(2**63)))],
        "b": [corrected, original],
        "c": [make_raw_txn(3, day=3, txn_id="7", qty="invalid")],
    }
    current = CurrentTxns(folder)
    with stopping(Table, "append", match_table_name("current")):
        current.merge(make_dataframe(spark, schemas.TXN_RECORDS, batches["a"]))
    for batch_name in order:
        current.merge(make_dataframe(spark, schemas.TXN_RECORDS, batches[batch_name]))
    actual_df = current.read().select("txn_id", "qty", "deliveries")
    assert_same_rows(actual_df, [(7, 6, 2), (-(2**63), 1, 1)])


def test_correction_writes_only_affected_rows(spark, folder):
    current = CurrentTxns(folder)
    initial_txns = [make_raw_txn(i, txn_id=str(i)) for i in range(100)]
    current.merge(make_dataframe(spark, schemas.TXN_RECORDS, initial_txns))
    mtimes_before = get_parquet_mtimes(folder)
    for _ in range(2):
        current.merge(
            make_dataframe(
                spark, schemas.TXN_RECORDS, [make_raw_txn(100, txn_id="7", qty="6")]
            )
        )
    assert [row["txn_id"] for row in read_appended_rows(mtimes_before, folder)] == [
        7,
        7,
    ]
    current.compact()
    actual_df = current.read().select("txn_id", "qty")
    assert_same_rows(actual_df, [(i, 6 if i == 7 else 1) for i in range(100)])


@pytest.mark.parametrize("table", ["sales", "rejects", "finished_files"])
def test_resumed_load_does_not_lose_or_duplicate_rows(spark, odd_dir, folder, table):
    files_df = Dataset(spark, odd_dir).xml_files
    expected = by_hand.ReferenceFolder(read_table(odd_dir, "xml_files"))
    total_bytes = sum(size for _, kind, size, *_ in expected.manifest if kind == "txns")

    def is_second_batch_write(target, _, batch=None):
        return target.location.name == table and batch == "2"

    with stopping(Table, "append", is_second_batch_write):
        ResumableLoad(folder).run(files_df, batch_bytes=total_bytes // 2 + 1)
    load = ResumableLoad(folder)
    assert load.run(files_df) == 1
    assert_same_rows(load.landing.sales.read(), expected.sales)
    assert_same_rows(load.status(), expected.file_status())
    assert max(to_multiset(load.landing.rejects.read()).values()) == 1

    mtimes_before = get_parquet_mtimes(folder)
    assert load.run(files_df) == 0
    assert get_parquet_mtimes(folder) == mtimes_before


def test_missing_claimed_file_is_loaded_when_it_reappears(folder, tmp_path):
    contents = {f"SalesTxn-{i}.xml": txns(txn(i)) for i in (1, 2)}
    write_folder(tmp_path / "drop", {**contents, "SalesTxn-empty.xml": ""})
    files_df = read_folder(folder / "drop")
    load = ResumableLoad(folder / "out")
    load.run(files_df, max_batches=0)
    load.run(files_df.where("file_path != 'SalesTxn-2.xml'"))
    assert_same_rows(load.landing.sales.read().select("txn_id"), [(1,)])
    load.run(files_df)
    assert_same_rows(load.landing.sales.read().select("txn_id"), [(1,), (2,)])
    assert_same_rows(
        load.status().select("status"), zip(["loaded", "loaded", "ill_formed"])
    )
