"""Merging corrections minimizes shuffle and stays correct on edge cases and skewed IDs."""

from hashlib import shake_128

import pytest

from tallystar import schemas
from tallystar.plans.corrections import CurrentTxns
from tallystar.sources.filesystem import Location
from tallystar.sources.table import Table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_raw_txn,
    stopping,
    match_table_name,
    collect_task_metrics,
)


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return session


def test_merge_shuffles_new_rows_once_and_skips_unaffected_ids(spark, folder, tmp_path):
    # Use incompressible synthetic names so shuffle bytes reflect how often each row is shuffled.
    names = [shake_128(b"%d" % i).hexdigest(1000) for i in range(1000)]
    txns = [
        make_raw_txn(i, txn_id=str(i), customer_name=name)
        for i, name in enumerate(names)
    ]
    current = CurrentTxns(folder / "txns")
    current.merge(make_dataframe(spark, schemas.TXN_RECORDS, txns[::2]))
    batch_df = make_dataframe(
        spark, schemas.TXN_RECORDS, [*txns[1::2], make_raw_txn(1000, txn_id="8")]
    )
    tasks = collect_task_metrics(
        spark, tmp_path / "log", lambda: current.merge(batch_df)
    )
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 1.5 * sum(map(len, names[1::2]))
    actual_df = current.read().select("txn_id", "deliveries")
    assert_same_rows(actual_df, [(i, 2 if i == 8 else 1) for i in range(1000)])


def test_reading_current_rows_does_not_buffer_input_splits(spark, folder, tmp_path):
    current = CurrentTxns(folder / "txns")
    current.merge(
        make_dataframe(
            spark, schemas.TXN_RECORDS, [make_raw_txn(1), make_raw_txn(2, txn_id="2")]
        )
    )
    tasks = collect_task_metrics(spark, tmp_path / "log", current.read().collect)
    scan_tasks = [task for task in tasks if task["Input Metrics"]["Records Read"]]
    assert {task["Peak Execution Memory"] for task in scan_tasks} == {0}


def test_merge_handles_nulls_duplicates_reused_positions_and_empty_batches(
    session, tmp_path
):
    first_batch = [
        *[make_raw_txn(1, txn_id="1", currency="USD")] * 2,
        make_raw_txn(2, txn_id="2"),
        make_raw_txn(2, txn_id="002"),
        *[make_raw_txn(None, txn_id="3")] * 2,
        make_raw_txn(4, txn_id="4", day=9, qty="9"),
        make_raw_txn(5, txn_id=None),
    ]
    second_batch = [
        make_raw_txn(6, txn_id="1", currency=None),
        make_raw_txn(None, txn_id="3"),
        make_raw_txn(7, txn_id="4", qty="7"),
        make_raw_txn(4, txn_id="5"),
        make_raw_txn(8, txn_id="6", file_name=None, received_at=None, currency=""),
    ]
    current = CurrentTxns(Location(session, str(tmp_path)))
    for batch in [], first_batch, [make_raw_txn(9, qty=None)], second_batch:
        current.merge(make_dataframe(session, schemas.TXN_RECORDS, batch))
    assert_same_rows(
        current.read().select("txn_id", "qty", "currency", "deliveries"),
        [
            (1, 1, None, 2),
            (2, 1, None, 2),
            (3, 1, None, 2),
            (4, 9, None, 2),
            (6, 1, "", 1),
        ],
    )


def test_merge_spreads_skewed_id_across_tasks_and_recovers_from_failure(
    session, tmp_path
):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    txns = [
        make_raw_txn(i, txn_id=str(i if i % 2 else 0), qty=str(i)) for i in range(8000)
    ]
    first_batch_df = make_dataframe(
        session, schemas.TXN_RECORDS, txns[:5000] + txns[:1] * 4000
    )
    second_batch_df = make_dataframe(session, schemas.TXN_RECORDS, txns[4000:])
    current = CurrentTxns(Location(session, str(tmp_path / "txns")))
    tasks = collect_task_metrics(
        session, tmp_path / "log", lambda: current.merge(first_batch_df)
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 2500
    )
    with stopping(Table, "append", match_table_name("current")):
        current.merge(second_batch_df)
    current.merge(second_batch_df)
    actual_df = current.read().select("txn_id", "qty", "deliveries")
    assert_same_rows(
        actual_df, [(0, 7998, 4000), *((i, i, 1) for i in range(1, 8000, 2))]
    )
