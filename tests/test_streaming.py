"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar.plans import records
from tallystar.plans.resumable_load import Landing
from tallystar.queries import streams
from tallystar.sources.dataset import TABLES, Dataset
from tallystar.sources.table import Table
from tallystar.streaming import aggregates
from tallystar.streaming.ingest import watch_folder
from tests import by_hand
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    make_raw_txn,
    read_table,
    read_appended_rows,
    stopping,
)
from tests.xml_samples import txn, txns, write_folder


def run_stream_with_restart(
    spark, query, source_dir, feed_name, write_method, work_dir
):
    """Deliver the feed in three batches, failing the stream after it writes the second."""
    data_dir = work_dir / "data"
    output_dir = str(work_dir / "out")
    (data_dir / f"{feed_name}.parquet").mkdir(parents=True)
    for name in TABLES.keys() - {feed_name}:
        (data_dir / f"{name}.parquet").symlink_to(Path(source_dir) / f"{name}.parquet")
    rows = pq.read_table(f"{source_dir}/{feed_name}.parquet")

    def ingest_batch(batch_index):
        batch_rows = rows.take(list(range(batch_index, len(rows), 3)))
        path = data_dir / f"{feed_name}.parquet" / f"{batch_index}.parquet"
        pq.write_table(batch_rows, path)
        # Each file's mtime is years before the previous one's; this must not affect the result.
        os.utime(path, (1e9, 1e9 - batch_index * 1e8))
        return query(spark, str(data_dir), output_dir)

    ingest_batch(0)
    with stopping(Table, write_method, after=True, raises=StreamingQueryException):
        ingest_batch(1)
    return ingest_batch(2)


@pytest.mark.parametrize(
    ("query", "write", "sql"),
    [
        (streams.stream_reps_facts, "append", streams.FEED_REPS_FACTS_SQL),
        (streams.stream_new_products, "upsert", streams.NEW_PRODUCTS_SQL),
        (streams.stream_feed_health, "append", streams.FEED_HEALTH_SQL),
        (streams.stream_dedup_txns, "append", streams.DISTINCT_TXNS_SQL),
    ],
    ids=["reps_facts", "new_products", "feed_health", "dedup"],
)
def test_record_stream_resumes_after_failure(
    spark, odd_dir, tmp_path, query, write, sql
):
    result = run_stream_with_restart(
        spark, query, odd_dir, "txn_records", write, tmp_path
    )
    assert_matches_sql(result, odd_dir, sql)


def test_sales_facts_and_rejects_resume_after_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(aggregates, "BATCHES_PER_COMPACTION", 1)
    query = streams.stream_sales_facts
    result = run_stream_with_restart(
        spark, query, odd_dir, "txn_records", "append", tmp_path
    )
    assert_matches_sql(result, odd_dir, streams.FEED_SALES_FACTS_SQL)
    expected_rejects = records.rejected(
        records.parse_txns(Dataset(spark, odd_dir).txn_records)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/rejects"), expected_rejects)


def test_late_record_appends_only_its_own_facts(spark, odd_dir, tmp_path, folder):
    dataset = Dataset(spark, odd_dir)
    feed_dir = tmp_path / "txn_records.parquet"
    feed_dir.mkdir()

    def ingest_batch(file_name, sale_dates):
        rows = [
            make_raw_txn(i, sale_date=sale_date)
            for i, sale_date in enumerate(sale_dates)
        ]
        pq.write_table(
            make_arrow_table(TABLES["txn_records"], rows), feed_dir / file_name
        )
        stream_df = Dataset(spark, str(tmp_path)).stream("txn_records")
        aggregates.maintain_reps_facts(
            stream_df, dataset.products, dataset.reps, folder / "out"
        )
        return aggregates.maintain_sales_facts(
            stream_df, dataset.products, folder / "out"
        ).read()

    ingest_batch("first.parquet", ["1/1/2022", "1/2/2022", "1/1/2023"])
    mtimes = get_parquet_mtimes(folder / "out")
    units_df = ingest_batch("late.parquet", ["1/2/2022"]).select(
        "date_id", "total_units"
    )
    assert [row["date_id"] for row in read_appended_rows(mtimes, folder / "out")] == [
        20220102
    ] * 2
    assert_same_rows(units_df, [(20220101, 1), (20220102, 2), (20230101, 1)])


def test_xml_file_stream_resumes_after_failure(spark, odd_dir, tmp_path):
    query = streams.stream_xml_ingest
    result = run_stream_with_restart(
        spark, query, odd_dir, "xml_files", "append", tmp_path
    )
    expected = by_hand.ReferenceFolder(read_table(odd_dir, "xml_files"))
    assert_same_rows(result, expected.sales)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/rejects").select(
            "file_name", "record_no", "reason"
        ),
        [reject for reject in expected.rejects if "Reps" not in reject[0]],
    )


def test_watch_folder_ingests_old_hidden_and_empty_files_exactly_once(tmp_path, folder):
    write_folder(tmp_path / "drop", {"_SalesTxn 1.xml": txns(txn(1))})
    watch_folder(folder / "drop", folder / "out")
    new_files = {"SalesTxn 2.xml": txns(txn(2)), "archive/SalesTxn 3.xml": txns(txn(3))}
    write_folder(tmp_path / "drop", {**new_files, "SalesTxn 4.xml": ""})
    os.utime(tmp_path / "drop" / "SalesTxn 2.xml", (1e9, 1e9))
    landing = watch_folder(folder / "drop", folder / "out")
    expected = [("_SalesTxn 1.xml", 1), ("SalesTxn 2.xml", 2)]
    assert_same_rows(landing.sales.read().select("file_path", "txn_id"), expected)
    rejects_df = landing.rejects.read().select("file_name", "reason")
    assert_same_rows(rejects_df, [("SalesTxn 4.xml", "ill_formed")])


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, folder):
    write_folder(
        tmp_path, {"drop/SalesTxn-1.xml": txns(txn(1)), "SalesTxn-2.xml": txns(txn(2))}
    )

    def wait_for_batch(batch_id):
        finished_files = Table(folder / "out" / "finished_files", {})
        deadline = time.monotonic() + 120
        while not (
            finished_files.has_batch(str(batch_id))
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(watch_folder, folder / "drop", folder / "out", "1 second")
        try:
            wait_for_batch(1)
            (tmp_path / "SalesTxn-2.xml").rename(tmp_path / "drop" / "SalesTxn-2.xml")
            wait_for_batch(2)
            assert not future.done()
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert_same_rows(
        Landing(folder / "out").sales.read().select("txn_id"), [(1,), (2,)]
    )


def test_stream_sets_state_partitions_and_preserves_session_config(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    original_conf = session.conf.getAll
    streams.stream_new_products(session, odd_dir, str(tmp_path))
    state_partitions = list(tmp_path.glob("new_products.progress/state/0/[0-9]*"))
    assert len(state_partitions) == 2 * spark.sparkContext.defaultParallelism
    assert session.conf.getAll == original_conf
