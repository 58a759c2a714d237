"""Helpers for building input and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallystar.sources.dataset import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(38,6)": pa.decimal128(38, 6),
    "array<bigint>": pa.list_(pa.int64()),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        r if isinstance(r, dict) else dict(zip(schema, r, strict=True)) for r in rows
    ]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_raw_txn(record_no, day=1, **overrides):
    defaults = {
        **dict.fromkeys(["txn_id", "rep_id", "qty", "unitcost"], "1"),
        "customer_name": "Acme",
        "product_name": "Quorvexanil",
        "country": "Brazil",
        "sale_date": "1/1/2024",
    }
    position = {
        "file_name": "f",
        "record_no": record_no,
        "received_at": datetime(2024, 1, day),
    }
    return {**position, **defaults, **overrides}


def write_dataset(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sql_relation(data_dir, sql):
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql)


def run_sql(data_dir, sql):
    result = sql_relation(data_dir, sql)
    return list(result.columns), result.fetchall()


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding doubles to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple(
            f"{value + 0.0:.12g}" if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:3], missing[:3]) == ([], [])


def assert_matches_sql(result_df, data_dir, sql):
    expected = sql_relation(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def get_parquet_mtimes(location):
    """Map each Parquet file under ``location`` to its mtime, for detecting modified files."""
    return {
        path: path.stat().st_mtime_ns for path in Path(location.path).rglob("*.parquet")
    }


def read_appended_rows(previous_mtimes, location):
    """Read rows from files added since ``previous_mtimes``, asserting older files are unchanged."""
    current_mtimes = get_parquet_mtimes(location)
    assert previous_mtimes.items() <= current_mtimes.items()
    new_tables = (
        pq.ParquetFile(path).read() for path in current_mtimes.keys() - previous_mtimes
    )
    return [row for table in new_tables for row in table.to_pylist()]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_metrics(spark, log_dir, job):
    """Run ``job`` and return the Spark metrics for each task, in completion order."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def measure_writer_peak_memory(spark, log_dir, job):
    """Run ``job`` and return each writer task's peak execution memory, in completion order."""
    tasks = collect_task_metrics(spark, log_dir, job)
    writers = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    return [task["Peak Execution Memory"] for task in writers]


@contextmanager
def stopping(
    owner, method, when=lambda *args: True, after=False, raises=SimulatedCrash
):
    """Inject a crash before (or ``after``) a call matching ``when`` and assert the block raises."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raises):
        patch.setattr(owner, method, inject_crash)
        yield


def match_table_name(name):
    """Return a predicate for :func:`stopping` that matches calls on the named table."""
    return lambda table, *args: table.location.name == name
