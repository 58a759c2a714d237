import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallystar.llm import arrays, linking, tables
from tests.llm.support import connected_component_labels, tokenize
from tests.support import get_executed_plan


@given(st.lists(st.text("aBÉ \t\n\v\f\r\x1c\xa0", max_size=8), min_size=2, max_size=6))
def test_tokenize_splits_on_ascii_whitespace_only(texts):
    vocabulary, indices, offsets = arrays.tokenize_lowercase(pa.array(texts)[1:])
    actual = pa.ListArray.from_arrays(offsets, vocabulary.take(indices))
    assert actual.to_pylist() == [tokenize(text) for text in texts[1:]]


@given(st.lists(st.integers(0, 4), max_size=20), st.integers(1, 5))
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_size):
    input_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = arrays.rebatch_by_key(
        arrays.split_batches_by_rows([input_batch], batch_size), "key"
    )
    actual = [batch["key"].to_pylist() for batch in batches]
    assert sum(actual, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in actual) == len(set(keys))


@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=20))
def test_component_root_is_min_node_id(edges):
    actual = linking.find_component_roots(15, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(actual)) == connected_component_labels(range(15), edges)


def test_component_ids_propagate_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 10)
    edges = (
        spark.range(1, 40).selectExpr("id AS high", "id - 1 AS low").where("high != 30")
    )
    actual = linking.with_component_id(
        spark.range(41), "id", tables.stored(edges.repartition(4))
    )
    assert dict(actual.collect()) == {
        n: 0 if n < 30 else 30 if n < 40 else 40 for n in range(41)
    }


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 1000)
    small_df, large_df = (
        spark.range(5).selectExpr("id", f"repeat('x', {n}) AS name") for n in (1, 500)
    )
    assert tables.broadcast_if_small(large_df) is large_df
    assert "Broadcast" in get_executed_plan(
        spark.range(10**9).join(tables.broadcast_if_small(small_df), "id")
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    dfs = (
        spark.range(0, 5000, numPartitions=num_partitions) for num_partitions in (1, 7)
    )
    samples = [tables.bounded_sample(df, 50, "id").collect() for df in dfs]
    assert samples[0] == samples[1] and len(samples[0]) == 50
