import random
import statistics
import unicodedata
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tallystar.operators import itemsets
from tallystar.operators.components import with_component
from tallystar.operators.itemsets import find_frequent_itemsets
from tallystar.operators.joins import join_as_of_day
from tallystar.operators.medians import exact_median
from tallystar.operators.one_edit import build_one_edit_edges
from tallystar.operators.picks import first_per_key, last_per_key
from tallystar.queries.checks import customer_name_clusters
from tests import by_hand
from tests.support import assert_same_rows, make_dataframe, read_table

EDGES_SCHEMA = {"a": "bigint", "b": "bigint"}
TEXTS_SCHEMA = {"id": "bigint", "text": "string"}
BASKETS_SCHEMA = {"items": "array<bigint>", "count": "bigint"}


def test_first_and_last_per_key_take_all_values_from_one_row(spark):
    schema = {"key": "string", "place": "int", "value": "string"}
    df = make_dataframe(
        spark, schema, [("k", 2, "b"), ("k", 1, None), ("k", 3, "a"), (None, 1, "z")]
    )
    assert_same_rows(
        first_per_key(df, "key", ["place"]), [("k", 1, None), (None, 1, "z")]
    )
    last_df = last_per_key(df, "key", ["place"], F.count("*").alias("n"))
    assert_same_rows(last_df, [("k", 3, "a", 3), (None, 1, "z", 1)])


def test_as_of_join_includes_same_day_and_excludes_later_days(spark):
    events_df = make_dataframe(
        spark, {"key": "int", "day": "int"}, [(1, 4), (1, 5), (1, 8), (1, 9), (2, 9)]
    )
    schema = {"key": "int", "day": "int", "state": "string"}
    states_df = make_dataframe(
        spark, schema, [(1, 5, "a"), (1, 9, None), (3, 1, "other")]
    )
    expected = [(1, 4, None), (1, 5, "a"), (1, 8, "a"), (1, 9, None), (2, 9, None)]
    assert_same_rows(join_as_of_day(events_df, states_df, ["key"], "day"), expected)


def test_medians_are_exact_across_blocks(spark):
    rng = random.Random(2)
    values = [-(2**31), -65_537, -65_536, -1, 0, 1, 65_535, 65_536, 2**32 - 1]
    groups = {key: rng.choices(values, k=key) for key in range(1, 40)}
    rows = [(key, value) for key, group in groups.items() for value in group]
    schema = {"key": "int", "value": "bigint"}
    histogram_df = make_dataframe(spark, schema, rows).groupBy(*schema).count()
    expected = [(key, statistics.median_low(group)) for key, group in groups.items()]
    assert_same_rows(exact_median(histogram_df, "key", "value", "median"), expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-300, 300), 600)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:350]
    random_nodes = nodes[350:]
    edges = [*pairwise(chain_nodes), *((max(star_nodes), node) for node in star_nodes)]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(150)] * 2
    undirected_edges = {*edges, *((b, a) for a, b in edges)}
    expected = by_hand.connected_components(
        nodes, lambda a, b: (a, b) in undirected_edges
    )
    nodes_df = make_dataframe(spark, {"node": "bigint"}, zip(nodes))
    actual_df = with_component(
        nodes_df, "node", make_dataframe(spark, EDGES_SCHEMA, edges), "component"
    )
    assert_same_rows(actual_df, expected.items())


def test_one_edit_edges_are_valid_and_preserve_connected_components(spark):
    rng = random.Random(4)
    texts = {"", "1", ":", "😀😀"}
    for length in [*range(2, 40), 99, 100, 101, 1500]:
        for _ in range(2):
            text = "".join(rng.choices("ab1:é😀", k=length))
            start = rng.choice([0, length - 1, length, rng.randrange(length)])
            end = start + rng.choice([0, 1, 1, 2])
            texts |= {
                text,
                text[:start] + rng.choice(["", "x", "x", "xy"]) + text[end:],
            }
    texts = sorted(texts)

    def is_within_one_edit(a, b):
        return by_hand.within_one_edit(texts[a], texts[b])

    edges = build_one_edit_edges(
        make_dataframe(spark, TEXTS_SCHEMA, enumerate(texts)), "id", "text"
    ).collect()
    assert all(is_within_one_edit(*edge) for edge in edges)
    ids = range(len(texts))
    undirected_edges = {frozenset(edge) for edge in edges}
    actual = by_hand.connected_components(ids, lambda a, b: {a, b} in undirected_edges)
    assert actual == by_hand.connected_components(ids, is_within_one_edit)


def test_name_clusters_match_all_pairs_comparison(spark, data_dir):
    names = {
        c["customer_id"]: c["customer_name"]
        for c in read_table(data_dir, "stored_customers")
    }
    normalized = {
        key: " ".join(
            filter(None, unicodedata.normalize("NFC", name).lower().split(" "))
        )
        for key, name in names.items()
    }
    root_by_id = by_hand.connected_components(
        names, lambda a, b: by_hand.within_one_edit(normalized[a], normalized[b])
    )
    cluster_sizes = Counter(root_by_id.values())
    expected = [
        (key, root, names[root], cluster_sizes[root])
        for key, root in root_by_id.items()
    ]
    assert_same_rows(customer_name_clusters(spark, data_dir), expected)


@pytest.mark.parametrize(
    "large", [[], [(list(range(40)), 3)]], ids=["small", "with_a_large_one"]
)
@pytest.mark.parametrize("per_shard", [10, 10_000])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, large, per_shard):
    monkeypatch.setattr(itemsets, "ITEMS_PER_SHARD", per_shard)
    rng = random.Random(5)
    baskets = [
        (sorted(rng.sample(range(-3, 12), rng.randint(1, 6))), 1) for _ in range(80)
    ]
    assert_itemsets_match_brute_force(spark, baskets + large, min_count=3, max_size=3)


def test_size_four_itemsets_in_large_baskets_across_shards(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "ITEMS_PER_SHARD", 150)
    rng = random.Random(6)
    baskets = [
        (sorted(rng.sample(range(40), 22)), rng.randint(1, 3)) for _ in range(60)
    ]
    assert_itemsets_match_brute_force(spark, baskets, min_count=20, max_size=4)


def assert_itemsets_match_brute_force(spark, baskets, min_count, max_size):
    support_counts = Counter()
    for items, weight in baskets:
        for size in range(1, max_size + 1):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))
    actual_df = find_frequent_itemsets(
        make_dataframe(spark, BASKETS_SCHEMA, baskets), min_count, max_size
    )
    assert_same_rows(
        [(tuple(items), count) for items, count in actual_df.collect()],
        [entry for entry in support_counts.items() if entry[1] >= min_count],
    )
