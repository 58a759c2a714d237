from collections import Counter, defaultdict

import pytest

from tallystar.llm import mixing, queries
from tests.llm.support import documents, tokenize
from tests.support import read_table


def build_mix_plan(docs_df, **options):
    sizes_df = mixing.compute_document_sizes(docs_df)
    return sizes_df, mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (1, 2, 3)), **options
    )


def validate_and_get_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        assert row.taken in {row.size * copies for copies in range(4)}
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6
    return {source: source_rows[0].target for source, source_rows in by_source.items()}


def test_excess_budget_of_small_sources_is_redistributed_by_weight(spark):
    # Weights in code point order: B=1, a=2, é=3, null=1. The excess from "é" pushes "a" to its cap.
    counts = {"B": 820, "a": 120, "é": 10, None: 150}
    rows = [
        (None, "one two", source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    docs_df = documents(spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)])
    targets = validate_and_get_targets(
        mixing.count_sampled_words(*build_mix_plan(docs_df)).collect()
    )
    assert targets == pytest.approx({"B": 710, "a": 720, "é": 60, None: 710})


def test_large_source_samples_are_exact_and_nested(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    sampled_ids = []
    for share in (0.25, 0.5):
        mixed_df = mixing.mix(docs_df, build_mix_plan(docs_df, budget_share=share)[1])
        sampled_ids.append(set(mixed_df.toArrow()["doc_id"].to_pylist()))
    assert (
        list(map(len, sampled_ids)) == [15_000, 30_000]
        and sampled_ids[0] < sampled_ids[1]
    )


def test_mix_matches_report_for_edge_case_rows(spark):
    rows = [
        (doc_id, "w " * (doc_id % 7), "ab"[doc_id % 5 == 0]) for doc_id in range(200)
    ]
    rows += [
        (200, None, "a"),
        (201, "", "empty"),
        (None, "no id", "b"),
        (202, "x " * 99_999, None),
    ]
    rows += [(203, "twice", "a")] * 2
    docs_df = documents(
        spark, rows, clashing=["size", "draw", "quota", "copy", "epochs", "a.b"]
    )
    sizes_df, plan = build_mix_plan(docs_df)
    mixed_df = mixing.mix(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    actual_words = Counter()
    reported_words = Counter()
    for row in mixed_df.collect():
        actual_words[row.doc_id] += len(tokenize(row.text))
        assert (row.quota, row["copy"], row.draw) == ("mine",) * 3
    for row in (report := mixing.count_sampled_words(sizes_df, plan).collect()):
        reported_words[row.doc_id] += row.taken
    assert actual_words == reported_words and len(report) == len(rows)
    assert validate_and_get_targets(report)["empty"] == 0


def test_source_without_weight_is_excluded(spark):
    docs_df = documents(spark, [(1, "a b", "kept"), (2, "c d", "unlisted")])
    weights_df = spark.createDataFrame([("kept", 5)], "source string, weight int")
    mixed_df = mixing.mix(
        docs_df, mixing.plan_mix(mixing.compute_document_sizes(docs_df), weights_df)
    )
    assert [row.doc_id for row in mixed_df.collect()] == [1, 1]


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.count_sampled_words(*build_mix_plan(documents(spark, []))).collect()
        == []
    )


def test_query_allocates_full_corpus_budget_by_weight(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    docs = read_table(sample_dir, "documents")
    sizes = {doc["doc_id"]: len(tokenize(doc["text"])) for doc in docs}
    assert {row.doc_id: row.size for row in rows} == sizes
    targets = validate_and_get_targets(rows)
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(targets))}
    rate = sum(sizes.values()) / sum(weights.values())
    assert targets == pytest.approx(
        {source: weight * rate for source, weight in weights.items()}
    )
