from itertools import combinations

import numpy as np
import pytest

from tallystar.llm import near_duplicates, queries, tables
from tallystar.llm.minhash import CirculantMinHash
from tallystar.llm.near_duplicates import (
    SimilarityConfig,
    find_groups,
    remove_near_duplicates,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    connected_component_labels,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows, read_table


def brute_force_deduplicate(rows, width, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    labels = connected_component_labels(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    shingles = np.random.default_rng(1).integers(2**64, size=1000, dtype=np.uint64)
    signature = CirculantMinHash(bands=400, rows_per_band=5).signature
    assert (
        signature(shingles[:800]) == signature(shingles[200:])
    ).mean() == pytest.approx(0.6, abs=0.04)


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    words = generate_text(1, 22).split()
    long_text = generate_text(2, 150_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE ",
        "one two",
        "one\ttwo",
        "two one",
        "É",
        "é",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        "ha " * 9,
        "ha " * 99,
    ]
    rows = [
        *enumerate(
            [
                *texts,
                long_text,
                replace_random_words(long_text, 1, 50),
                long_text[:400_000],
            ]
        ),
        (4, "one"),
    ]
    docs_df = documents(
        spark, [*rows, (None, "one")], clashing=["digest", "kept", "n_bytes", "tile"]
    )
    groups_df = find_groups(docs_df, SimilarityConfig(shingle_words=3, similarity=0.85))
    expected = brute_force_deduplicate(rows, 3, 85)
    assert_same_rows(groups_df, [*expected, (None, 1, None, True)])
    assert [row[2] for row in expected[11:14]] == [11, 11, 13]


def test_finds_all_matches_across_blocks_of_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    base_text = generate_text(3, 200)
    similar = [replace_random_words(base_text, seed, 1) for seed in range(60)]
    dissimilar = [replace_random_words(base_text, seed, 7) for seed in range(100, 160)]
    variants = [
        replace_random_words(text, seed, 4) for seed, text in enumerate(dissimilar, 200)
    ]
    rows = list(enumerate(dissimilar + similar + variants + [base_text] * 50))
    groups_df = find_groups(
        documents(spark, rows), SimilarityConfig(block_docs=8, rows_per_band=2)
    )
    assert_same_rows(groups_df, brute_force_deduplicate(rows, 5, 80))


def test_skips_cross_block_comparison_for_texts_sharing_only_a_passage(
    spark, monkeypatch
):
    original_confirm = near_duplicates._confirm
    compared_ids = []

    def confirm_spy(tiles_df, *args):
        compared_ids.append({row.doc_id for row in tiles_df.collect()})
        return original_confirm(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    passage = generate_text(5, 200)
    dissimilar = [f"{passage} {generate_text(seed, 60)}" for seed in range(100, 220)]
    similar = [f"{passage} {generate_text(seed, 24)}" for seed in range(300, 306)]
    # This text has too few unique words to be pruned, but no other text is similar enough to match.
    borderline = f"{passage} {generate_text(400, 49)}"
    rows = list(enumerate([*dissimilar, *similar, borderline]))
    groups_df = find_groups(documents(spark, rows), SimilarityConfig(block_docs=8))
    assert_same_rows(groups_df, brute_force_deduplicate(rows, 5, 80))
    assert compared_ids[1] == set(range(len(dissimilar), len(rows)))


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    original_confirm = near_duplicates._confirm
    row_counts = []

    def confirm_spy(tiles_df, texts_df, config):
        row_counts.append(tiles_df.join(texts_df, "doc_id").count())
        return original_confirm(tiles_df, texts_df, config)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    text = generate_text(6, 100)
    groups_df = find_groups(
        documents(spark, [(1, replace_random_words(text, 1, 1)), *[(2, text)] * 2000])
    )
    assert_same_rows(
        groups_df.groupBy("doc_id", "component_id").count(), [(1, 1, 1), (2, 1, 2000)]
    )
    assert row_counts == [2]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(4, 300)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (5, "twice"),
        (5, "twice"),
        (8, None),
        (None, text),
    ]
    docs_df = documents(spark, rows, clashing=["other_id", "kept", "component_id"])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (0, 3, 5, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    groups_df = queries.near_duplicate_documents(spark, sample_dir)
    assert_same_rows(groups_df, brute_force_deduplicate(rows, 3, 85))
