import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.permutation_index import InvertedFiles, PermutationIndex
from tallystar.llm.vectors import normalize_rows
from tests.llm.support import round_to_float32, embeddings
from tests.support import read_table


def validate_and_compute_recall(rows, vectors, query_ids, k):
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: float(vector @ vectors[query_id])
            for vec_id, vector in vectors.items()
        }
        del scores[query_id]
        top_k = sorted(
            (row for row in rows if row.query_id == query_id), key=lambda row: row.rank
        )
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k]
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in top_k} & set(sorted(scores, key=scores.get)[-k:])
        )
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def assert_equals_brute_force(result_df, vectors, query_ids, k):
    expected = []
    for query_id in query_ids:
        order = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        expected += [
            (query_id, *hit)
            for hit in enumerate(order[order != query_id][:k].tolist(), 1)
        ]
    assert sorted(row[:3] for row in result_df.collect()) == expected


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(1)
    query, *rows = (rng.permutation(12)[:4].tolist() for _ in range(30))

    def get_rank(row, pivot):
        return row.index(pivot) if pivot in row else 4

    expected = [
        sum(abs(get_rank(row, p) - get_rank(query, p)) for p in range(12))
        for row in rows
    ]
    assert (
        InvertedFiles(np.array(rows), 12).footrule(np.array(query)).tolist() == expected
    )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.5])
def test_recall_across_multiple_shards_and_blocks(spark, spread_of_lengths):
    rng = np.random.default_rng(2)
    scales = rng.lognormal(0, spread_of_lengths, (6000, 1))
    vectors = dict(enumerate(round_to_float32(rng.normal(size=(6000, 48)) * scales)))
    vectors_df = embeddings(spark, vectors.items())
    index = PermutationIndex.build(vectors_df, shard_rows=2000)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    neighbours = index.search(queries_df, 10, block_rows=25).collect()
    recall = validate_and_compute_recall(neighbours, vectors, range(0, 6000, 100), 10)
    assert recall >= 0.9 and index.recall(queries_df, 10) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (9, [-1, 0]),
        (None, [9, 9]),
    ]
    rows += enumerate(
        [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1, 1, 1]], start=20
    )
    vectors_df = embeddings(
        spark, rows, clashing=["shard", "score", "rank", "band", "query_id"]
    )
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id > 9"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 9, -1.0),
    ]


def test_ties_among_duplicates_are_broken_by_lowest_id(spark):
    vectors_df = embeddings(
        spark, [(vec_id, [1, 2, 3]) for vec_id in range(900, -1, -1)]
    )
    result_df = PermutationIndex.build(vectors_df, shard_rows=300).search(
        vectors_df.where("vec_id = 1"), 3
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]


@pytest.mark.parametrize("noise", [0.0, 1e-3], ids=["equal", "nearly equal"])
def test_duplicate_groups_do_not_reduce_recall(spark, noise):
    rng = np.random.default_rng(3)
    unique_vectors = normalize_rows(rng.normal(size=(1500, 64)))
    duplicates = np.repeat(unique_vectors[:8], 300, axis=0) + noise * rng.normal(
        size=(2400, 64)
    )
    vectors = round_to_float32(rng.permutation(np.vstack([unique_vectors, duplicates])))
    vectors_df = embeddings(spark, enumerate(vectors))
    index = PermutationIndex.build(vectors_df)
    result_df = index.search(vectors_df.where("vec_id % 20 = 0"), 20)
    assert_equals_brute_force(result_df, vectors, range(0, len(vectors), 20), 20)
    assert len(index.pivots) == index.entries.count() == len(np.unique(vectors, axis=0))


def test_ties_between_groups_are_broken_by_lowest_id_across_shards(spark):
    vectors = np.random.default_rng(4).choice([-1.0, 1.0, 2.0], size=(600, 4))
    vectors_df = embeddings(spark, enumerate(vectors))
    result_df = PermutationIndex.build(vectors_df, shard_rows=20).search(vectors_df, 5)
    assert_equals_brute_force(result_df, vectors, range(600), 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert PermutationIndex.build(vectors_df).search(vectors_df, 5).collect() == []


def test_query_has_high_recall_against_brute_force(spark, sample_dir):
    rows = read_table(sample_dir, "embeddings")
    vectors = {row["vec_id"]: round_to_float32(row["embedding"]) for row in rows}
    neighbours = queries.nearest_neighbours(spark, sample_dir).collect()
    assert (
        validate_and_compute_recall(
            neighbours, vectors, [k for k in vectors if k % 20 == 0], 20
        )
        >= 0.95
    )
