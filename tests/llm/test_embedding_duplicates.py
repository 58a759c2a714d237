import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.binary_codes import Coder, learn_rotation
from tallystar.llm.embedding_duplicates import find_duplicate_groups
from tallystar.llm.vectors import normalize_rows
from tests.llm.support import round_to_float32, embeddings, connected_component_labels
from tests.support import assert_same_rows, read_table


def brute_force_deduplicate(vectors):
    unit_vectors = normalize_rows(round_to_float32(vectors))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = connected_component_labels(
        range(len(adjacency)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in labels.items()
    ]


def rotate_vectors(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 8)) * np.arange(1, 9) ** 2
    random_rotations = (np.linalg.qr(rng.normal(size=(8, 8)))[0] for _ in range(20))
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(8))
    assert abs(points @ rotation).sum() > max(
        abs(points @ baseline).sum() for baseline in random_rotations
    )


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    sample = normalize_rows(np.random.default_rng(2).normal(0.5, size=(2000, 32)))
    coder = Coder.fit(sample, cosine=0.95, key_bits=12, miss_chance=0.01)
    bit_frequencies = (
        coder.keys(sample)[..., None] >> np.arange(coder.key_bits) & 1
    ).mean(axis=0)
    assert abs(bit_frequencies - 0.5).max() < 0.06


@pytest.mark.parametrize("key_bits", [14, 21, 24])
def test_false_negative_rate_is_bounded_on_held_out_vectors(key_bits):
    rng = np.random.default_rng(5)
    sample, held_out = (
        normalize_rows(rng.normal(size=(num_rows, 64))) for num_rows in (4096, 40_000)
    )
    coder = Coder.fit(sample, cosine=0.95, key_bits=key_bits, miss_chance=1e-3)
    hamming_distances = np.bitwise_count(
        coder.keys(held_out) ^ coder.keys(rotate_vectors(held_out, 0.9501, rng))
    )
    is_missed = (hamming_distances > 0).all(axis=1) | (
        hamming_distances.sum(axis=1) > coder.radius
    )
    assert is_missed.mean() <= 1e-3
    assert coder.key_bits >= min(key_bits, 19)


def test_links_are_counted_once_across_hash_tables_blocks_and_duplicates(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(400, 32)))
    cluster = rotate_vectors(np.tile(base_vectors[0], (120, 1)), 0.996, rng)
    chain = [[np.cos(step / 5), np.sin(step / 5), *[0] * 30] for step in range(12)]
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, chain, 7 * base_vectors[:5], *[cluster[0]] * 40]
        )
    )
    actual = find_duplicate_groups(embeddings(spark, enumerate(vectors)), block_rows=32)
    assert_same_rows(actual, brute_force_deduplicate(vectors))


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    rotated = np.vstack(
        [
            rotate_vectors(base_vectors[:1000], 0.9501, rng),
            rotate_vectors(base_vectors[1000:], 0.9499, rng),
        ]
    )
    actual = find_duplicate_groups(
        embeddings(spark, enumerate(np.vstack([base_vectors, rotated])))
    ).collect()
    matched_pair_ids = {row.vec_id % 2000 for row in actual if row.n_links}
    assert len(matched_pair_ids) >= 990 and max(matched_pair_ids) < 1000


def test_invalid_vectors_have_no_links(spark):
    rows = [(1, [1, 0]), (2, [5, 1]), (2, [5, 1]), (3, [0, 1]), (None, [1, 0])]
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [np.nan, 1],
        [np.inf, 0],
        [1, 0, 0],
    ]
    df = embeddings(
        spark,
        [*rows, *enumerate(invalid_vectors, 10)],
        clashing=["kept", "digest", "copies"],
    )
    expected = [
        (1, 1, 1, True),
        *[(2, 1, 1, False)] * 2,
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    assert_same_rows(
        find_duplicate_groups(df), expected + [(k, 0, k, True) for k in range(10, 19)]
    )


@pytest.mark.parametrize("vectors", [np.empty((0, 3)), [[1, 2, 3], [1, 2, 3.1]]])
def test_handles_inputs_too_small_for_training(spark, vectors):
    assert_same_rows(
        find_duplicate_groups(embeddings(spark, enumerate(vectors))),
        brute_force_deduplicate(vectors),
    )


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_deduplicate([row["embedding"] for row in rows])
    assert_same_rows(queries.near_duplicate_embeddings(spark, sample_dir), expected)
