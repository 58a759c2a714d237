"""Group near-duplicate embeddings using binary codes for candidates and exact cosine to verify.

1. Identical vectors are deduplicated, keeping a count of their copies.
2. Each vector is indexed under one key per hash table (see :mod:`tallystar.llm.binary_codes`).
   Buckets are hashed into cells, and oversized cells are split into blocks compared pairwise.
3. A first pass uses only the codes to find postings with a neighbour within the Hamming radius.
   Each pair is assigned to the first table in which it collides, so it is counted once.
4. Only those postings are joined to their vectors. A second pass returns their link counts and a
   spanning forest of the links, rather than every pair.

Every input row gets a result. Rows rejected by :func:`~tallystar.llm.vectors.filter_valid_vectors`
have no links and are kept; a null id gives a null component. Rows with the same id are treated as
one vector. Other columns are ignored.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    Batches,
    group_slices,
    split_batches_by_rows,
    pack_rows,
    slice_by_weight,
    concat_ranges,
    unpack_rows,
    rebatch_by_key,
)
from tallystar.llm.binary_codes import Coder
from tallystar.llm.linking import EDGES_SCHEMA, find_component_roots, with_component_id
from tallystar.llm.tables import broadcast_if_small, stored
from tallystar.llm.vectors import (
    as_matrix,
    sample_unit_vectors,
    normalize_rows,
    filter_valid_vectors,
)

_DIGEST_COLUMNS = ["digest", "second_digest"]
_CODES_SCHEMA = "vec_id bigint, code binary, buckets array<bigint>"
_POSTINGS_SCHEMA = "vec_id bigint, bucket bigint, code binary"
_TILE_ORDER = [("side", "ascending"), ("bucket", "ascending")]
_PAIRS_PER_BATCH = 2**15
_ROWS_PER_BATCH = 2048


def find_duplicate_groups(
    embeddings: DataFrame,
    cosine: float = 0.95,
    miss_probability: float = 1e-3,
    sample_size: int = 2048,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Linked vectors have a similarity of at least ``cosine``. A pair exactly at the threshold is
    missed at a rate of about ``miss_probability``, and more similar pairs far less often. The codes
    are fitted on ``sample_size`` vectors and the hash tables are sized on a held-out sample of the
    same size; all vectors are indexed.
    """
    digests = {name: F.xxhash64(F.lit(name), "embedding") for name in _DIGEST_COLUMNS}
    vectors = filter_valid_vectors(embeddings).withColumns(digests)
    unique_vectors = stored(
        vectors.groupBy(_DIGEST_COLUMNS).agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    n_unique = unique_vectors.count()
    # Comparing codes is far cheaper than indexing them, so allow dozens of random collisions per bucket.
    key_bits = min(max(n_unique.bit_length() - 6, 14), 32)
    coder = Coder.fit(
        sample_unit_vectors(unique_vectors, 2 * sample_size),
        cosine,
        key_bits,
        miss_probability,
    )

    postings = _build_postings(unique_vectors, coder)
    code_matches = _map_tiles(
        postings,
        block_rows,
        partial(_filter_candidate_codes, coder=coder),
        _POSTINGS_SCHEMA,
    )
    candidates = stored(code_matches.distinct()).join(
        unique_vectors.drop(*_DIGEST_COLUMNS), "vec_id"
    )
    confirm = partial(_confirm, coder=coder, cosine=cosine)
    links = stored(
        _map_tiles(candidates, block_rows, confirm, f"{EDGES_SCHEMA}, links bigint")
    )

    link_counts = links.groupBy(F.col("high").alias("vec_id")).agg(
        F.sum("links").alias("links")
    )
    groups = with_component_id(
        unique_vectors.join(link_counts, "vec_id", "left"), "vec_id", links
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    assignments = vectors.join(
        stored(groups.select(*_DIGEST_COLUMNS, n_links, "component_id")),
        _DIGEST_COLUMNS,
    )
    all_rows = embeddings.select(F.col("vec_id").cast("bigint")).join(
        assignments, "vec_id", "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return all_rows.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _build_postings(vectors: DataFrame, coder: Coder) -> DataFrame:
    """Return one row per vector and ``bucket`` (table << 32 | key), with the full ``code``."""

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, _ROWS_PER_BATCH):
            keys = coder.keys(normalize_rows(as_matrix(batch["embedding"])))
            buckets = pa.array(list(np.arange(coder.tables) << 32 | keys))
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "code": pack_rows(keys), "buckets": buckets}
            )

    codes = stored(
        vectors.select("vec_id", "embedding").mapInArrow(encode_batches, _CODES_SCHEMA)
    )
    return codes.select("vec_id", F.explode("buckets").alias("bucket"), "code")


def _map_tiles(
    postings: DataFrame,
    block_rows: int,
    compare: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to bounded-size tiles that cover each pair in a bucket exactly once.

    A tile is either a single block with ``side`` 0, or two blocks with ``side`` -1 and 1.
    """

    def compare_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            for tile_slice in group_slices(batch["tile"].to_numpy()):
                yield pa.record_batch(compare(batch[tile_slice].sort_by(_TILE_ORDER)))

    n_cells = 2 * postings.count() // block_rows + 1
    postings = postings.withColumn("cell", F.pmod(F.xxhash64("bucket"), F.lit(n_cells)))
    cell_sizes = postings.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    oversized_cells = broadcast_if_small(stored(cell_sizes.where(F.col("blocks") > 1)))
    n_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("vec_id"), n_blocks)
    other_block = F.col("other")
    replicated = postings.join(oversized_cells, "cell", "left")
    replicated = replicated.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    tiles = replicated.withColumns(
        {
            "tile": F.xxhash64(
                "cell", F.least(block, other_block), F.greatest(block, other_block)
            ),
            "side": F.signum(block - other_block).cast("tinyint"),
        }
    ).drop("cell", "blocks", "other")
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, schema)
    )


def _iter_candidate_pairs(
    tile: pa.RecordBatch, coder: Coder
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs within the Hamming radius whose first collision is in this tile."""
    buckets = tile["bucket"].to_numpy()
    sides = tile["side"].to_numpy()
    codes = unpack_rows(tile["code"], coder.key_type)
    left_rows = np.flatnonzero(sides <= 0)
    right_offset = np.searchsorted(sides, 0)
    starts = np.maximum(
        right_offset + np.searchsorted(buckets[right_offset:], buckets[left_rows]),
        left_rows + 1,
    )
    pair_counts = (
        right_offset
        + np.searchsorted(buckets[right_offset:], buckets[left_rows], "right")
        - starts
    )
    for chunk in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(left_rows[chunk], pair_counts[chunk])
        right = concat_ranges(starts[chunk], pair_counts[chunk])
        key_distances = np.bitwise_count(codes[left] ^ codes[right])
        is_first_collision = key_distances.argmin(axis=1) == buckets[left] >> 32
        is_candidate = is_first_collision & (key_distances.sum(axis=1) <= coder.radius)
        yield left[is_candidate], right[is_candidate]


def _filter_candidate_codes(tile: pa.RecordBatch, coder: Coder) -> dict:
    has_candidate = np.zeros(len(tile), bool)
    for left, right in _iter_candidate_pairs(tile, coder):
        has_candidate[left] = has_candidate[right] = True
    return {
        name: tile[name].filter(has_candidate) for name in ("vec_id", "bucket", "code")
    }


def _confirm(tile: pa.RecordBatch, coder: Coder, cosine: float) -> dict:
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = normalize_rows(as_matrix(tile["embedding"]))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_candidate_pairs(tile, coder):
        unique_left, left_inverse = np.unique(left, return_inverse=True)
        is_link = (unit_vectors[unique_left] @ unit_vectors.T)[
            left_inverse, right
        ] >= cosine
        left, right = left[is_link], right[is_link]
        np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
        roots = find_component_roots(len(tile), roots[left], roots[right])[roots]
    return {
        "high": ids[link_counts > 0],
        "low": ids[roots[link_counts > 0]],
        "links": link_counts[link_counts > 0],
    }
