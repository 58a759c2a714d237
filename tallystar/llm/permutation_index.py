"""Nearest neighbour search by inner product, using a permutation index.

Each vector is represented by its nearest pivots in order, and is added to each pivot's inverted
file with that pivot's position. A query reads the files of its own nearest pivots to compute the
Spearman footrule distance to every vector; the closest candidates are reranked exactly. See Amato,
Gennaro and Savino, "MI-File: using inverted files for scalable approximate similarity search"
(2014).

The footrule distance does not bound the inner product, so the candidates only set a score
threshold. A matrix product with the whole shard finds every vector that may reach the threshold,
and those are reranked too. The result is exact.

Vectors are deduplicated before indexing so that duplicates cannot dominate the pivots or the
candidates. The index is hash-partitioned by id into bounded-size shards, which spreads dense
regions evenly. Permutations only capture direction, so each shard holds vectors of similar norm.
Every query block is searched against every shard.

Only vectors that pass :func:`~tallystar.llm.vectors.filter_valid_vectors` are used as queries or
neighbours. Ties go to the lower id, an empty table returns no rows, and other columns are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    Batches,
    combine_chunks,
    split_batches_by_rows,
    lengths_to_offsets,
    pack_rows,
    concat_ranges,
    unpack_rows,
)
from tallystar.llm.tables import stored
from tallystar.llm.vectors import (
    as_matrix,
    sample_unit_vectors,
    normalize_rows,
    filter_valid_vectors,
)

_BANDS_PER_OCTAVE = 4
_DIGEST_COLUMNS = ["digest", "second_digest"]
_ROWS_PER_BATCH = 512
_QUERIES_PER_BATCH = 64
_MAX_TASKS = 50_000
_INITIAL_CANDIDATES_PER_NEIGHBOUR = 8

_SearchResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PermutationIndex:
    """The ``pivots`` and one materialized row per distinct vector, with its permutation and shard.

    ``members`` maps every id to the digests of its vector.
    """

    pivots: np.ndarray
    depth: int
    entries: DataFrame
    shards: int
    members: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int = 4096,
        depth: int = 128,
        shard_rows: int = 16_384,
    ) -> "PermutationIndex":
        """Sample ``pivots`` distinct vectors and index each ``embedding`` by its ``depth`` nearest."""
        digests = {
            name: F.xxhash64(F.lit(name), "embedding") for name in _DIGEST_COLUMNS
        }
        members = filter_valid_vectors(embeddings).withColumns(digests)
        deduplicated = members.groupBy(_DIGEST_COLUMNS).agg(
            F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding")
        )
        vectors = stored(deduplicated.drop(*_DIGEST_COLUMNS))
        pivot_vectors = sample_unit_vectors(vectors, pivots).astype(np.float32)
        depth = min(depth, math.ceil(len(pivot_vectors) / 4))
        entries = stored(_with_permutation(vectors, pivot_vectors, depth))
        num_shards, layout = 0, []
        for band, row_count in sorted(entries.groupBy("band").count().collect()):
            layout.append((band, num_shards, math.ceil(row_count / shard_rows)))
            num_shards += layout[-1][-1]
        # Doubles span about 2,000 powers of two, which bounds the number of bands.
        bands = entries.sparkSession.createDataFrame(
            layout, "band int, first int, shards int"
        )
        shard = (
            (F.col("first") + F.pmod(F.xxhash64("vec_id"), "shards"))
            .cast("int")
            .alias("shard")
        )
        sharded = entries.join(F.broadcast(bands), "band")
        sharded = sharded.select(*vectors.columns, "permutation", shard)
        return cls(pivot_vectors, depth, sharded, num_shards, members.drop("embedding"))

    def search(self, queries: DataFrame, k: int, block_rows: int = 1024) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

        A query is excluded from its own results, but duplicates with other ids can be returned.
        """
        search_fn = partial(_rerank_by_footrule, pivots=len(self.pivots))
        return self._best_of_all_shards(queries, k, block_rows, search_fn)

    def recall(self, queries: DataFrame, k: int, block_rows: int = 1024) -> float:
        """Return the recall at ``k`` of :meth:`search`, using brute force as the ground truth."""
        ground_truth = self._best_of_all_shards(
            queries, k, block_rows, _brute_force_search
        )
        results = self.search(queries, k, block_rows).withColumn("is_found", F.lit(1))
        joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
        return joined.agg(F.avg(F.zeroifnull("is_found"))).fillna(1.0).collect()[0][0]

    def _best_of_all_shards(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int,
        search_fn: Callable[..., Iterator[_SearchResult]],
    ) -> DataFrame:
        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = (
                list(_find_nearest_ids(block, shard, k, search_fn))
                if len(block) and len(shard)
                else []
            )
            ids = pa.array([ids for ids, _ in results], pa.list_(pa.int64()))
            scores = pa.array([scores for _, scores in results], pa.list_(pa.float64()))
            query_ids = block["vec_id"].take(ids.value_parent_indices())
            return pa.table(
                {"query_id": query_ids, "vec_id": ids.values, "score": scores.values}
            )

        queries = filter_valid_vectors(
            queries.where(F.size("embedding") == self.pivots.shape[1])
        )
        num_blocks = max(1, math.ceil(queries.count() / block_rows))
        shard_queries = _with_permutation(queries, self.pivots, self.depth).select(
            "*",
            F.pmod(F.hash("vec_id"), F.lit(num_blocks)).alias("block"),
            F.explode(F.sequence(F.lit(0), F.lit(max(self.shards - 1, 0)))).alias(
                "shard"
            ),
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        entries = self.entries.join(self._lowest_ids(k + 1), "vec_id")
        entries = entries.withColumn("block", block_ids)
        # Block-shard pairs are small but CPU-heavy, so fix the partition count to stop AQE coalescing.
        num_partitions = min(num_blocks * self.shards + 1, _MAX_TASKS)
        shard_queries, entries = (
            df.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
            for df in (shard_queries, entries)
        )
        candidates = shard_queries.cogroup(entries).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(F.col("rank") <= k)

    def _lowest_ids(self, limit: int) -> DataFrame:
        """Return the ``limit`` lowest ``ids`` per distinct vector, since ties go to the lower id."""
        id_rank = F.row_number().over(
            Window.partitionBy(_DIGEST_COLUMNS).orderBy("vec_id")
        )
        lowest_ids = self.members.withColumn("place", id_rank).where(
            F.col("place") <= limit
        )
        groups = lowest_ids.groupBy(_DIGEST_COLUMNS).agg(
            F.collect_list("vec_id").alias("ids")
        )
        return groups.select(F.array_min("ids").alias("vec_id"), "ids")


class InvertedFiles:
    """Per-pivot posting lists of the shard rows whose permutation contains it, with rank weights."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._size, self._depth = permutations.shape
        rows, positions = np.divmod(
            np.argsort(permutations, axis=None, kind="stable"), self._depth
        )
        self._lengths = np.bincount(permutations.ravel(), minlength=pivots)
        self._height_at = np.arange(self._depth, 0, -1, dtype=np.int32)
        postings = np.column_stack([rows.astype(np.int32), self._height_at[positions]])
        self._files = np.split(postings, np.cumsum(self._lengths)[:-1])

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance, ranking missing pivots just after the last.

        This equals the distance between disjoint permutations minus twice the smaller rank weight
        (depth - position) of each shared pivot. Only the query pivots' posting lists are read.
        """
        rows, weights = np.concatenate(
            [self._files[pivot] for pivot in permutation.tolist()]
        ).T
        min_weights = np.minimum(
            weights, np.repeat(self._height_at, self._lengths[permutation])
        )
        overlap = np.zeros(self._size, np.int32)
        np.add.at(overlap, rows, min_weights)
        return self._depth * (self._depth + 1) - 2 * overlap


def _with_permutation(vectors: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    """Add each vector's ``permutation`` (nearest pivots in order) and ``band`` (norm bucket)."""

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, _ROWS_PER_BATCH):
            matrix = as_matrix(batch["embedding"])
            distances = -normalize_rows(matrix).astype(np.float32) @ pivots.T
            nearest = np.argpartition(distances, depth - 1)[:, :depth]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
            permutations = np.take_along_axis(nearest, order, axis=1)
            packed = pack_rows(permutations.astype(np.min_scalar_type(len(pivots))))
            bands = np.rint(
                np.log2(np.hypot.reduce(abs(matrix), axis=1)) * _BANDS_PER_OCTAVE
            )
            batch = batch.append_column("permutation", packed)
            yield batch.append_column("band", pa.array(bands.astype(np.int32)))

    return vectors.mapInArrow(
        encode_batches, f"{vectors.schema.toDDL()}, permutation binary, band int"
    )


def _find_nearest_ids(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    search_fn: Callable[..., Iterator[_SearchResult]],
) -> Iterator[_SearchResult]:
    """Yield each query's top ``k`` ids and scores from the rows returned by ``search_fn``."""
    id_lists = combine_chunks(shard["ids"])
    all_ids = id_lists.flatten().to_numpy()
    counts = id_lists.value_lengths().to_numpy()
    offsets = lengths_to_offsets(counts)
    # Fetch k + 1 results because they may include the query itself.
    for query_id, (rows, scores) in zip(
        block["vec_id"].to_numpy(), search_fn(block, shard, k + 1)
    ):
        ids = all_ids[concat_ranges(offsets[rows], counts[rows])]
        scores = np.repeat(scores, counts[rows])
        neighbour_ids = ids[ids != query_id]
        scores = scores[ids != query_id]
        top_k = _top_k_indices(neighbour_ids, scores, k)
        yield neighbour_ids[top_k], scores[top_k]


def _rerank_by_footrule(
    block: pa.Table, shard: pa.Table, k: int, pivots: int
) -> Iterator[_SearchResult]:
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    inverted_files = InvertedFiles(
        unpack_rows(shard["permutation"], np.min_scalar_type(pivots)), pivots
    )
    permutations = unpack_rows(block["permutation"], np.min_scalar_type(pivots))
    queries = as_matrix(block["embedding"])
    num_candidates = min(_INITIAL_CANDIDATES_PER_NEIGHBOUR * k, len(shard))
    for query, permutation, upper_bounds in zip(
        queries, permutations, _score_upper_bounds(vectors, queries)
    ):
        candidates = np.argpartition(
            inverted_files.footrule(permutation), num_candidates - 1
        )[:num_candidates]
        threshold = np.sort(_inner_products(vectors[candidates], query))[-k:].min()
        rows = np.flatnonzero(~(upper_bounds < threshold))
        scores = _inner_products(vectors[rows], query)
        top_k = _top_k_indices(ids[rows], scores, k)
        yield rows[top_k], scores[top_k]


def _brute_force_search(
    block: pa.Table, shard: pa.Table, k: int
) -> Iterator[_SearchResult]:
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    for query in as_matrix(block["embedding"]):
        scores = _inner_products(vectors, query)
        top_k = _top_k_indices(ids, scores, k)
        yield top_k, scores[top_k]


def _score_upper_bounds(
    vectors: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    """For each query, yield an upper bound on every vector's score, allowing for rounding error."""
    float_info = np.finfo(np.float64)
    relative_error = 2 * vectors.shape[1] * float_info.eps
    max_abs = abs(vectors).max(axis=0)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries[start : start + _QUERIES_PER_BATCH]
        for scores, magnitude in zip(batch @ vectors.T, abs(batch) @ max_abs):
            yield scores + (relative_error * magnitude + float_info.tiny)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, einsum rounds identical rows the same way regardless of position.
    return np.einsum("ij,j->i", vectors, query)


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    candidates = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
