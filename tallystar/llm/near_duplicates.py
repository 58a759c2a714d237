"""Near-duplicate detection with circulant MinHash candidates and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated and represented by their lowest id.
2. Documents that share a signature band fall into one LSH bucket, whose leader is its lowest id.
   Buckets with the same leader form a candidate cluster, so a text is shuffled once for all of them.
3. Each cluster is verified on full shingle sets in bounded-size blocks that all include the leader.
   A block emits a spanning forest of its edges rather than every matching pair.
4. In multi-block clusters, the shingles are counted. A text with too many shingles unique to its
   current connected component cannot match another component and is pruned. This keeps the cost
   linear for large sets of texts that only share a notice or a template.
5. The remaining texts outside a cluster's largest component are compared with every block. No edge
   is lost, and a very large component of near duplicates is never compared with itself.

A null text or one without words matches nothing. Neither does a row with a null id, which gets a
null component and is kept. Duplicate rows get the same result; an id with several texts may connect
the matches of each. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallystar.llm.arrays import (
    Batches,
    group_slices,
    split_batches_by_bytes,
    rebatch_by_key,
)
from tallystar.llm.linking import (
    EDGES_SCHEMA,
    to_star_edges,
    find_component_roots,
    with_component_id,
)
from tallystar.llm.minhash import (
    CirculantMinHash,
    required_band_count,
    iter_shingle_sets,
    find_similar_pairs,
)
from tallystar.llm.tables import (
    broadcast_if_small,
    stored,
    text_or_empty,
    unique_column_name,
)

_BATCH_BYTES = 2 * 2**20
_SKETCHES_SCHEMA = "doc_id bigint, n_bytes int, n_shingles bigint, digest binary, buckets array<bigint>"
_SHINGLES_SCHEMA = "doc_id bigint, component_id bigint, shingles array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and block sizes for the near-duplicate search.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A pair exactly at the
    ``similarity`` threshold shares no band with probability at most ``miss_chance``. A block holds
    about ``block_docs`` texts or ``block_bytes`` bytes.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    rows_per_band: int = 6
    miss_chance: float = 1e-6
    block_docs: int = 512
    block_bytes: int = 2 * 2**20

    @property
    def least(self) -> Fraction:
        """The similarity threshold as a fraction, so rounding cannot drop a pair exactly at it."""
        return Fraction(self.similarity).limit_denominator(10**6)


def find_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    sketches = stored(_compute_sketches(texts, likeness))
    valid_sketches = sketches.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    distinct_sets = stored(
        valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    clusters = stored(
        _assign_bucket_leaders(
            valid_sketches.join(distinct_sets, ["digest", "doc_id"], "left_semi")
        )
    )
    candidate_ids = broadcast_if_small(stored(clusters.select("doc_id").distinct()))
    edges = _links(
        clusters,
        stored(texts.join(candidate_ids, "doc_id", "left_semi").distinct()),
        likeness,
    )

    components = stored(
        with_component_id(distinct_sets, "doc_id", edges).drop("doc_id")
    )
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("component_id", "doc_id"))
    is_representative = F.col("doc_id").eqNullSafe(component_id)
    return sketches.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns."""
    other_id_col = unique_column_name(docs, "other_id")
    grouped_by_id = (
        find_groups(docs, likeness)
        .dropna()
        .groupBy(F.col("doc_id").alias(other_id_col))
    )
    id_flags = grouped_by_id.agg(
        F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("is_repeated")
    )
    duplicate_ids = stored(id_flags.where(~F.col("kept") | F.col("is_repeated")))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(other_id_col))
        return docs.join(ids, F.col("doc_id") == F.col(other_id_col), how)

    deduplicated = filter_by_ids(
        duplicate_ids.where("kept"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_ids(duplicate_ids, "left_anti").union(deduplicated)


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    num_bands = required_band_count(
        likeness.similarity, likeness.rows_per_band, likeness.miss_chance
    )

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        minhash = None
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            minhash = minhash or CirculantMinHash(num_bands, likeness.rows_per_band)
            shingle_sets = list(
                iter_shingle_sets(batch["text"], likeness.shingle_words)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": batch["n_bytes"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                    "buckets": pa.array(
                        map(minhash.buckets, shingle_sets), pa.list_(pa.int64())
                    ),
                }
            )

    return texts.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
        sketch_batches, _SKETCHES_SCHEMA
    )


def _assign_bucket_leaders(sketches: DataFrame) -> DataFrame:
    """Pair each document with the ``leader`` of every bucket it shares with another document."""
    entries = sketches.select("doc_id", "n_bytes", F.explode("buckets").alias("bucket"))
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = stored(
        id_ranges.where(F.col("leader") < F.col("last")).drop("last")
    )
    return (
        entries.join(broadcast_if_small(shared_buckets), "bucket")
        .drop("bucket")
        .distinct()
    )


def _links(
    clusters: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    load = F.greatest(
        F.col("n_bytes") / likeness.block_bytes, F.lit(1 / likeness.block_docs)
    )
    clusters = clusters.select(
        "leader", "doc_id", F.least(load, F.lit(0.5)).alias("load")
    )
    block_counts = clusters.groupBy("leader").agg(F.ceil(F.sum("load")).alias("blocks"))
    large_clusters = stored(block_counts.where(F.col("blocks") > 1))
    edges = stored(
        _confirm(_assign_leader_tiles(clusters, large_clusters), texts, likeness)
    )
    if not large_clusters.count():
        return edges
    members = clusters.join(broadcast_if_small(large_clusters), "leader", "left_semi")
    members = stored(with_component_id(members, "doc_id", edges))
    doc_components = broadcast_if_small(
        stored(members.select("doc_id", "component_id").distinct())
    )
    candidate_ids = stored(
        _find_cross_group_candidates(texts.join(doc_components, "doc_id"), likeness)
    )
    tiles = _assign_block_pair_tiles(
        members.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
    )
    return edges.union(stored(_confirm(tiles, texts, likeness)))


def _find_cross_group_candidates(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ids of ``texts`` that share enough shingles with other components to match.

    The fraction of a text's shingles found in another is an upper bound on their Jaccard index.
    """

    def extract_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            shingle_sets = iter_shingle_sets(batch["text"], likeness.shingle_words)
            shingle_lists = pa.array(
                (shingles.view(np.int64) for shingles in shingle_sets),
                pa.list_(pa.int64()),
            )
            yield batch.select(["doc_id", "component_id"]).append_column(
                "shingles", shingle_lists
            )

    doc_shingles = texts.mapInArrow(extract_shingles, _SHINGLES_SCHEMA).withColumn(
        "size", F.size("shingles")
    )
    doc_shingles = doc_shingles.select(
        "doc_id", "component_id", "size", F.explode("shingles").alias("shingle")
    )
    spans_components = F.min("component_id") < F.max("component_id")
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        spans_components.alias("is_common")
    )
    shared_shingles = broadcast_if_small(
        stored(shingle_flags.where("is_common").select("shingle"))
    )
    counts = (
        doc_shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id", "size")
        .count()
    )
    numerator, denominator = likeness.least.as_integer_ratio()
    return counts.where(
        denominator * F.col("count") >= numerator * F.col("size")
    ).select("doc_id")


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _assign_leader_tiles(clusters: DataFrame, large_clusters: DataFrame) -> DataFrame:
    """Assign each member to one ``tile`` of its cluster, replicating the leader to every tile."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
    )
    block_ids = F.explode(block_ids.otherwise(F.array(_block_id(num_blocks))))
    assigned = clusters.join(
        broadcast_if_small(large_clusters), "leader", "left"
    ).withColumn("block", block_ids)
    return assigned.select("doc_id", F.xxhash64("leader", "block").alias("tile"))


def _assign_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each block pair of a cluster, unless both are in its largest component."""
    component_loads = members.groupBy("leader", "component_id").agg(
        F.sum("load").alias("load")
    )
    layout = component_loads.groupBy("leader").agg(
        F.max_by("component_id", F.struct("load", "component_id")).alias("largest"),
        F.ceil(F.max("load")).alias("inner"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer"),
    )
    layout = broadcast_if_small(stored(layout.where(F.col("outer") > 0)))
    inner_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    in_largest = F.col("component_id") == F.col("largest")
    block_id = F.when(in_largest, outer_blocks + _block_id(inner_blocks)).otherwise(
        _block_id(outer_blocks)
    )
    other_block_ids = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    paired = members.join(layout, "leader").withColumn(
        "other", F.explode(other_block_ids)
    )
    tile = F.xxhash64(
        "leader", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return paired.select("doc_id", tile.alias("tile"))


def _confirm(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare each tile's texts by exact Jaccard index and return a spanning forest of matches."""

    def verify_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            split_batches_by_bytes(batches, "text", _BATCH_BYTES), "tile"
        ):
            shingle_sets = iter_shingle_sets(batch["text"], likeness.shingle_words)
            ids = batch["doc_id"].to_numpy()
            root_ids = np.empty_like(ids)
            for tile in group_slices(batch["tile"].to_numpy()):
                size = tile.stop - tile.start
                pairs = find_similar_pairs(
                    list(islice(shingle_sets, size)), likeness.least
                )
                root_ids[tile] = ids[tile][find_component_roots(size, *pairs)]
            yield to_star_edges(ids, root_ids)

    partitioned = (
        tiles.join(texts, "doc_id").repartition("tile").sortWithinPartitions("tile")
    )
    return partitioned.mapInArrow(verify_batches, EDGES_SCHEMA)
