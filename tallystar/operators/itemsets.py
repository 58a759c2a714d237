"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no limit on itemset size, so three identical baskets of 40 items would make it
enumerate 2^40 itemsets. Here infrequent items are pruned first. Spark then groups the basket
suffixes that follow each item into shards with a bounded number of items, and a task mines that
item's itemsets depth-first.

A globally frequent itemset must reach its share of the minimum support in at least one shard. When
an item spans several shards, each therefore generates only those candidates, and a second pass
counts them in all of its shards. Itemsets that are infrequent in every shard are never emitted.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.sources.scratch import checkpointed, materialized

ITEMS_PER_SHARD = 1_000_000

_PREFIXES_PER_BATCH = 1000


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items that occur in at least ``min_count`` baskets.

    Both ``baskets`` and the result have ``items``, a sorted array of distinct bigints, and
    ``count``, the number of matching baskets.
    """
    indexed = checkpointed(
        baskets.withColumn("basket", F.monotonically_increasing_id())
    )
    basket_items = indexed.select("basket", "count", F.explode("items").alias("first"))
    support = F.sum("count").alias("count")
    frequent_items = materialized(
        basket_items.groupBy("first").agg(support).where(F.col("count") >= min_count)
    )
    suffixes = _explode_suffixes(
        basket_items.join(frequent_items, "first", "left_semi")
    )

    num_shards = F.ceil(F.sum(F.size("items")) / ITEMS_PER_SHARD).alias("shards")
    shard_counts = materialized(suffixes.groupBy("first").agg(num_shards))
    suffixes = suffixes.join(shard_counts, "first").withColumn(
        "shard", F.pmod(F.xxhash64("basket"), "shards")
    )
    local_itemsets = materialized(
        _mine_itemsets_by_shard(suffixes, min_count, max_size)
    )

    is_split = F.col("shards") > 1
    candidates = local_itemsets.where(is_split).select("items", "shards").distinct()
    candidates = candidates.withColumn("first", F.col("items")[0])
    candidates = candidates.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    recount_input = suffixes.where(is_split).unionByName(
        candidates, allowMissingColumns=True
    )
    global_counts = (
        _mine_itemsets_by_shard(recount_input, None, max_size)
        .groupBy("items")
        .agg(support)
    )
    return (
        frequent_items.select(F.array("first").alias("items"), "count")
        .union(local_itemsets.where(~is_split).select("items", "count"))
        .union(global_counts.where(F.col("count") >= min_count))
    )


def _explode_suffixes(basket_items: DataFrame) -> DataFrame:
    """Return each basket item as ``first``, with the non-empty suffix after it as ``items``."""
    items = F.sort_array(F.collect_list("first")).alias("items")
    baskets = materialized(basket_items.groupBy("basket", "count").agg(items))
    suffix = F.slice("items", F.col("place") + 2, F.size("items")).alias("items")
    exploded = baskets.select("*", F.posexplode("items").alias("place", "first"))
    with_suffix = exploded.where(F.col("place") + 1 < F.size("items"))
    return with_suffix.select("basket", "first", suffix, "count")


def _mine_itemsets_by_shard(
    df: DataFrame, min_count: int | None, max_size: int
) -> DataFrame:
    """Count the itemsets that start with a shard's item and reach its share of ``min_count``.

    If ``min_count`` is None, count the candidate itemsets instead, given as rows with a null count.
    """

    def mine_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_item, num_shards, _ = (value.as_py() for value in key)
        shard = pa.concat_batches(list(batches))
        suffixes = shard.drop_null()
        candidate_extensions = defaultdict(list)
        for *prefix, last_item in (
            shard["items"].filter(shard["count"].is_null()).to_pylist()
        ):
            candidate_extensions[tuple(prefix)].append(last_item)
        item_ids, all_codes = np.unique(
            suffixes["items"].flatten(), return_inverse=True
        )
        weights = suffixes["count"].to_numpy()

        def extend_prefix(
            prefix: tuple, codes: np.ndarray, row_ids: np.ndarray
        ) -> Iterator[tuple]:
            unique_codes, local_codes = np.unique(codes, return_inverse=True)
            counts = np.bincount(local_codes, weights[row_ids]).astype(np.int64)
            if min_count is None:
                keep_mask = np.isin(
                    item_ids[unique_codes], candidate_extensions.get(prefix, ())
                )
            else:
                keep_mask = counts * num_shards >= min_count
            yield prefix, item_ids[unique_codes[keep_mask]], counts[keep_mask]
            if len(prefix) + 1 < max_size and keep_mask.sum() > 1:
                codes = codes[keep_mask[local_codes]]
                row_ids = row_ids[keep_mask[local_codes]]
                row_ends = np.searchsorted(row_ids, row_ids, "right")
                order = np.argsort(codes, kind="stable")
                for positions in np.split(
                    order, np.flatnonzero(np.diff(codes[order])) + 1
                )[:-1]:
                    # Build the indices from just after each occurrence to the end of its suffix.
                    lengths = row_ends[positions] - positions - 1
                    indices = np.repeat(row_ends[positions] - lengths.cumsum(), lengths)
                    indices += np.arange(len(indices))
                    next_prefix = (*prefix, item_ids[codes[positions[0]]].item())
                    yield from extend_prefix(
                        next_prefix, codes[indices], row_ids[indices]
                    )

        results = extend_prefix(
            (first_item,),
            all_codes,
            suffixes["items"].value_parent_indices().to_numpy(),
        )
        for batch in batched(results if max_size > 1 else (), _PREFIXES_PER_BATCH):
            prefixes, extensions, counts = (
                pa.array(c, pa.list_(pa.int64())) for c in zip(*batch)
            )
            prefixes = prefixes.take(extensions.value_parent_indices())
            columns = [
                prefixes,
                extensions.values,
                counts.values,
                np.full(len(prefixes), num_shards),
            ]
            yield pa.record_batch(columns, ["prefix", "last", "count", "shards"])

    keys = ["first", "shards", "shard"]
    # A few large baskets take few bytes but are costly to mine, so prevent partition coalescing.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        df.select(*keys, "items", "count")
        .repartition(num_partitions, *keys)
        .groupBy(keys)
    )
    itemsets = shards.applyInArrow(
        mine_shard, "prefix array<long>, last long, count long, shards long"
    )
    return itemsets.select(
        F.array_append("prefix", F.col("last")).alias("items"), "count", "shards"
    )
