"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Each document gets a deterministic sampling hash. A source is repeated for as many full epochs as
its target allows, and documents whose hash is below its threshold are sampled once more. The
threshold comes from a histogram of word counts per hash bucket; only the bucket in which the budget
is exhausted is refined further. Mixes are nested: a larger budget never reduces a document's number
of copies.

A null source is treated as a separate source, and a null text has zero words. A row with a null id
is hashed on its text alone. Rows with the same id and text share a hash, so they are sampled
equally often. Documents are never truncated, and a source deviates from its target by at most half
the word count of the rows sharing one hash value.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.tables import broadcast_if_small, stored, unique_column_name
from tallystar.operators.joins import join_null_safe
from tallystar.operators.ordered import Ordered

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source``, ``size`` in words and hash (``draw``)."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast(
        "bigint"
    )
    return stored(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _sampling_hash().alias("draw")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, in code point order with nulls last."""
    sources = stored(
        sizes.select(F.isnull("source").alias("is_null"), "source").distinct()
    )
    numbered = Ordered.by(sources, "is_null", "source").number("place").rows
    weight_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and ``threshold``.

    The budget is ``budget_share`` of the total word count, allocated according to ``weights`` (one
    row per source). Sources without a weight get a target of zero. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select("source", F.col("weight").cast("double"))
    sources = stored(
        join_null_safe(totals, weights, ["source"], "left").fillna(0, ["weight"])
    )
    size = F.col("source_size")
    cap = F.col("source_size") * max_repeats
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, budget_share, cap), cap
    )
    epochs = F.zeroifnull(F.floor(F.try_divide(target, size)))
    targets = sources.select(
        "source", size, target.alias("target"), epochs.alias("epochs")
    )
    budgets = sources.select("source", (target - epochs * size).alias("budget"))
    plan = join_null_safe(
        targets, _compute_sampling_thresholds(sizes, budgets), ["source"], "left"
    )
    return stored(plan.withColumn("threshold", F.zeroifnull("threshold")))


def count_sampled_words(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document's ``size``, source size and target, and sampled words (``taken``)."""
    joined = join_null_safe(sizes, broadcast_if_small(plan), ["source"])
    sampled_words = F.col("size") * _copy_count(
        F.col("draw"), F.struct("epochs", "threshold")
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as ``plan`` samples it, preserving all columns."""
    quota_col = unique_column_name(docs, "quota")
    copy_col = unique_column_name(docs, "copy")
    quotas = broadcast_if_small(plan).select(
        F.struct("source", "epochs", "threshold").alias(quota_col)
    )
    joined = docs.join(quotas, F.col("source").eqNullSafe(F.col(quota_col)["source"]))
    copies = F.array_repeat(
        F.lit(True), _copy_count(_sampling_hash(), F.col(quota_col))
    )
    return joined.withColumn(copy_col, F.explode(copies)).drop(quota_col, copy_col)


def _sampling_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )


def _copy_count(sampling_hash: Column, quota: Column) -> Column:
    return (quota["epochs"] + (sampling_hash < quota["threshold"]).cast("int")).cast(
        "int"
    )


def _solve_words_per_weight(
    sources: DataFrame, budget_share: float, cap: Column
) -> float:
    """Solve for words per unit of weight, raising the rate until no more sources hit their cap."""
    rate, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * rate > cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            remaining_budget,
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).collect()[0]
        if capped_count <= prev_capped_count or not uncapped_weight:
            return rate
        rate = remaining_words / uncapped_weight
        prev_capped_count = capped_count


def _compute_sampling_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash threshold that brings each source's sampled words closest to its ``budget``."""
    pending = budgets.withColumn("bucket", F.lit(0))
    resolved = []
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket_docs = join_null_safe(
            sizes, broadcast_if_small(pending), ["source"]
        ).where(F.shiftright("draw", shift + _BUCKET_BITS) == F.col("bucket"))
        boundary = stored(_find_boundary_buckets(bucket_docs, shift))
        threshold = F.col("lowest") + (2 * F.col("budget") >= F.col("words")).cast(
            "int"
        )
        has_single_hash = F.col("lowest") == F.col("highest")
        resolved.append(
            boundary.where(has_single_hash).select(
                "source", threshold.alias("threshold")
            )
        )
        pending = boundary.where(~has_single_hash).select("source", "budget", "bucket")
        if not pending.count():
            break
    return reduce(DataFrame.union, resolved)


def _find_boundary_buckets(sizes: DataFrame, shift: int) -> DataFrame:
    """Return the bucket that exhausts each source's budget, with the budget remaining for it."""
    histogram = sizes.groupBy(
        "source", "budget", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("words")
    bucket_budgets = histogram.withColumn("budget", F.col("budget") - preceding_words)
    return bucket_budgets.where(
        (F.col("budget") > 0) & (F.col("budget") <= F.col("words"))
    )
