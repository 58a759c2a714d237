"""Find strings at edit distance 1 without pairwise comparisons.

Two distinct strings differ by one substitution, insertion or deletion if and only if both match a
pattern ``prefix?suffix``, where the wildcard ``?`` matches zero or one character. All strings that
match a pattern are therefore connected, and grouping by pattern finds every such connection.

A string of n characters matches 2n + 1 patterns. Blocking avoids generating most of them: the string
is first keyed with a whole block of about sqrt(n) characters masked, and a block is expanded into
per-character patterns only if another string shares its blocking key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.components import build_group_edges
from tallystar.operators.joins import join_summary
from tallystar.sources.scratch import checkpointed


def build_one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges between ``node_col`` ids that connect all distinct strings at edit distance 1."""
    blocks = checkpointed(_build_blocking_keys(df, node_col, text_col))
    shared_keys = blocks.groupBy("surroundings").count().where(F.col("count") > 1)
    candidates = checkpointed(
        join_summary(blocks, shared_keys, ["surroundings"], "left_semi")
    )

    block = F.col("block")
    wildcard_pos = F.col("gap")
    extra = F.col("extra")
    positions = F.sequence(F.lit(0), F.length(block) + extra - 1)
    remainder = F.concat(
        F.left(block, wildcard_pos), F.substr(block, wildcard_pos + 2 - extra)
    )
    patterns = candidates.withColumn("gap", F.explode(positions)).withColumn(
        "rest", remainder
    )
    return build_group_edges(patterns, ["surroundings", "gap", "rest"], node_col)


def _build_blocking_keys(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Split each string into blocks, keyed by a hash of the surrounding prefix and suffix.

    Blocks are generated for patterns of the string's own length (``extra`` 0) and for patterns one
    character longer (``extra`` 1), in which case the masked block is one character shorter.
    """
    length, start = F.col("length"), F.col("start")
    block_size = F.ceil(F.sqrt(length)).cast("int")
    end = F.least(start + block_size, length)
    prefix = F.left(text_col, start)
    suffix = F.right(text_col, length - end)
    return (
        df.withColumn("extra", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("length", F.length(text_col) + F.col("extra"))
        .where(length > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, block_size)))
        .select(
            node_col,
            "extra",
            F.unhex(F.sha2(F.concat_ws(":", length, start, prefix, suffix), 256)).alias(
                "surroundings"
            ),
            F.substr(text_col, start + 1, end - start - F.col("extra")).alias("block"),
        )
    )
