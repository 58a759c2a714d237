"""Replace PII with surrogates, using only built-in Spark functions.

Email and IP addresses, phone, card, account and social security numbers, keys and person names are
detected (:mod:`tallystar.llm.pii_patterns`) and replaced with keyed surrogates of the same kind,
format, script and gender (:mod:`tallystar.llm.surrogates`).

Each entity maps to one unique surrogate across the corpus, regardless of how it is written.
Surrogates never collide with entities in the corpus, except that known given names are permuted
among themselves. Once a name is detected in a text, its parts are replaced throughout that text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm import pii_patterns, surrogates
from tallystar.llm.tables import broadcast_if_small, stored, unique_column_name

MAX_ATTEMPTS = 48

_ENTITY_KEY = ["kind", "entity"]


def pseudonymize(
    docs: DataFrame, secret_key: str, count_as: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, preserving all rows and columns.

    Anyone with ``secret_key`` can test guesses of the original values, so protect it and any query
    plans or logs that contain it. ``count_as`` names a column to add or overwrite with the number
    of replacements.

    Null, empty and PII-free texts are left unchanged. Each row is processed individually, even if
    its ``doc_id`` is null or duplicated.
    """
    doc_mentions = stored(_find_mentions(docs))
    mentions = doc_mentions.select(
        "place", "names", F.posexplode("mentions").alias("at", "mention")
    )
    replacements = broadcast_if_small(
        _build_replacements(mentions.select("mention").distinct(), secret_key)
    )
    ordered_replacements = F.sort_array(F.collect_set(F.struct("at", "replacement")))[
        "replacement"
    ]
    edits = mentions.join(replacements, "mention").groupBy("place", "names")
    edits = broadcast_if_small(
        stored(edits.agg(F.array_join(ordered_replacements, "\n").alias("lines")))
    )

    edit = F.col(edit_col := unique_column_name(docs, "edit"))
    joined = docs.join(
        edits.select(F.struct("*").alias(edit_col)), _row_key() == edit["place"], "left"
    )
    segments = F.split("text", pii_patterns.build_mention_pattern(edit["names"]))
    row_replacements = F.split(edit["lines"], "\n")
    parts = F.zip_with(
        segments,
        row_replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    columns = {
        "text": F.when(edit.isNull(), F.col("text")).otherwise(F.array_join(parts, ""))
    }
    if count_as:
        columns[count_as] = F.zeroifnull(F.array_size(row_replacements)).cast("bigint")
    return joined.withColumns(columns).drop(edit_col)


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Add a ``surrogate`` column to a materialized table of distinct ``kind`` and ``entity``.

    A candidate is rejected if it collides with an entity, an assigned surrogate or the candidate of
    an entity that sorts earlier. Rejected entities are retried, with a looser format on later
    attempts. Raises ``RuntimeError`` if any remain unassigned after ``MAX_ATTEMPTS``.
    """
    kind, entity = map(F.col, _ENTITY_KEY)
    is_given_name = kind == pii_patterns.GIVEN_NAME
    given_name_surrogate = surrogates.pick_surrogate_given_name(
        entity, F.lit(secret_key)
    )
    assigned = [
        entities.where(is_given_name).withColumn("surrogate", given_name_surrogate)
    ]
    given_names = F.explode(
        F.split(F.lit(" ".join(pii_patterns.ALL_GIVEN_NAMES).lower()), " ")
    )
    reserved = entities.select(entity).union(
        entities.sparkSession.range(1).select(given_names)
    )
    pending = entities.where(~is_given_name)
    reserved = reserved.toDF("surrogate")
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed", _keyed_hash(secret_key, kind, entity, F.lit(str(attempt)))
        )
        candidate = surrogates.draw(kind, entity, F.col("seed"), attempt).alias(
            "surrogate"
        )
        candidates = seeded.select(F.struct(*_ENTITY_KEY).alias("claimant"), candidate)
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("surrogate")
        is_available = F.count("claimant") == F.count("*")
        accepted = by_surrogate.agg(
            F.when(is_available, F.min("claimant")).alias("winner")
        ).dropna()
        assigned.append(stored(accepted.select("winner.*", "surrogate")))
        if assigned[-1].count() == pending.count():
            return reduce(DataFrame.union, assigned)
        pending = stored(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        reserved = reserved.union(assigned[-1].select("surrogate"))
    raise RuntimeError(
        f"no free surrogate for {pending.count()} entities in {MAX_ATTEMPTS} draws"
    )


def _keyed_hash(secret_key: str, *parts: Column) -> Column:
    inner_hash = F.sha2(F.concat_ws("\n", F.lit(secret_key), *parts), 256)
    return F.sha2(F.concat(F.lit(secret_key), inner_hash), 256)


def _row_key() -> Column:
    """Build a join key: the id avoids skew on duplicate texts; the hash separates duplicate ids."""
    return F.concat_ws(" ", "doc_id", F.xxhash64("text"))


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return the row key (``place``), ``names`` and ordered ``mentions`` of each text with PII."""
    # Wrapping each search in explode stops the optimizer from re-evaluating it at every reference.
    names = F.explode(F.array(pii_patterns.extract_names(F.col("text")))).alias("names")
    mentions = F.regexp_extract_all(
        "text", pii_patterns.build_mention_pattern(F.col("names")), 0
    )
    doc_mentions = docs.select("doc_id", "text", names).select(
        _row_key().alias("place"),
        "names",
        F.explode(F.array(mentions)).alias("mentions"),
    )
    return doc_mentions.where(F.size("mentions") > 0)


def _build_replacements(mentions: DataFrame, secret_key: str) -> DataFrame:
    """Build a lookup table from each distinct ``mention`` to its ``replacement``."""
    kind, mention = F.col("kind"), F.col("mention")
    classified = mentions.withColumn("kind", pii_patterns.classify_mention(mention))
    classified = stored(
        classified.withColumn("entity", surrogates.normalize_mention(kind, mention))
    )
    assigned = assign_surrogates(
        stored(classified.select(_ENTITY_KEY).distinct()), secret_key
    )
    replacement = surrogates.apply_mention_format(
        kind, mention, F.col("surrogate")
    ).alias("replacement")
    return stored(classified.join(assigned, _ENTITY_KEY).select(mention, replacement))
