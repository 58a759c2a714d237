"""Builders for small test corpora and reference implementations of the operators."""

import random
import re
import string

import numpy as np
import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def make_document_table(rows):
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark, rows, clashing=()):
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)), clashing
    )


def embeddings(spark, rows, clashing=()):
    records = [
        {"vec_id": vec_id, "embedding": v if v is None else list(v)}
        for vec_id, v in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, EMBEDDINGS_SCHEMA)),
        clashing,
    )


def with_conflicting_columns(df, col_names):
    """Repartition the DataFrame and add a dummy column per name to test for name collisions."""
    return df.repartition(3).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in col_names)
    )


def generate_text(seed, num_words):
    """Generate random text whose word sequences are unique to the seed."""
    rng = random.Random(seed)
    letters = (
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))
        for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def tokenize(text):
    return [
        word.decode() for word in re.findall(rb"\S+", (text or "").encode().lower())
    ]


def connected_component_labels(ids, edges):
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def round_to_float32(vectors):
    """Round vectors to their float32 storage precision and return them as float64."""
    return np.asarray(vectors, np.float32).astype(np.float64)
