"""Corpus preprocessing pipeline: filter, deduplicate, pseudonymize, mix and tokenize documents.

Each stage takes (spark, docs, sf_dir) and returns the documents for the next stage, preserving the
input columns. The final stage returns token ids instead of text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import bpe, mixing, near_duplicates, pii, queries, toxicity
from tallystar.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the labels in ``sf_dir``."""
    return toxicity.remove_toxic_documents(docs, queries.fit_lexicon(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return near_duplicates.remove_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present."""
    pseudonymized = pii.pseudonymize(docs, queries.get_pii_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match source weights that cycle through 1, 2 and 3."""
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, mixing.plan_mix(sizes, weights))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``, with a round-trip check."""
    encoded = bpe.encode(
        docs, queries.load_tokenizer(), keep=["doc_id", "source"], verify=True
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
