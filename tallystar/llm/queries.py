"""Queries that run each corpus operator on a full table, as functions of (spark, data_dir).

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import (
    bpe,
    embedding_duplicates,
    html_extraction,
    lm_scoring,
    mixing,
    near_duplicates,
    pii,
    repeated_passages,
    toxicity,
)
from tallystar.llm.permutation_index import PermutationIndex

PII_KEY_SETTING = "spark.tallystar.pii.secret"
SOURCE_WEIGHTS = (1, 2, 3)

_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual byte-level BPE tokenizer."""
    return bpe.Tokenizer.from_file(_get_vocabulary_path(tokenizer_dir, _RANK_FILE))


def get_pii_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public, so only use it for trials."""
    return spark.conf.get(PII_KEY_SETTING, "trial key")


def fit_lexicon(docs: DataFrame, data_dir: str) -> toxicity.Lexicon:
    """Fit a toxicity lexicon on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit(docs, labels.where(~_is_held_out(3)))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each id divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.where(F.col("vec_id") % query_stride == 0)
    return PermutationIndex.build(embeddings).search(query_vectors, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity.score(fit_lexicon(docs, data_dir))
    scored = docs.select("doc_id", _is_held_out(3), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under language models trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = lm_scoring.Vocabulary.from_sentencepiece(
        _get_vocabulary_path(tokenizer_dir, _PIECE_FILE)
    )
    model = lm_scoring.fit(docs.where(~_is_held_out(5)), vocabulary)
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return lm_scoring.score(docs, model).select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages labelled by their article markup."""
    pages = read_table(spark, data_dir, "pages")
    labelled = html_extraction.label_by_markup(html_extraction.sample_pages(pages))
    texts = html_extraction.extract(pages, html_extraction.fit(labelled))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal statistics for each document."""
    cleaned = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymize(docs, get_pii_key(spark), count_as="n_replaced")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=3, similarity=0.85)
    return near_duplicates.find_groups(read_table(spark, data_dir, "documents"), config)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_tokenizer(tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and duplicate group at a cosine similarity threshold of 0.95."""
    return embedding_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2 and 3."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.count_sampled_words(sizes, plan)


def _is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` folds as held out, by a hash of ``doc_id``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def _get_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
