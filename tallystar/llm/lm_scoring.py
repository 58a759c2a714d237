"""Score documents by their likelihood, marginalized over all subword segmentations.

The unigram model draws pieces independently from an existing vocabulary until it draws the
end-of-sequence (EOS) token. Pieces never cross word boundaries, so a document's lattice is the
concatenation of its word lattices, and the forward algorithm runs once per distinct word in a batch
(see :mod:`tallystar.llm.lattice`). The vocabulary is fixed, but its scores can be adapted to a
corpus. A smoothed word-frequency model serves as a baseline.

Words are split on ASCII whitespace, and A-Z are lowercased. Null or empty text is scored as EOS
alone. Every row is counted and scored separately, even if its id is null or duplicated. With no
training rows, the vocabulary's original scores are used. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallystar.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    tokenize_lowercase,
    lengths_to_offsets,
    slice_by_weight,
)
from tallystar.llm.lattice import WORD_START, Lattice, PieceTrie
from tallystar.llm.tables import stored, text_or_empty

_BATCH_BYTES = 4 * 2**20
_LATTICE_BYTES = 2**15
_SMOOTHING = 0.5
_PRIOR_PIECES = 10_000
_COMMON_WORD_BYTES = 32
_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, score double, n_known bigint, gain double, rare array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces, including every single byte, with log-probabilities for each piece and EOS."""

    pieces: list[bytes]
    scores: np.ndarray
    end_score: float

    @classmethod
    def from_sentencepiece(
        cls, path: str, eos_probability: float = 1e-3
    ) -> "Vocabulary":
        """Load a SentencePiece model. If its scores are ranks, convert them using Zipf's law."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(piece_ids), np.float64)
        if (scores == np.round(scores)).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            p.replace("▁", WORD_START.decode()).encode()
            for p in model.id_to_piece(piece_ids)
        )
        score_by_piece = {bytes([byte]): scores.min() for byte in range(256)} | dict(
            zip(pieces, scores)
        )
        scores = np.array(list(score_by_piece.values()))
        scores += math.log1p(-eos_probability) - np.logaddexp.reduce(scores)
        return cls(list(score_by_piece), scores, math.log(eos_probability))


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and a materialized table of every training ``word`` with its ``count``."""

    vocabulary: Vocabulary
    words: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit(docs: DataFrame, vocabulary: Vocabulary, adaptations: int = 2) -> LanguageModel:
    """Count the words in ``docs`` and adapt the vocabulary scores with ``adaptations`` EM steps."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            unique_words, word_indices, _ = tokenize_lowercase(batch["text"])
            yield pa.record_batch(
                {"word": unique_words, "count": np.bincount(word_indices)}
            )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_words, "word string, count bigint"
    )
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_unique_words, n_words = word_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).collect()[0]
    n_docs = docs.count()
    for _ in range(adaptations):
        vocabulary = _adapt_vocabulary(vocabulary, word_counts, n_docs)
    n_tokens = n_words + n_docs
    n_unique_tokens = n_unique_words + bool(n_docs)
    return LanguageModel(vocabulary, word_counts, n_docs, n_tokens, n_unique_tokens)


def score(
    docs: DataFrame, model: LanguageModel, max_common_words: int = 2**18
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Tokens are the words plus EOS, and are known if seen in training. Both scores are log10
    probabilities. Counts for up to ``max_common_words`` frequent words are sent to every task. Only
    the remaining words are joined to their counts, so the join is small and has no hot keys.
    """
    short_words = model.words.where(F.octet_length("word") <= _COMMON_WORD_BYTES)
    # Requiring a minimum share of all tokens bounds the number of words to sort.
    frequent_words = short_words.where(
        F.col("count") * (32 * max_common_words) >= model.tokens
    )
    common_counts = (
        frequent_words.orderBy(F.desc("count"), "word")
        .limit(max_common_words)
        .toArrow()
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    partial_scores = _compute_partial_scores(texts, model.vocabulary, common_counts)
    partial_scores = stored(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_stats = partial_scores.select("row", F.explode("rare").alias("word")).join(
        model.words, "word"
    )
    rare_stats = rare_stats.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(1 + F.col("count") / _SMOOTHING)).alias("rare_gain"),
    )
    unseen_score = -math.log10(model.tokens / _SMOOTHING + model.distinct_tokens + 1)
    gain = (
        F.col("gain")
        + F.zeroifnull("rare_gain")
        + float(_score_gain_over_unseen(model.documents))
    )
    n_known = F.col("n_known") + F.zeroifnull("rare_known") + int(model.documents > 0)
    return partial_scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (F.col("n_tokens") * unseen_score + gain).alias("base_score"),
        "score",
    )


def _score_gain_over_unseen(counts):
    """Return how much each token's baseline score exceeds that of an unseen token."""
    return np.log10(1 + counts / _SMOOTHING)


def _adapt_vocabulary(
    vocabulary: Vocabulary, word_counts: DataFrame, n_docs: int
) -> Vocabulary:
    trie = PieceTrie(vocabulary.pieces)
    scores = vocabulary.scores

    def compute_expected_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(scores))
        for batch in split_batches_by_bytes(batches, "word", _LATTICE_BYTES):
            counts += Lattice(batch["word"], trie).expected_counts(
                scores, batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "piece bigint, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = _PRIOR_PIECES * np.exp(np.append(scores, vocabulary.end_score))
    piece_counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    piece_counts[-1] += n_docs
    adapted_scores = np.log(piece_counts / piece_counts.sum())
    return replace(
        vocabulary, scores=adapted_scores[:-1], end_score=float(adapted_scores[-1])
    )


def _compute_word_likelihoods(
    words: pa.Array, trie: PieceTrie, scores: np.ndarray
) -> np.ndarray:
    likelihoods = np.empty(len(words))
    for chunk in slice_by_weight(pc.binary_length(words).to_numpy(), _LATTICE_BYTES):
        likelihoods[chunk] = Lattice(words[chunk], trie).likelihoods(scores)
    return likelihoods


def _compute_partial_scores(
    texts: DataFrame, vocabulary: Vocabulary, common_counts: pa.Table
) -> DataFrame:
    trie = PieceTrie(vocabulary.pieces)
    scores = vocabulary.scores
    eos_score = vocabulary.end_score
    common_words = common_counts["word"].combine_chunks()
    # The last element of each array is a placeholder for rare words, which get index -1.
    common_gains = _score_gain_over_unseen(
        np.append(common_counts["count"].to_numpy(), 0)
    )
    common_likelihoods = np.append(
        _compute_word_likelihoods(common_words, trie, scores), 0
    )

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            unique_words, word_indices, offsets = tokenize_lowercase(batch["text"])
            common_ids = (
                pc.index_in(unique_words, common_words).fill_null(-1).to_numpy()
            )
            likelihoods = common_likelihoods[common_ids]
            likelihoods[common_ids < 0] = _compute_word_likelihoods(
                unique_words.filter(common_ids < 0), trie, scores
            )
            is_rare = (common_ids < 0)[word_indices]
            doc_lengths = np.diff(offsets)
            row_indices = np.repeat(np.arange(len(batch)), doc_lengths)
            rare_offsets = lengths_to_offsets(is_rare)[offsets]
            doc_likelihoods = (
                np.bincount(row_indices, likelihoods[word_indices], len(batch))
                + eos_score
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": doc_lengths + 1,
                    "score": doc_likelihoods / math.log(10),
                    "n_known": doc_lengths - np.diff(rare_offsets),
                    "gain": np.bincount(
                        row_indices, common_gains[common_ids][word_indices], len(batch)
                    )
                    + 0.0,
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, unique_words.take(word_indices[is_rare])
                    ),
                }
            )

    return texts.mapInArrow(score_batches, _PARTIAL_SCORES_SCHEMA)
