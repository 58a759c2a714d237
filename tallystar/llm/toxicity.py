"""Toxicity scoring with a weighted lexicon that is extended and fitted on labelled documents.

A term's feature value is the square root of its relative frequency in the text, so one insult
affects a short text far more than a long one. The score is the sigmoid of the weighted feature sum.
Scoring reads only the full text of each row and requires no shuffle.

Every row gets a score; null or empty text scores the same as text with no matches. Labels with a
null id or value are ignored, and an id with conflicting labels is treated as toxic. Without labels,
the initial lexicon is used unchanged.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.lexicon import TextNormalizer, Matcher
from tallystar.llm.tables import bounded_sample, apply_text_udf, stored

THRESHOLD = 0.7

# Common English insults, and phrases in which they are harmless.
_INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless"
).split()
_HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "keep it simple stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
    "trash collect*",
)

_ADDED_WORDS = 25
_STEM_LENGTHS = range(4, 9)
# Minimum toxic-to-clean frequency ratio and minimum log-likelihood ratio for a new term.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 12, 8.0
_PULL_ON_WEIGHTS = 1e-3
_PULL_ON_BIAS = 0.5
_FITTING_STEPS = 1500


@dataclass(frozen=True)
class Lexicon:
    """Terms and their weights. See :class:`~tallystar.llm.lexicon.Matcher` for the matching rules."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


ENGLISH_INSULTS = Lexicon(dict.fromkeys(_INSULTS, 30.0), _HARMLESS_PHRASES)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    initial_lexicon: Lexicon = ENGLISH_INSULTS,
    max_examples: int = 20_000,
    max_new_terms: int = 4096,
) -> Lexicon:
    """Fit a lexicon on a sample of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``).

    Words and stems that distinguish the toxic examples, in any language, are added to
    ``initial_lexicon``. All weights are then fitted jointly, so a term that merely co-occurs with
    others gets a near-zero weight.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = F.broadcast(bounded_sample(labels, max_examples, "doc_id"))
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = stored(
        labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    initial_lexicon = replace(
        initial_lexicon,
        weights={
            **_select_discriminative_terms(examples, max_new_terms),
            **initial_lexicon.weights,
        },
    )
    features = apply_text_udf(
        _build_term_scorer(initial_lexicon),
        "array<struct<term: int, strength: double>>",
    )
    training_data = examples.select(
        "doc_id", "toxic", features.alias("found")
    ).toArrow()
    return (
        _fit_weights(initial_lexicon, training_data.sort_by("doc_id"))
        if len(training_data)
        else initial_lexicon
    )


def score(lexicon: Lexicon) -> Column:
    """Score the toxicity of each row's ``text`` from 0 to 1."""
    score_terms = _build_term_scorer(lexicon)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias

    def score_text(text: str) -> float:
        return _sigmoid(
            bias + sum(weights[term_id] * value for term_id, value in score_terms(text))
        )

    return apply_text_udf(score_text, "double")


def remove_toxic_documents(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return docs.where(score(lexicon) < threshold)


def _sigmoid(logit):
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _build_term_scorer(lexicon: Lexicon) -> Callable[[str], list[tuple[int, float]]]:
    matcher = Matcher(list(lexicon.weights), lexicon.exceptions)

    def score_terms(text: str) -> list[tuple[int, float]]:
        term_counts, n_words = matcher(text)
        return [
            (term_id, math.sqrt(n / (n_words + _ADDED_WORDS)))
            for term_id, n in term_counts.items()
        ]

    return score_terms


def _select_discriminative_terms(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return the words and stems that are far more frequent in toxic examples, each with weight 0."""
    totals = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    toxic = F.col("toxic")
    clean = F.col("clean")
    word = F.col("word")
    distinct_words = F.array_distinct(
        F.split(F.trim(apply_text_udf(TextNormalizer(), "string")), " ")
    )
    class_indicators = toxic.cast("int"), (~toxic).cast("int").alias("clean")
    occurrences = examples.select(
        F.explode(distinct_words).alias("word"), *class_indicators
    )
    word_counts = stored(occurrences.where(word != "").groupBy("word").agg(*totals))
    total_toxic, total_clean = word_counts.agg(*totals).collect()[0]
    if not (total_toxic and total_clean):
        return {}

    stems = [
        F.when(F.length(word) >= n, F.concat(word[1:n], F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms = word_counts.select(
        F.explode(F.array(word, *stems)).alias("term"), toxic, clean
    ).dropna()
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / total / pooled_rate))
        for count, total in ((toxic, total_toxic), (clean, total_clean))
    )
    is_overrepresented = toxic / total_toxic >= _MIN_RATE_RATIO * clean / total_clean
    candidates = (
        terms.groupBy("term")
        .agg(*totals)
        .where(is_overrepresented & (log_likelihood_ratio >= _MIN_EVIDENCE))
    )
    top_terms = candidates.orderBy(log_likelihood_ratio.desc(), "term").limit(limit)
    return {row.term: 0.0 for row in top_terms.collect()}


def _fit_weights(initial_lexicon: Lexicon, examples: pa.Table) -> Lexicon:
    """Fit a logistic regression by Nesterov accelerated gradient descent.

    Term weights are constrained to be non-negative and L2-regularized towards ``initial_lexicon``.
    """
    labels = examples["toxic"].to_numpy()
    features = examples["found"].combine_chunks()
    term_ids, values = (field.to_numpy() for field in features.flatten().flatten())
    # Model the bias as an extra term that is present in every example.
    rows = np.append(features.value_parent_indices(), np.arange(len(labels)))
    term_ids = np.append(term_ids, np.full(len(labels), len(initial_lexicon.weights)))
    values = np.append(values, np.ones(len(labels)))
    prior = np.array([*initial_lexicon.weights.values(), initial_lexicon.bias])
    l2_penalty = np.append(
        np.full(len(initial_lexicon.weights), _PULL_ON_WEIGHTS), _PULL_ON_BIAS
    )
    lower_bounds = np.append(np.zeros(len(initial_lexicon.weights)), -np.inf)

    def sum_by_term(per_example: np.ndarray) -> np.ndarray:
        return np.bincount(term_ids, values * per_example[rows], len(prior))

    curvature = sum_by_term(np.bincount(rows, values)) / 4 + l2_penalty
    weights = lookahead = prior
    for step in range(_FITTING_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[term_ids])) - labels
        new_weights = np.maximum(
            lookahead
            - (sum_by_term(errors) + l2_penalty * (lookahead - prior)) / curvature,
            lower_bounds,
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    *term_weights, bias = weights.tolist()
    positive_weights = {
        term: weight
        for term, weight in zip(initial_lexicon.weights, term_weights)
        if weight > 0
    }
    return Lexicon(positive_weights, initial_lexicon.exceptions, bias)
