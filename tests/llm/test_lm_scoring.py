import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import lm_scoring, queries
from tallystar.llm.lattice import Lattice, PieceTrie
from tests.llm.support import documents, generate_text, tokenize
from tests.support import read_table

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" bab"]
PIECE_PROBABILITIES = np.array([0.2, 0.1, 0.15, 0.05, 0.2, 0.1, 0.15, 0.05])


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lm_scoring.Vocabulary.from_sentencepiece(path)


def enumerate_segmentations(text, piece_ids):
    if not text:
        yield []
    for size in range(1, len(text) + 1):
        if text[:size] in piece_ids:
            for rest in enumerate_segmentations(text[size:], piece_ids):
                yield [piece_ids[text[:size]], *rest]


def train_reference_model(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_text(text):
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            pytest.approx(score),
        )

    return counts.total(), score_text


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words, start=1):
        paths = list(
            enumerate_segmentations(
                f" {word}".encode(), {p: n for n, p in enumerate(PIECES)}
            )
        )
        likelihoods.append(sum(PIECE_PROBABILITIES[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * PIECE_PROBABILITIES[path].prod() / likelihoods[-1],
            )
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    assert np.allclose(
        lattice.likelihoods(np.log(PIECE_PROBABILITIES)), np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_counts(np.log(PIECE_PROBABILITIES), np.arange(len(words)) + 1),
        expected_counts,
    )


def test_edge_case_scores_do_not_depend_on_common_word_limit(spark, vocabulary):
    train_rows = [
        (1, "The cat sat"),
        (2, "the\tÉTÉ  cat"),
        (2, "the\tÉTÉ  cat"),
        (None, None),
    ]
    texts = [
        "",
        " \n",
        "THE dog",
        "ÉtÉ 🙂",
        "x" * 20_000,
        "sat " * 300_000 + generate_text(1, 500),
    ]
    rows = [*train_rows, *enumerate(texts, start=10)]
    conflicting_columns = ["word", "count", "row", "score", "rare"]
    model = lm_scoring.fit(
        documents(spark, train_rows, conflicting_columns), vocabulary
    )
    train_tokens, score_text = train_reference_model(text for _, text in train_rows)
    pieces = model.vocabulary.pieces
    probs = np.exp(model.vocabulary.scores)
    piece_ids = {p: n for n, p in enumerate(pieces)}
    end_prob = math.exp(model.vocabulary.end_score)
    assert model.tokens == train_tokens and probs.sum() + end_prob == pytest.approx(1)

    for common_words in (1, 100):
        scored_rows = lm_scoring.score(
            documents(spark, rows, conflicting_columns), model, common_words
        ).collect()
        assert len(scored_rows) == len(rows)
        for row in scored_rows:
            text = dict(rows)[row.doc_id] or ""
            assert (row.n_tokens, row.n_known, row.base_score) == score_text(text)
            assert -math.inf < row.score < 0
            if len(text) < 100:
                paths_per_word = (
                    enumerate_segmentations(f" {word}".encode(), piece_ids)
                    for word in tokenize(text)
                )
                likelihood = math.prod(
                    sum(probs[path].prod() for path in paths)
                    for paths in paths_per_word
                )
                assert row.score == pytest.approx(math.log10(likelihood * end_prob))


def test_empty_training_set_falls_back_to_vocabulary_scores(spark, vocabulary):
    model = lm_scoring.fit(documents(spark, []), vocabulary)
    assert np.allclose(model.vocabulary.scores, vocabulary.scores)
    assert lm_scoring.score(documents(spark, []), model).collect() == []
    docs_df = documents(spark, [(1, "the house is red"), (2, "hte shuoe si dre")])
    plain, scrambled = sorted(lm_scoring.score(docs_df, model).collect())
    assert plain[1:4] == (5, 0, 0.0) and plain.score > scrambled.score


def test_query_fits_on_training_split_only(spark, sample_dir, vocabulary):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(sample_dir, "documents")}
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    train_tokens, score_text = train_reference_model(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    scored_rows = queries.document_likelihoods(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            train_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == score_text(
            texts[row.doc_id]
        )

    held_out_df = documents(spark, [(doc_id, texts[doc_id]) for doc_id in held_out_ids])
    unadapted_df = lm_scoring.score(
        held_out_df, lm_scoring.fit(held_out_df, vocabulary, adaptations=0)
    )
    adapted_score = sum(row.score for row in scored_rows if row.held_out)
    assert adapted_score > 0.8 * sum(row.score for row in unadapted_df.collect())
