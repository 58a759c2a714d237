"""All insults and obfuscated spellings in this module are synthetic test data."""

import zlib

import pytest

from tallystar.llm import queries, toxicity
from tallystar.llm.lexicon import Matcher
from tests.llm.support import documents, generate_text
from tests.support import read_table

TERMS = ["idiot", "loser", "trash", "stupid*", "shut up"]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("You IDIOT!! idiot, loser###", {"idiot": 2, "loser": 1}),
        ("1d10t l0s3r 10ser", {"idiot": 1, "loser": 2}),
        ("іdіоt ΙDΙΟΤ ｉｄｉｏｔ id​iot", {"idiot": 4}),
        ("id!ot! tr@sh $tupid", {"idiot": 1, "trash": 1, "stupid*": 1}),
        ("@idiot trash$$$", {"idiot": 1, "trash": 1}),
        ("Stupidity. Shut \n up", {"stupid*": 1, "shut up": 1}),
        ("closer idiots trashy 10537", {}),
        ("The trash can is full, you trash", {"trash": 1}),
        ("", {}),
    ],
)
def test_matcher_detects_obfuscated_terms_and_skips_allowlisted_phrases(text, found):
    counts, _ = Matcher(TERMS, ["trash can"])(text)
    assert {TERMS[term_id]: count for term_id, count in counts.items()} == found


def test_edge_case_rows_are_scored_on_full_text_and_length(spark):
    rows = [
        (1, "you stupid idiot"),
        (2, "you stupid idiot " + generate_text(1, 5000)),
        (3, generate_text(2, 200_000) + " stupid idiot loser" * 2000),
        (4, None),
        (5, ""),
        (None, "take out the trash"),
        (6, "fine"),
        (6, "fine"),
    ]
    docs_df = documents(spark, rows, clashing=["score", "toxic", "found"])
    filtered_df = toxicity.remove_toxic_documents(docs_df, toxicity.ENGLISH_INSULTS)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        2,
        4,
        5,
        6,
        6,
    ]


def test_fit_learns_toxic_words_and_stems_but_not_cooccurring_words(spark):
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(300)]
    rows += [
        (doc_id, f"{generate_text(doc_id, 60)} zorbak{generate_text(-doc_id, 1)} grull")
        for doc_id in range(300, 340)
    ]
    rows += [
        (doc_id, f"{generate_text(0.5, 60)} zorbakish grull")
        for doc_id in range(340, 360)
    ]
    label_rows = [(doc_id, int(doc_id >= 300)) for doc_id, _ in rows] + [
        (None, 1),
        (5, None),
        (300, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    lexicon = toxicity.fit(
        documents(spark, [*rows, (1, None)], ["toxic", "word"]), labels_df
    )
    held_out_rows = [
        (1, f"{generate_text(999, 40)} zorbakest gru11"),
        (2, generate_text(0.5, 60)),
        (3, generate_text(998, 40)),
    ]
    filtered_df = toxicity.remove_toxic_documents(
        documents(spark, held_out_rows), lexicon
    )
    assert {row.doc_id for row in filtered_df.collect()} == {2, 3}


def test_empty_training_set_falls_back_to_seed_lexicon(spark):
    docs_df = documents(spark, [])
    labels_df = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.fit(docs_df, labels_df) == toxicity.ENGLISH_INSULTS
    assert (
        toxicity.remove_toxic_documents(docs_df, toxicity.Lexicon({})).collect() == []
    )


def test_query_precision_and_recall_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_table(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    flagged_ids = {row.doc_id for row in held_out_rows if row.predicted}
    toxic_ids = {row.doc_id for row in held_out_rows if labels[row.doc_id]}
    assert len(flagged_ids & toxic_ids) >= 0.98 * len(flagged_ids)
    # Allow for label noise: 5% of the sample's toxic labels are on junk text with no abusive words.
    assert len(flagged_ids & toxic_ids) >= 0.9 * len(toxic_ids)
