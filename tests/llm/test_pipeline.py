"""The insults and the email address in this module are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallystar.llm import bpe, queries
from tallystar.llm.tables import stored
from tests.llm.support import (
    make_document_table,
    documents,
    replace_random_words,
    generate_text,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(folder, rows):
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    pq.write_table(LABELS_SCHEMA.empty_table(), folder / "labels.parquet")
    return str(folder)


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    base_text = generate_text(1, 200)
    rows = [
        (doc_id, generate_text(doc_id, 50), "a" if doc_id < 140 else "b")
        for doc_id in range(100, 160)
    ]
    rows += [
        (1, "you stupid worthless idiot", "b"),
        (2, base_text, "b"),
        (3, replace_random_words(base_text, 1, 1), "b"),
    ]
    rows += [(4, "write to ada@example.org", "b")] * 2
    rows += [
        (5, None, "b"),
        (6, "", None),
        (None, "no id", "b"),
        (7, "long " * 50_000, "a"),
    ]
    data_dir = write_corpus(tmp_path, [])
    docs_df = documents(
        spark, rows, clashing=["score", "kept", "edit", "quota", "token_ids"]
    )

    *preprocessing_stages, (_, encode) = corpus_pipeline.STAGES
    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in preprocessing_stages:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert [id_counts[0] - id_counts[1], id_counts[1] - id_counts[2], id_counts[3]] == [
        {1: 1},
        {3: 1, 4: 1},
        id_counts[2],
    ]
    assert id_counts[4][2] == id_counts[4][4] == 3

    decoded = bpe.decode(
        encode(spark, docs_df, data_dir), queries.load_tokenizer()
    ).collect()
    expected = Counter(
        (row.doc_id, (row.text or "").encode()) for row in docs_df.collect()
    )
    assert Counter((doc_id, bytes(text)) for doc_id, text in decoded) == expected
    assert (
        dict(decoded)[4].startswith(b"write to ")
        and b"ada@example" not in dict(decoded)[4]
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "source", "token_ids", "n_tokens"]
        and result_df.isEmpty()
    )
