import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import bpe, queries
from tests.llm.support import documents, generate_text
from tests.support import get_executed_plan, read_table

EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's  two\n\n spaces \t\r\n",
    "<|endoftext|>",
    "naïve Привет 世界 🙂🙂 \x00\x1c\x85\xa0  ٣٤٥",
    "a" * 5001,
    " " * 3000 + "x",
    "-=" * 2000,
    generate_text(1, 3000).replace(" ", ""),
    generate_text(2, 60_000),
]


def make_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids():
    vocab_bytes = Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    ).read_bytes()
    pairs = map(bytes.split, vocab_bytes.splitlines())
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in pairs}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=150), min_size=1, max_size=4),
    st.sampled_from([1, 2, 8, 200]),
)
def test_divide_and_conquer_matches_standard_bpe_for_any_ranks(
    tokens, texts, leaf_bytes
):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token_bytes: rank for rank, token_bytes in enumerate(vocabulary)}
    texts = [*texts, texts[0] * 9]
    actual = bpe.Tokenizer(ranks, leaf_bytes=leaf_bytes).encode(pa.array(texts))
    assert actual.to_pylist() == [
        make_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts
    ]


@settings(deadline=None)
@given(
    texts=st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])), min_size=1)
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, expected_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, None),
        (None, "no id"),
        (51, "twice"),
        (51, "twice"),
    ]
    docs = documents(spark, rows, clashing=["token_ids", "decoded"])
    encoded = bpe.encode(docs, tokenizer, verify=True)
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(
        ((doc_id, expected_ids(text or "")) for doc_id, text in rows), key=str
    )
    decoded = bpe.decode(encoded, tokenizer)
    assert dict(decoded.collect()) == {
        doc_id: (text or "").encode() for doc_id, text in rows
    }
    assert "hashpartitioning" not in get_executed_plan(decoded)


def test_empty_table_and_null_token_list_return_empty_output(spark, tokenizer):
    assert bpe.round_trip(documents(spark, []), tokenizer).collect() == []
    null_ids_df = spark.createDataFrame(
        [(1, None)], "doc_id bigint, token_ids array<int>"
    )
    assert bpe.decode(null_ids_df, tokenizer).collect() == [(1, b"")]


@pytest.mark.parametrize("bad_id", [None, -1, 50256])
def test_decode_raises_on_invalid_token_id(tokenizer, bad_id):
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([[5, bad_id]], pa.list_(pa.int32())))


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir, expected_ids):
    actual = {
        row[0]: row[1:] for row in queries.token_round_trip(spark, sample_dir).collect()
    }
    for doc in read_table(sample_dir, "documents"):
        ids = expected_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert actual.pop(doc["doc_id"]) == (len(ids), *digests)
    assert not actual
