import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import queries
from tallystar.llm.repeated_passages import remove_repeats
from tallystar.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, read_table


def brute_force_deduplicate(rows, window):
    """Remove previously seen byte windows from each text. ``rows`` must be in corpus order."""
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_deduplicated(docs_df, **options):
    rows = remove_repeats(docs_df, **options).collect()
    return [
        (doc_id, size, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in rows
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b" * 40, b"ab" * 50, b"\0" * 70]), min_size=1
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    text = b"".join(parts)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), 16
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


def test_handles_edge_case_rows_and_matches_at_minimum_length(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    texts = [None, "", passage, f"<{passage[:99]}>", f"<{passage[50:150]}>"]
    texts += [passage[:60], passage[60:]]
    texts += [
        "a" * 100,
        "a" * 101,
        "xyz" * 30_000,
        "é" * 49 + "ü" * 60,
        "é" * 49 + "ü" * 9 + "ö",
    ]
    rows = [
        *enumerate(
            [*texts, long_text, long_text[70_000:] + long_text[:150], *[passage] * 50],
            start=-5,
        )
    ]
    rows.append((None, passage + " and more"))
    docs_df = documents(
        spark, [*rows[::-1], rows[2]], clashing=["turn", "bytes", "runs", "kept"]
    )
    expected = list(brute_force_deduplicate(rows, 100))
    assert_same_rows(collect_deduplicated(docs_df), [*expected, expected[2]])


@pytest.mark.parametrize("max_pieces", [2, 4096])
def test_splitting_skewed_anchors_does_not_change_result(spark, max_pieces):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 300))))
        for doc_id in range(80)
    ]
    actual = collect_deduplicated(
        documents(spark, rows), min_bytes=17, max_pieces=max_pieces
    )
    assert_same_rows(actual, list(brute_force_deduplicate(rows, 17)))


def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = generate_text(3, 50)
    actual = collect_deduplicated(
        documents(spark, [(1, f"({passage})"), (1, f"[{passage}]")])
    )
    assert sorted(len(kept_bytes) for *_, kept_bytes in actual) == [2, len(passage) + 2]


def test_empty_input_returns_no_rows(spark):
    assert collect_deduplicated(documents(spark, [])) == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_deduplicate(rows, 100)
    ]
    assert_same_rows(queries.repeated_passage_removal(spark, sample_dir), expected)
