"""Exact substring deduplication using blockwise suffix arrays.

A window is the first ``min_bytes`` of a suffix. Suffixes are partitioned by their window's anchor,
so identical windows end up in the same block. Each block's suffix array identifies the first
occurrence of every window, and all other occurrences are duplicates.

1. If an anchor occurs once in the corpus, its windows are unique and their bytes are not shuffled.
2. The remaining windows are shuffled as text chunks, one per run of windows sharing an anchor.
   Whole segments and then their chunks are deduplicated, keeping the earliest, so copies are cheap.
3. If an anchor has too many distinct chunks, as with boilerplate, they are split again using longer
   anchors, up to the full window. This bounds the block size.
4. Blocks are sorted one bucket at a time (see :mod:`tallystar.llm.suffix_sort`).

Hashes only select candidates for comparison; bytes are never removed on a hash match alone.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.anchors import WINDOWS_PER_BATCH, iter_anchor_runs
from tallystar.llm.arrays import (
    Batches,
    to_binary_array,
    run_start_mask,
    split_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    rebatch_by_key,
)
from tallystar.llm.suffix_sort import WORD_BYTES, SuffixSorter
from tallystar.llm.tables import broadcast_if_small, stored

# Identifies and orders documents. A run of windows is packed into one integer: start << 32 | length.
_DOCUMENT_KEY = ["turn", "variant"]
_LOW_32_BITS_MASK = 2**32 - 1
_RUNS_SCHEMA = "turn bigint, variant bigint, run bigint"
_SEGMENTS_SCHEMA = "turn bigint, variant bigint, start bigint, bytes binary"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_BLOCK_BYTES = 2**19


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_pieces: int = 4096
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes``-long substring that also starts earlier.

    Earlier means in a lower ``doc_id`` or at a lower offset in the same text. Substrings are matched
    against the original input, may overlap, and never cross documents. An anchor with more than
    ``max_pieces`` chunks is split.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, and
    the remaining bytes as ``kept``, which may be cut mid-character. Null text is treated as empty,
    and null ids sort last. Duplicate rows count as one document and get the same result. Different
    texts with the same id are ordered by hash. Other columns are ignored.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    width, *fallback_widths = min_bytes * 3 // 10, min_bytes * 3 // 4, min_bytes
    texts = _with_document_key(docs)
    unique_runs = stored(
        _collect_runs_by_document(_find_unique_anchor_runs(texts, min_bytes, width))
    )
    find_candidates = partial(_segments_outside_runs, window=min_bytes)
    candidates = texts.join(unique_runs, _DOCUMENT_KEY, "left").mapInArrow(
        find_candidates, _SEGMENTS_SCHEMA
    )
    candidates = _deduplicate_chunks(
        candidates.withColumn("anchor", F.xxhash64("bytes"))
    )
    chunks = _split_into_chunks(candidates, min_bytes, width)
    chunks = _split_skewed_anchors(chunks, min_bytes, fallback_widths, max_pieces)
    blocks = chunks.repartition("anchor").sortWithinPartitions("anchor")
    first_occurrences = blocks.mapInArrow(
        partial(_find_first_occurrences, window=min_bytes), _RUNS_SCHEMA
    )
    retained_runs = unique_runs.union(
        stored(_collect_runs_by_document(first_occurrences))
    ).groupBy(_DOCUMENT_KEY)
    texts_with_runs = texts.join(
        retained_runs.agg(F.flatten(F.collect_list("runs")).alias("runs")),
        _DOCUMENT_KEY,
        "left",
    )
    return texts_with_runs.mapInArrow(
        partial(_remove_outside_runs, window=min_bytes), _RESULT_SCHEMA
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("bigint")
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes")
    texts = docs.select(
        doc_id, F.coalesce(doc_id, F.lit(2**63 - 1)).alias("turn"), text_bytes
    )
    # If ids are unique, use a constant to avoid shuffling eight incompressible bytes per row.
    n_duplicate_ids = texts.groupBy("turn").count().where(F.col("count") > 1).count()
    variant = F.xxhash64("bytes") if n_duplicate_ids else F.col("turn") * 0
    return texts.withColumn("variant", variant)


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    return (
        runs.repartition(*_DOCUMENT_KEY)
        .groupBy(_DOCUMENT_KEY)
        .agg(F.collect_list("run").alias("runs"))
    )


def _find_unique_anchor_runs(texts: DataFrame, window: int, width: int) -> DataFrame:
    def extract_anchor_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", WINDOWS_PER_BATCH):
            for runs in iter_anchor_runs(
                *to_byte_buffer(batch["bytes"]), window, width
            ):
                key_columns = batch.select(_DOCUMENT_KEY).take(runs.texts).columns
                columns = [*key_columns, runs.starts << 32 | runs.lengths, runs.anchors]
                yield pa.record_batch(columns, [*_DOCUMENT_KEY, "run", "anchor"])

    runs = texts.select(*_DOCUMENT_KEY, "bytes").mapInArrow(
        extract_anchor_runs, f"{_RUNS_SCHEMA}, anchor bigint"
    )
    run_aggs = [F.max(name).alias(name) for name in (*_DOCUMENT_KEY, "run")]
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("uses"), *run_aggs)
    return anchors.where(F.col("uses") == 1).select(*_DOCUMENT_KEY, "run")


def _deduplicate_chunks(pieces: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("first")
    return stored(
        pieces.groupBy("anchor", "bytes")
        .agg(first_occurrence)
        .select("first.*", "bytes", "anchor")
    )


def _split_into_chunks(stretches: DataFrame, window: int, width: int) -> DataFrame:
    split_segments = partial(_split_by_anchor, window=window, width=width)
    return _deduplicate_chunks(
        stretches.mapInArrow(split_segments, f"{_SEGMENTS_SCHEMA}, anchor bigint")
    )


def _split_skewed_anchors(
    pieces: DataFrame, window: int, widths: list[int], max_chunks: int
) -> DataFrame:
    unskewed_chunks = []
    for width in widths:
        skewed_anchors = stored(
            pieces.groupBy("anchor").count().where(F.col("count") > max_chunks)
        )
        if not skewed_anchors.count():
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        unskewed_chunks.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        pieces = _split_into_chunks(
            pieces.join(skewed_anchors, "anchor", "left_semi"), window, width
        )
    return reduce(DataFrame.unionByName, unskewed_chunks, pieces)


def _spans_outside_runs(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[bytes, list]]:
    """Pair each text with the byte spans covered by the windows in the gaps between its ``runs``."""
    rows = np.append(batch["runs"].value_parent_indices(), np.arange(len(batch)))
    # Append an empty sentinel run just after each text's last window.
    window_counts = np.maximum(
        np.diff(to_byte_buffer(batch["bytes"])[1]) - window + 1, 0
    )
    runs = np.append(batch["runs"].flatten(), window_counts << 32)
    order = np.argsort(rows << 32 | runs >> 32)
    rows, runs = rows[order], runs[order]
    starts = np.where(
        run_start_mask(rows), 0, np.roll((runs >> 32) + (runs & _LOW_32_BITS_MASK), 1)
    )
    ends = runs >> 32
    spans = [[] for _ in range(len(batch))]
    for row, start, end in np.column_stack([rows, starts, ends])[
        starts < ends
    ].tolist():
        spans[row].append((start, end + window - 1))
    return zip(batch["bytes"].to_pylist(), spans)


def _segments_outside_runs(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "bytes", _BLOCK_BYTES):
        segments = [
            (row, start, text[start:end])
            for row, (text, spans) in enumerate(_spans_outside_runs(batch, window))
            for start, end in spans
        ]
        if segments:
            rows, *columns = map(pa.array, zip(*segments))
            key_columns = batch.select(_DOCUMENT_KEY).take(rows).columns
            yield pa.record_batch(
                [*key_columns, *columns], [*_DOCUMENT_KEY, "start", "bytes"]
            )


def _split_by_anchor(
    stretches: Batches, window: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into one chunk per run of windows that share an anchor of ``width`` bytes."""
    byte_indices = np.arange(2 * window - width, dtype=np.min_scalar_type(2 * window))
    for batch in split_batches_by_bytes(stretches, "bytes", WINDOWS_PER_BATCH):
        data, offsets = to_byte_buffer(batch["bytes"])
        sliding_view = sliding_window_view(
            np.append(data, np.zeros(len(byte_indices), np.uint8)), len(byte_indices)
        )
        for runs in iter_anchor_runs(data, offsets, window, width):
            *key_columns, start = (
                batch.select([*_DOCUMENT_KEY, "start"]).take(runs.texts).columns
            )
            sizes = (runs.lengths + window - 1).astype(byte_indices.dtype)
            chunk_bytes = sliding_view[offsets[runs.texts] + runs.starts][
                byte_indices < sizes[:, None]
            ]
            chunks = to_binary_array(chunk_bytes, lengths_to_offsets(sizes))
            columns = [
                *key_columns,
                start.to_numpy() + runs.starts,
                chunks,
                runs.anchors,
            ]
            yield pa.record_batch(columns, [*_DOCUMENT_KEY, "start", "bytes", "anchor"])


def _find_first_occurrences(pieces: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences. Input chunks must be sorted by anchor."""
    for block in rebatch_by_key(
        split_batches_by_bytes(pieces, "bytes", _BLOCK_BYTES), "anchor"
    ):
        # Windows within a chunk are distinct because each has the anchor at a different offset.
        is_anchor_start = run_start_mask(block["anchor"].to_numpy())
        is_singleton = is_anchor_start & np.roll(is_anchor_start, -1)
        singletons = block.filter(is_singleton)
        runs = (
            singletons["start"].to_numpy() << 32
            | np.diff(to_byte_buffer(singletons["bytes"])[1]) - window + 1
        )
        yield singletons.select(_DOCUMENT_KEY).append_column("run", pa.array(runs))
        if not is_singleton.all():
            yield _find_first_occurrences_in_block(block.filter(~is_singleton), window)


def _find_first_occurrences_in_block(
    block: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    block = block.sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
    doc_order, variants, starts = (
        block[name].to_numpy() for name in (*_DOCUMENT_KEY, "start")
    )
    is_document_start = run_start_mask(doc_order) | run_start_mask(variants)
    data, offsets = to_byte_buffer(block["bytes"])
    sizes = np.diff(offsets)
    positions = concat_ranges((np.cumsum(is_document_start) - 1) << 32 | starts, sizes)

    sorter, first_positions = SuffixSorter(data), []
    for bucket in sorter.buckets(concat_ranges(offsets[:-1], sizes - window + 1)):
        group_starts = np.flatnonzero(sorter.begins_new_prefix(bucket, window))
        first_positions.append(np.minimum.reduceat(positions[bucket], group_starts))

    first_positions = np.sort(np.concatenate(first_positions))
    run_starts = np.flatnonzero(
        run_start_mask(first_positions - np.arange(len(first_positions)))
    )
    rows = np.flatnonzero(is_document_start)[first_positions[run_starts] >> 32]
    runs = (first_positions[run_starts] & _LOW_32_BITS_MASK) << 32 | np.diff(
        run_starts, append=len(first_positions)
    )
    return block.select(_DOCUMENT_KEY).take(rows).append_column("run", pa.array(runs))


def _remove_outside_runs(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "bytes", _BLOCK_BYTES):
        sizes, spans, cleaned_texts = zip(
            *(_remove_spans(*doc) for doc in _spans_outside_runs(batch, window))
        )
        columns = [
            pa.array(sizes),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            pa.array(cleaned_texts, pa.binary()),
        ]
        yield pa.record_batch(
            [batch["doc_id"], *columns], ["doc_id", "n_bytes", "spans", "kept"]
        )


def _remove_spans(
    text: bytes, duplicate_spans: list[tuple[int, int]]
) -> tuple[int, list, bytes]:
    merged_spans, retained_parts, prev_end = [], [], 0
    for start, end in duplicate_spans:
        retained_parts.append(text[prev_end:start])
        merged_spans.append(
            (
                merged_spans.pop()[0] if merged_spans and start <= prev_end else start,
                end,
            )
        )
        prev_end = end
    return len(text), merged_spans, b"".join([*retained_parts, text[prev_end:]])
