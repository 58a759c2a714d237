"""Map-side byte-level BPE encoding and decoding using tree reduction.

Each match of the split pattern is encoded independently by recursively halving it and joining the
halves (see :mod:`tallystar.llm.bpe_merges`). Merges never cross matches, so their tokens are simply
concatenated. No shuffle is needed, and duplicate matches within a batch are encoded only once.

Each input row produces one output row, regardless of its id. Null texts and null id lists are
treated as empty, special token strings are plain text, and unspecified columns are ignored.
"""

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    slice_by_weight,
    to_byte_buffer,
)
from tallystar.llm.bpe_merges import MergeTable
from tallystar.llm.tables import text_or_empty

# Pre-tokenization regex used to build the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 2 * 2**20
_MATCHES_PER_BATCH = 2**18
_IDS_PER_BATCH = 2**21
_IDS_PER_LEAF = 2**16


class Tokenizer:
    """A byte-level BPE tokenizer defined by a ranked vocabulary and a split pattern."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = 8,
    ):
        self._merges = MergeTable(ranks, leaf_bytes)
        self._pattern = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._merges.none)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, **options) -> "Tokenizer":
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, **options
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        matches = [self._matches(text.as_py()) for text in texts]
        match_offsets = lengths_to_offsets(list(map(len, matches)))
        matches = pa.concat_arrays(matches).dictionary_encode()
        ids = self._encode_matches(matches.dictionary).take(matches.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(match_offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Raises if an id is null or unknown."""
        ids = id_lists.flatten()
        data = self._concatenated(ids)
        byte_offsets = lengths_to_offsets(self._merges.lengths[ids.to_numpy()])
        return to_binary_array(
            data, byte_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )

    def _matches(self, text: str) -> pa.Array:
        if len(text) <= _MATCHES_PER_BATCH and not self._pattern.groups:
            return pa.array(self._pattern.findall(text, concurrent=False), pa.binary())
        chunks = batched(
            (match[0] for match in self._pattern.finditer(text)), _MATCHES_PER_BATCH
        )
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _encode_matches(self, matches: pa.Array) -> pa.ListArray:
        """Encode matches. An in-vocabulary match is one token, even if merges cannot produce it."""
        data, offsets = to_byte_buffer(matches)
        starts = offsets[:-1]
        ends = offsets[1:]
        sentinel = self._merges.none
        vocab_ids = pc.index_in(matches, self._tokens).fill_null(sentinel).to_numpy()
        is_token = vocab_ids != sentinel
        ids = np.full(len(data), sentinel, np.int32)
        ids[starts[is_token]] = vocab_ids[is_token]
        self._merges.encode(data, ids, starts[~is_token], ends[~is_token])
        token_starts = np.flatnonzero(ids != sentinel)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), ids[token_starts]
        )

    def _concatenated(self, ids: pa.Array) -> np.ndarray:
        if len(ids) > _IDS_PER_LEAF:
            mid = len(ids) // 2
            return np.append(
                self._concatenated(ids[:mid]), self._concatenated(ids[mid:])
            )
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is null or has no token")
        return to_byte_buffer(tokens)[0]


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns plus ``token_ids``.

    If ``verify`` is set, decode all ids and fail the job if the result differs from the input.
    """

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        if verify and not tokenizer.decode(ids).equals(texts.cast(pa.binary())):
            raise ValueError("the split pattern leaves out parts of a text")
        return [ids]

    return _map_texts(docs, keep, "token_ids array<int>", encode_texts)


def decode(
    df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` and return the ``keep`` columns plus the ``decoded`` bytes."""

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["token_ids"].value_lengths().to_numpy(), _IDS_PER_BATCH
            ):
                *passthrough_cols, ids = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough_cols, tokenizer.decode(ids)], [*keep, "decoded"]
                )

    ids = F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
    return df.select(*keep, ids).mapInArrow(
        decode_batches, _build_output_schema(df, keep, "decoded binary")
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one pass to validate a vocabulary against a corpus.

    Returns the ``keep`` columns, the ids as little-endian 32-bit ``packed_ids``, and ``decoded``.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        packed = to_binary_array(
            ids.values.to_numpy().astype("<u4"), np.asarray(ids.offsets, np.int64)
        )
        return [packed, tokenizer.decode(ids)]

    return _map_texts(
        docs, keep, "packed_ids binary, decoded binary", encode_and_decode
    )


def _build_output_schema(
    df: DataFrame, keep: Sequence[str], new_cols_ddl: str
) -> StructType:
    return StructType([*df.select(*keep).schema, *StructType.fromDDL(new_cols_ddl)])


def _map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    new_cols_ddl: str,
    transform: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    schema = _build_output_schema(docs, keep, new_cols_ddl)

    def map_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            passthrough_cols = [batch[name] for name in keep]
            yield pa.record_batch(
                [*passthrough_cols, *transform(batch["text"])], schema.names
            )

    other_cols = [name for name in keep if name != "text"]
    return docs.select(*other_cols, text_or_empty()).mapInArrow(map_batches, schema)
