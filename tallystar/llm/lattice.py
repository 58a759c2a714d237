"""Subword segmentation lattices, vectorized over a batch of words."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tallystar.llm.arrays import group_slices, to_byte_buffer

WORD_START = b" "


class PieceTrie:
    """A byte trie that matches vocabulary pieces at every text offset, one trie level per pass."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 9 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.array(list(transitions), np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of each match in ``text``, where 256 terminates a word."""
        starts = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        matches = []
        while len(starts):
            nodes = (
                self._steps.get_indexer(nodes << 9 | text[len(matches) :][starts]) + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[matched],
                    starts[matched] + len(matches) + 1,
                    piece_ids[matched],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A graph with a node at each byte boundary of each word and an edge for each matching piece.

    Every word is prefixed with :data:`WORD_START`. All probabilities are natural logarithms.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = to_byte_buffer(words)
        padded_offsets = offsets + 2 * np.arange(len(offsets))
        self._firsts = padded_offsets[:-1]
        self._lasts = padded_offsets[1:] - 1
        text = np.full(padded_offsets[-1], -1, np.int16)
        text[self._firsts], text[self._lasts] = WORD_START[0], 256
        text[text < 0] = data
        depths = np.arange(len(text)) - np.repeat(self._firsts, np.diff(padded_offsets))
        depths = depths.astype(np.min_scalar_type(depths.max()))

        starts, ends, piece_ids = trie.occurrences(text)
        order = np.argsort(depths[ends], kind="stable")
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._steps = list(group_slices(depths[self._ends]))

    def likelihoods(self, piece_scores: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all segmentations."""
        return self._forward(piece_scores[self._pieces])[self._lasts]

    def expected_counts(
        self, piece_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece with the forward-backward algorithm."""
        edge_scores = piece_scores[self._pieces]
        log_alpha = self._forward(edge_scores)
        log_beta = np.full_like(log_alpha, -np.inf)
        log_beta[self._lasts] = np.log(word_counts) - log_alpha[self._lasts]
        for step in reversed(self._steps):
            np.logaddexp.at(
                log_beta,
                self._starts[step],
                edge_scores[step] + log_beta[self._ends[step]],
            )
        edge_counts = np.exp(
            log_alpha[self._starts] + edge_scores + log_beta[self._ends]
        )
        return np.bincount(self._pieces, edge_counts, len(piece_scores))

    def _forward(self, edge_scores: np.ndarray) -> np.ndarray:
        log_alpha = np.full(self._lasts[-1] + 1, -np.inf)
        exp_sums = np.zeros(self._lasts[-1] + 1)
        log_alpha[self._firsts] = 0
        for step in self._steps:
            ends = self._ends[step]
            path_scores = log_alpha[self._starts[step]] + edge_scores[step]
            np.maximum.at(log_alpha, ends, path_scores)
            max_scores = log_alpha[ends]
            np.add.at(exp_sums, ends, np.exp(path_scores - max_scores))
            log_alpha[ends] = max_scores + np.log(exp_sums[ends])
        return log_alpha
