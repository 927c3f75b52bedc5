"""Subword segmentation lattices, with forward-backward inference over all segmentations of a word."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from custometry.llm.batches import get_utf8_buffers


def read_pieces(path: str | Path) -> list[bytes]:
    """Read the subword pieces from a tiktoken rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


class Vocabulary:
    """A trie of byte strings that supports vectorised lookups.

    All 256 single bytes are added as pieces, so that any text can be segmented.
    """

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        children, piece_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            piece_nodes.append(node)
        self._branches = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[piece_nodes] = np.arange(len(self.pieces))

    def matches(
        self, data: np.ndarray, max_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of pieces in `data` that end at or before `max_ends[start]`, one length at a time."""
        starts = ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            nodes = self._branches.get_indexer(nodes << 8 | data[ends]) + 1
            ends = ends + 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield starts[matched], ends[matched], piece_ids[matched]
            active = np.flatnonzero((nodes > 0) & (ends < max_ends[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]


class Lattice:
    """A segmentation graph over non-empty words, with a node at each byte boundary and an edge for each matching piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = get_utf8_buffers(words)
        word_indices = np.arange(len(words))
        byte_to_word = np.repeat(word_indices, np.diff(offsets))
        starts, ends, self._pieces = map(
            np.concatenate, zip(*vocabulary.matches(data, offsets[1:][byte_to_word]))
        )
        self._words = byte_to_word[starts]
        self._tails, self._heads = starts + self._words, ends + self._words
        self._firsts = offsets[:-1] + word_indices
        self._lasts = offsets[1:] + word_indices

    def _sweep(
        self,
        log_probs: np.ndarray,
        start_nodes: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths to it from its word's start node.

        All words are processed together, one byte per step. Edges within a step have distinct target nodes.
        """
        log_sums = np.full((self._lasts[-1] + 1, *log_probs.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0.0
        steps = np.abs(tails - start_nodes[self._words])
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        for edges in np.split(order, np.cumsum(np.bincount(steps))[:-1]):
            targets = heads[edges]
            path_log_probs = log_sums.take(tails[edges], axis=0) + log_probs.take(
                self._pieces[edges], axis=0
            )
            log_sums[targets] = np.logaddexp(
                log_sums.take(targets, axis=0), path_log_probs
            )
        return log_sums

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's log likelihood under each column of `log_probs` using the forward algorithm."""
        return self._sweep(log_probs, self._firsts, self._tails, self._heads)[
            self._lasts
        ]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count using the forward-backward algorithm, weighting words by `weights`."""
        log_forward = self._sweep(log_probs, self._firsts, self._tails, self._heads)
        log_backward = self._sweep(log_probs, self._lasts, self._heads, self._tails)
        edge_log_probs = (
            log_forward[self._tails]
            + log_probs[self._pieces]
            + log_backward[self._heads]
        )
        posteriors = np.exp(edge_log_probs - log_forward[self._lasts][self._words])
        return np.bincount(
            self._pieces, posteriors * weights[self._words], len(log_probs)
        )
