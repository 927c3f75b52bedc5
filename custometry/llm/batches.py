"""Helpers for processing Arrow text batches within a task, using bounded memory."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words of a text batch, so that expensive work runs once per entry of `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    """Index into `distinct` for each word occurrence, in order."""
    rows: np.ndarray
    """Index of the source text for each word occurrence."""


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes` each, not counting the first text in the slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < stop
    )


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(token_lists.flatten(), "")
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    return TokenizedWords(
        words.dictionary,
        words.indices.to_numpy(),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: each text's start, followed by the total length."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data_buffer = pa.concat_arrays([texts]).buffers()[2]
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths`, with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
