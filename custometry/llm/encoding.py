"""Encode texts as token ids using the `tokenizers` library."""

import json
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from custometry.llm.batches import (
    iter_chunk_slices,
    lengths_to_offsets,
    get_utf8_buffers,
)

PUNCTUATION_MARKS = ".,;:!?"
_CACHE_BYTES = 16 * 2**20
_JOINED_BYTES = 2**11


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id.

    Returns None unless this is a plain byte-level tokenizer, whose tokens never cross word boundaries.
    """
    config = json.loads(tokenizer.to_str())
    vocabulary = tokenizer.get_vocab()
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
        or pre_tokenizer["add_prefix_space"]
    ):
        return None
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or tokenizer.pre_tokenizer.alphabet() - vocabulary.keys()
    ):
        return None
    if any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(f"{PUNCTUATION_MARKS} \n")
        for token in added_tokens
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[[token["id"] for token in added_tokens]] = [
        len(token["content"].encode()) for token in added_tokens
    ]
    return lengths


def _follows_visible_char(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position follows visible ASCII or a character in U+00C0 to U+07FF, a range with no whitespace."""
    last_byte = data.take(positions - 1, mode="clip")
    lead_byte = data.take(positions - 2, mode="clip")
    return ((last_byte > 0x20) & (last_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offset into them.

    Splits only where the byte-level regex is guaranteed to: between a letter and a punctuation mark, before
    a space or newline that follows a visible character, and after such a newline if a visible character follows.
    """
    data, offsets = get_utf8_buffers(texts)
    candidates = np.flatnonzero(data < ord("A"))
    whitespace, punctuation = (
        candidates[np.isin(data[candidates], list(chars.encode()))]
        for chars in (" \n", PUNCTUATION_MARKS)
    )
    whitespace = whitespace[_follows_visible_char(data, whitespace)]
    prev_lower = data[punctuation - 1] | 0x20
    line_starts = whitespace[data[whitespace] == ord("\n")] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[whitespace] = is_boundary[
        line_starts[_follows_visible_char(data, line_starts + 1)]
    ] = True
    is_boundary[punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class Encoder:
    """Per-task text encoder. Given the result of `get_token_byte_lengths`, it caches token ids by word."""

    def __init__(self, tokenizer: Tokenizer, token_byte_lengths: np.ndarray | None):
        self._tokenizer = tokenizer
        self._lengths = token_byte_lengths
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        # A batch size of one keeps tokenization on the task's own core.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [encoding.ids for encoding in chain.from_iterable(encodings)]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))), flat_ids
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids back into words by byte length.

        Each word must start with a space and end with a visible character.
        """
        data, offsets = get_utf8_buffers(words)
        starts = [
            offsets[chunk.start] for chunk in iter_chunk_slices(words, _JOINED_BYTES)
        ]
        joined_texts = pa.array(
            [
                data[start:end].tobytes()
                for start, end in pairwise([*starts, len(data)])
            ],
            pa.string(),
        )
        ids = self._encode_each(joined_texts).values
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._lengths[ids.to_numpy()]), offsets),
            ids,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text, without adding special tokens."""
        if self._lengths is None:
            return self._encode_each(texts)
        words, text_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        data, offsets = get_utf8_buffers(dict_encoded.dictionary)
        is_joinable = (data[offsets[:-1]] == ord(" ")) & _follows_visible_char(
            data, offsets[1:]
        )
        joinable = np.flatnonzero((cache_indices < 0) & is_joinable)
        standalone = np.flatnonzero((cache_indices < 0) & ~is_joinable)
        cache_indices[np.r_[joinable, standalone]] = len(self._words) + np.arange(
            len(joinable) + len(standalone)
        )
        joinable = dict_encoded.dictionary.take(joinable)
        standalone = dict_encoded.dictionary.take(standalone)
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                self._encode_joined(joinable),
                self._encode_each(standalone),
            ]
        )
        if self._words.nbytes < _CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, joinable, standalone]),
                word_ids,
            )
        ids_by_word = word_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )
