"""Substring deduplication using a sliding window of sentences.

Each sentence starts a multi-sentence span. Spans are joined by hash across the corpus, and the
sentences covered by any occurrence after the first are removed from their documents.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from custometry.execution import skew_safe_join, materialize
from custometry.llm.batches import iter_chunk_slices, lengths_to_offsets
from custometry.llm.corpus import (
    document_key,
    index_sequence,
    text_or_empty,
    configure_arrow_batch_size,
)

SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["')\]»”’]*\s+|[\n。！？]\s*""")
_WORD_WITH_SPACE_PATTERN = re.compile(r"\S+\s*")
_MAX_DOC_ID = 2**63 - 1
# The join key is 96 bits of the span hash. With a trillion spans, the probability of any collision is below 1e-5.
_DIGEST_DTYPE = np.dtype(
    {"names": ["high", "low"], "formats": ["<i8", "<i4"], "itemsize": 16}
)
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Span(NamedTuple):
    """Consecutive sentences, stored as the hash of their words and a code point range including trailing whitespace."""

    digest: bytes
    start: int
    end: int


def _split_sentences(text: str, max_words: int) -> Iterator[tuple[list[str], int, int]]:
    """Yield the words, start offset and end offset of each sentence.

    Sentences longer than `max_words`, such as lists or unpunctuated text, are split after the word
    with the lowest hash in each sliding window of `max_words // 4` words. These boundaries are
    content-defined, so a passage is split the same way wherever it appears.
    """
    for start, end in pairwise(
        [0, *(match.end() for match in SENTENCE_END_PATTERN.finditer(text)), len(text)]
    ):
        words = text[start:end].split()
        if len(words) <= max_words:
            yield words, start, end
            continue
        windows = sliding_window_view(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64),
            max(1, max_words // 4),
        )
        split_points = np.unique(
            windows.argmin(axis=1) + np.arange(1, len(windows) + 1)
        ).tolist()
        word_offsets = [
            start,
            *(
                word.end()
                for word in _WORD_WITH_SPACE_PATTERN.finditer(text, start, end)
            ),
        ]
        yield from (
            (words[a:b], word_offsets[a], word_offsets[b])
            for a, b in pairwise([0, *split_points, len(words)])
        )


def iter_sentence_spans(
    text: str, min_sentences: int, min_words: int
) -> Iterator[Span]:
    """Yield the shortest span starting at each sentence with at least `min_sentences` sentences and `min_words` words.

    The word minimum prevents short, common sentences from matching by chance. A span with at least
    `2 * min_words` words qualifies regardless of its sentence count. Whitespace is normalized before hashing.
    """
    sentences = [
        (words, start, end)
        for words, start, end in _split_sentences(text, 2 * min_words)
        if words
    ]
    normalized = [" ".join(words) for words, _, _ in sentences]
    words_before = [0, *accumulate(len(words) for words, _, _ in sentences)]
    for first, (_, start, _) in enumerate(sentences):
        min_stop = bisect_left(words_before, words_before[first] + min_words, first + 1)
        max_stop = bisect_left(
            words_before, words_before[first] + 2 * min_words, min_stop
        )
        stop = min(max(first + min_sentences, min_stop), max_stop)
        if stop <= len(sentences):
            yield Span(
                xxh3_128_digest(" ".join(normalized[first:stop])),
                start,
                sentences[stop - 1][2],
            )


def _deduplicate_spans(
    spans: Iterator[Span],
) -> tuple[list[Span], list[tuple[int, int]]]:
    """Return the first occurrence of each span in a text and the merged ranges of all later occurrences."""
    unique_spans, duplicate_ranges = {}, []
    for span in spans:
        if span.digest not in unique_spans:
            unique_spans[span.digest] = span
        elif duplicate_ranges and span.start <= duplicate_ranges[-1][1]:
            duplicate_ranges[-1] = (duplicate_ranges[-1][0], span.end)
        else:
            duplicate_ranges.append((span.start, span.end))
    return list(unique_spans.values()), duplicate_ranges


def _extract_hashed_spans(
    docs: DataFrame, min_sentences: int, min_words: int
) -> DataFrame:
    """Return each document's `key`, its distinct spans, and its within-document duplicate ranges as `echoes`.

    Spans use one array per field, which Spark stores far more compactly than an array of structs.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
            ):
                spans_per_doc = (
                    iter_sentence_spans(text, min_sentences, min_words)
                    for text in chunk["text"].to_pylist()
                )
                unique_spans, duplicate_ranges = zip(
                    *map(_deduplicate_spans, spans_per_doc)
                )
                spans, offsets = list(
                    chain.from_iterable(unique_spans)
                ), lengths_to_offsets(list(map(len, unique_spans)))
                digests = np.frombuffer(
                    b"".join(span.digest for span in spans), _DIGEST_DTYPE
                )
                fields = {
                    "high": pa.array(digests["high"]),
                    "low": pa.array(digests["low"]),
                    "start": pa.array([span.start for span in spans], pa.int32()),
                    "end": pa.array([span.end for span in spans], pa.int32()),
                }
                list_columns = {
                    name: pa.ListArray.from_arrays(offsets, values)
                    for name, values in fields.items()
                }
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        **list_columns,
                        "echoes": pa.array(duplicate_ranges, _RANGES_TYPE),
                    }
                )

    texts = docs.select(document_key(), text_or_empty().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    span_schema = "high array<bigint>, low array<int>, start array<int>, end array<int>"
    return texts.mapInArrow(
        hash_spans,
        f"key {key_type}, {span_schema}, echoes array<struct<start int, end int>>",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array. Assumes that end offsets are non-decreasing."""
    indices = index_sequence(F.size(spans))
    start_indices = F.filter(
        indices,
        lambda i: F.coalesce(
            F.get(spans, i - 1)["end"] < spans[i]["start"], F.lit(True)
        ),
    )
    end_indices = F.filter(
        indices,
        lambda i: F.coalesce(
            spans[i]["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        start_indices,
        end_indices,
        lambda i, j: F.struct(
            spans[i]["start"].alias("start"), spans[j]["end"].alias("end")
        ),
    )


def find_repeated_ranges(
    docs: DataFrame, min_sentences: int = 2, min_words: int = 20
) -> DataFrame:
    """Return the `key` and duplicate code point ranges of each document that repeats an earlier span.

    A span shared by many documents is partially aggregated to its lowest id before the shuffle.
    Its occurrences then join to that single row, so adaptive query execution can split skewed partitions.
    """
    configure_arrow_batch_size(docs.sparkSession)
    hashed_docs = materialize(_extract_hashed_spans(docs, min_sentences, min_words))
    spans = hashed_docs.select(
        "key", F.inline(F.arrays_zip("high", "low", "start", "end"))
    )
    doc_order = F.coalesce("key.doc_id", F.lit(_MAX_DOC_ID))
    shared_spans = (
        spans.groupBy("high", "low")
        .agg(F.min(doc_order).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    later_occurrences = skew_safe_join(
        spans, shared_spans, ["high", "low"], "inner"
    ).filter(doc_order > F.col("first"))
    duplicate_ranges = later_occurrences.select("key", "start", "end").unionByName(
        hashed_docs.select("key", F.inline("echoes"))
    )
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    return (
        duplicate_ranges.groupBy("key")
        .agg(sorted_ranges.alias("spans"))
        .select("key", _merge_spans(F.col("spans")).alias("removed"))
    )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            texts = []
            for text, removed in zip(
                chunk["text"].to_pylist(), chunk["removed"].to_pylist()
            ):
                boundaries = [
                    0,
                    *(span[field] for span in removed for field in ("start", "end")),
                    len(text),
                ]
                texts.append(
                    "".join(
                        text[start:end]
                        for start, end in zip(boundaries[::2], boundaries[1::2])
                    )
                )
            yield chunk.set_column(1, "text", pa.array(texts, chunk["text"].type))


def remove_repeated_spans(
    docs: DataFrame, min_sentences: int = 2, min_words: int = 20
) -> DataFrame:
    """Remove sentences covered by repeated spans from each document's `text`, listing their ranges in `removed`.

    The occurrence that is kept is the earliest one in the document with the lowest id, with null ids
    ordered last. Rows tied for the lowest id all count as first, so they are not deduplicated against
    each other. Null texts and duplicates of earlier documents become empty strings, and texts too
    short to form a span are unchanged. Empty input returns an empty result.
    """
    ranges = find_repeated_ranges(docs, min_sentences, min_words)
    texts = skew_safe_join(
        docs.select(document_key(), text_or_empty().alias("text")), ranges, ["key"]
    )
    texts_with_ranges = texts.select(
        "key.doc_id", "text", F.coalesce("removed", F.array()).alias("removed")
    )
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    deduplicated = texts_with_ranges.mapInArrow(
        _remove_ranges, texts_with_ranges.schema
    )
    return deduplicated.withColumns(
        {"removed_chars": removed_chars, "has_repeats": F.size("removed") > 0}
    )
