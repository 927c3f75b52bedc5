"""Redact PII and the terms that could re-identify it (based on Sánchez and Batet, 2016).

Masking an address is not enough if the text retains a name that only ever occurs next to it. The
protected entities are the direct identifiers in the corpus. An entity c has information content
-log p(c), and a term t reveals log(p(c | t) / p(c)) of it (pointwise mutual information). Their ratio
is the term's disclosure score, which is 1 if the term always implies the entity. Probabilities are
estimated from document frequencies over the whole corpus.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from custometry.execution import (
    broadcast_if_small,
    materialize_and_count,
    skew_safe_join,
    materialize,
)
from custometry.llm.corpus import text_or_empty, configure_arrow_batch_size
from custometry.llm.identifiers import Mention, normalize_mention, find_identifiers

TERM_PATTERN = re.compile(r"\w+")
REVEALING_TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
# The term filter uses a fixed 8 MB regardless of corpus size.
FILTER_BITS = 2**26
_TERMS_PER_FLUSH = 500_000


def truncate(term: str) -> str | None:
    """Generalise a term to its first two characters, as for postcodes. Return None if it is under four characters."""
    return f"{term[:2]}*" if len(term) > 3 else None


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and replacing revealing terms."""

    max_disclosure: float = 0.9
    """Terms that reveal at least this fraction of an entity's information are redacted throughout the corpus."""
    context_terms: int = 10
    """Co-occurrence window size, in terms on each side of a mention."""
    min_texts: int = 2
    """Minimum number of distinct texts with a co-occurrence, unless the term only occurs with the entity."""
    generalise: Callable[[str], str | None] = truncate
    """Maps a lowercase term to a broader term or None, e.g. the `get` method of a taxonomy dict."""

    def with_broader(self, words: Iterable[str]) -> set[str]:
        """Return the distinct lowercased words together with their generalisations."""
        terms = set(map(str.lower, words))
        return (terms | set(map(self.generalise, terms))) - {None}


class TermFilter:
    """Single-hash Bloom filter over a hashed `term` column. Allows false positives, so always follow it with a join."""

    def __init__(self, terms: DataFrame):
        bit_index = F.pmod("term", FILTER_BITS)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        nonzero_words = (
            terms.groupBy(F.shiftright(bit_index, 6).alias("word"))
            .agg(F.bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(FILTER_BITS // 64, np.int64)
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = terms.sparkSession.sparkContext.broadcast(bitset)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the term hashes that may be in the filter."""
        bitset = self._words.value
        return (bitset[(hashes >> 6) % len(bitset)] >> (hashes & 63) & 1).astype(bool)


def _hash_terms(terms: Iterable[str]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, terms)), "<i8")


def _mask_identifiers(text: str, mentions: Sequence[Mention]) -> str:
    """Replace identifiers with spaces, preserving offsets, so their parts are not tokenized as terms."""
    parts, cursor = [], 0
    for _, start, end in sorted(mentions, key=lambda mention: mention.start):
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _extract_entity_contexts(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per document and `entity`, with the hashed `terms` surrounding its mentions."""
    context_type = pa.struct({"entity": pa.int64(), "terms": pa.list_(pa.int64())})

    def extract_contexts(text: str) -> list[tuple]:
        mentions = find_identifiers(text)
        terms_by_entity = {}
        terms = (
            list(TERM_PATTERN.finditer(_mask_identifiers(text, mentions)))
            if mentions
            else []
        )
        for mention in mentions:
            position = bisect_left(terms, mention.start, key=re.Match.start)
            context = terms[
                max(0, position - policy.context_terms) : position
                + policy.context_terms
            ]
            terms_by_entity.setdefault(normalize_mention(text, mention), set()).update(
                term[0] for term in context
            )
        return list(
            zip(
                _hash_terms(terms_by_entity),
                (
                    _hash_terms(policy.with_broader(context))
                    for context in terms_by_entity.values()
                ),
            )
        )

    @F.arrow_udf("array<struct<entity bigint, terms array<bigint>>>")
    def extract_contexts_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_contexts(text.as_py()) for text in batch), pa.list_(context_type)
        )

    return texts.select("text_hash", F.inline(extract_contexts_udf("text")))


def _compute_document_frequencies(
    texts: DataFrame, policy: RedactionPolicy, term_filter: TermFilter
) -> DataFrame:
    """Count the documents containing each `term` that passes the filter, pre-aggregating before the shuffle."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush() -> pa.RecordBatch:
            counts_batch = pa.record_batch(
                {
                    "term": _hash_terms(counts),
                    "n_term": np.fromiter(counts.values(), np.int64),
                }
            )
            counts.clear()
            return counts_batch.filter(
                term_filter.passes(counts_batch["term"].to_numpy())
            )

        for batch in batches:
            for text in (text.as_py() for text in batch["text"]):
                counts.update(
                    policy.with_broader(
                        TERM_PATTERN.findall(
                            _mask_identifiers(text, find_identifiers(text))
                        )
                    )
                )
                if len(counts) >= _TERMS_PER_FLUSH:
                    yield flush()
        yield flush()

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "term bigint, n_term bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))


def find_revealing_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each hashed `term` that reaches the disclosure threshold for any entity, with its maximum `disclosure`.

    A co-occurrence in a single distinct text may be chance, however often that text is duplicated. It
    counts only if the term never occurs without the entity (e.g. the name of a person mentioned once),
    so redacting it affects no other text. An entity present in every document has zero information
    content, so no term can reveal it.
    """
    contexts = materialize(_extract_entity_contexts(texts, policy))
    entity_counts = contexts.groupBy("entity").agg(F.count("*").alias("n_entity"))
    cooccurrences = materialize(
        contexts.select("text_hash", "entity", F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(
            F.count("*").alias("n_both"), F.count_distinct("text_hash").alias("n_texts")
        )
    )
    doc_frequencies = _compute_document_frequencies(
        texts, policy, TermFilter(cooccurrences)
    )
    counts = skew_safe_join(
        skew_safe_join(cooccurrences, entity_counts, ["entity"], "inner"),
        doc_frequencies,
        ["term"],
        "inner",
    )
    information_content = F.log(F.lit(texts.count()) / F.col("n_entity"))
    disclosure = F.try_divide(
        information_content + F.log(F.col("n_both") / F.col("n_term")),
        information_content,
    )
    has_support = (F.col("n_texts") >= policy.min_texts) | (
        F.col("n_both") == F.col("n_term")
    )
    term_scores = (
        counts.filter(has_support)
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
    )
    return term_scores.filter(F.col("disclosure") >= policy.max_disclosure)


def _find_candidate_spans(
    texts: DataFrame, policy: RedactionPolicy, term_filter: TermFilter
) -> DataFrame:
    """Return one row per identifier and per occurrence of a `term` that passes the filter."""
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
    span_type = pa.struct({**fields, "term": pa.int64(), "broader": pa.int64()})

    def find_spans(text: str) -> list[tuple]:
        mentions = find_identifiers(text)
        spans = [
            (*mention, f"[{mention.kind.upper()}]", None, None) for mention in mentions
        ]
        masked_text = _mask_identifiers(text, mentions)
        terms = set(map(str.lower, TERM_PATTERN.findall(masked_text)))
        if candidate_terms := set(
            compress(terms, term_filter.passes(_hash_terms(terms)).tolist())
        ):
            for match in TERM_PATTERN.finditer(masked_text):
                if (term := match[0].lower()) in candidate_terms:
                    replacement = policy.generalise(term) or REDACTION_PLACEHOLDER
                    spans.append(
                        (
                            REVEALING_TERM_KIND,
                            *match.span(),
                            replacement,
                            *_hash_terms([term, replacement]),
                        )
                    )
        return spans

    @F.arrow_udf(
        "array<struct<kind string, start int, end int, replacement string, term bigint, broader bigint>>"
    )
    def find_spans_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (find_spans(text.as_py()) for text in batch), pa.list_(span_type)
        )

    return texts.select("text_hash", F.inline(find_spans_udf("text")))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Substitute each span with its replacement. Overlapping spans are merged and use the first replacement."""

    def redact(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                redact(text.as_py(), doc_spans.as_py())
                for text, doc_spans in zip(texts, span_lists)
            ),
            pa.string(),
        )

    return redact_udf(text, spans)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return each document's sanitised `text` and the replaced `spans` of the original, sorted by `start`.

    Identifiers are replaced with a placeholder for their kind. Revealing terms are generalised, or
    removed if the generalisation is missing or also revealing. Selecting only `spans` avoids shuffling
    the text. Null text is returned as an empty string. Results depend only on the text, so null and
    duplicate ids are safe, and duplicate rows count as copies of one text. Empty input yields an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    revealing_terms, n_revealing = materialize_and_count(
        find_revealing_terms(texts, policy)
    )
    term_lookup = broadcast_if_small(revealing_terms, n_revealing)
    replacement_overrides = term_lookup.select(
        F.col("term").alias("broader"), F.lit(REDACTION_PLACEHOLDER).alias("instead")
    )
    span = F.struct(
        "start",
        "end",
        "kind",
        F.coalesce("instead", "replacement").alias("replacement"),
    )
    spans = (
        _find_candidate_spans(texts, policy, TermFilter(revealing_terms))
        .distinct()
        .join(term_lookup, "term", "left")
        .filter(F.col("term").isNull() | F.col("disclosure").isNotNull())
        .join(replacement_overrides, "broader", "left")
        .groupBy("text_hash")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    with_spans = skew_safe_join(texts, spans, ["text_hash"]).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.select(
        "doc_id", _replace_spans(F.col("text"), F.col("spans")).alias("text"), "spans"
    )
