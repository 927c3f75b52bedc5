"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custometry.llm.corpus import read_corpus
from custometry.llm.identifiers import find_identifiers
from custometry.llm.privacy import RedactionPolicy, sanitise
from custometry.llm.queries import personal_data_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    collect_by_doc_id,
    documents,
    normalize_rows,
    prose,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in "0123456789"]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+ ()_a07é\n",
    "x@y.z",
    "1.2.3",
    "0255",
    "256",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
]


def reference_identifiers(text: str) -> list[tuple]:
    rules = REFERENCE_PATTERNS.items()
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_identifiers(text) == reference_identifiers(text)


def test_sample_spans_match_reference_patterns(spark, sample):
    rows = collect_by_doc_id(personal_data_spans(spark, sample))
    n_term_only_docs = 0
    for doc in read_corpus(spark, sample).collect():
        expected, row = reference_identifiers(doc.text), rows[doc.doc_id]
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in REFERENCE_PATTERNS
        )
        n_term_only_docs += bool(row.spans and not expected)
    assert n_term_only_docs <= len(rows) / 100 and any(
        "term:" in row.spans for row in rows.values()
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_quasi_identifiers_are_generalised_or_removed_in_all_documents(
    request, session
):
    texts = [
        "😀 Write to Quillon of Bakersfold at q@example.org for the news.",
        "The Bakersfold office of Quillon is Q@EXAMPLE.ORG",
        "In Bakersfold Quillon reads q@example.org and the post.",
        "The news is for Quillon.",
        "Once the Xanadu host was 10.0.0.1",
        "Once the Xanadu host was 10.0.0.1",
        "+4222222222222",
    ]
    filler_texts = [
        f"{prose(i)} Write at once: the post office host was one who reads news."
        for i in range(300)
    ]
    docs = documents(request.getfixturevalue(session), [*texts, *filler_texts])
    rows = collect_by_doc_id(sanitise(docs))
    assert rows[0].text == "😀 Write to [REMOVED] of ba* at [EMAIL] for the news."
    assert [span[:3] for span in rows[0].spans] == [
        (11, 18, "term"),
        (22, 32, "term"),
        (36, 49, "email"),
    ]
    assert rows[3].text == "The news is for [REMOVED]."
    assert rows[4].text == rows[5].text == "Once the [REMOVED] host was [IP]"
    assert (rows[6].text, [span.kind for span in rows[6].spans]) == (
        "[PHONE]",
        ["phone", "card"],
    )
    assert not any(rows[i].spans for i in range(len(texts), len(rows)))


def test_single_cooccurrence_does_not_redact_term_that_occurs_elsewhere(spark):
    texts = ["Xanadu and Quillon 10.0.0.1", "Xanadu and more", *map(prose, range(300))]
    rows = collect_by_doc_id(
        sanitise(documents(spark, texts), RedactionPolicy(max_disclosure=0.5))
    )
    assert [rows[0].text, rows[1].text] == [
        "Xanadu and [REMOVED] [IP]",
        "Xanadu and more",
    ]


def test_redacted_terms_match_brute_force_pmi(spark):
    rng = random.Random(0)
    corpus = [
        ({*rng.choices(VOCABULARY[:150], k=5)}, rng.choice([*range(12), *[None] * 9]))
        for _ in range(150)
    ]

    def discloses_entity(term: str, entity: int) -> bool:
        n_term = sum(term in terms for terms, _ in corpus)
        n_entity = sum(doc_entity == entity for _, doc_entity in corpus)
        n_both = sum(
            term in terms and doc_entity == entity for terms, doc_entity in corpus
        )
        has_support = n_both >= 2 or n_both == n_term == 1
        return has_support and math.log(
            150 * n_both / n_term / n_entity
        ) >= 0.6 * math.log(150 / n_entity)

    expected_terms = {
        term
        for term in VOCABULARY[:150]
        if any(discloses_entity(term, entity) for entity in range(12))
    }
    texts = [
        " ".join(terms) + ("" if entity is None else f" 10.0.0.{entity}")
        for terms, entity in corpus
    ]
    rows = collect_by_doc_id(
        sanitise(
            documents(spark, texts),
            RedactionPolicy(max_disclosure=0.6, generalise={}.get),
        )
    )
    assert 5 < len(expected_terms) < 100
    for i, (terms, _) in enumerate(corpus):
        assert {
            texts[i][span.start : span.end]
            for span in rows[i].spans
            if span.kind == "term"
        } == terms & expected_terms


def test_entity_in_every_document_is_masked_without_redacting_terms(spark):
    rows = sanitise(documents(spark, ["one mail a@b.cd", "two mail a@b.cd"])).collect()
    assert sorted(row.text for row in rows) == ["one mail [EMAIL]", "two mail [EMAIL]"]


def test_edge_case_rows_without_pii_are_not_redacted(odd_docs):
    expected = [(doc_id, text or "", []) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert normalize_rows(sanitise(odd_docs).collect()) == normalize_rows(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert sanitise(no_docs).collect() == []
