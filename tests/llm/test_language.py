import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.llm.corpus import read_corpus
from custometry.llm.language import fit_language_model
from custometry.llm.lattice import Lattice, Vocabulary
from custometry.llm.queries import language_predictions
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, documents

PIECES = [b"aa", b"ab", b"aab", b"abab", b"ba", "é".encode(), "aé".encode(), b" a"]
VOCABULARY = Vocabulary(PIECES)


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def predictions(model, docs) -> list:
    return (
        docs.select("text", model.identify(F.col("text")).alias("found"))
        .select("text", "found.*")
        .collect()
    )


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=5))
def test_lattice_matches_brute_force_enumeration(words):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    lattice = Lattice(pa.array(["x", *words])[1:], VOCABULARY)
    counts = np.zeros(len(probs))
    likelihoods = np.exp(lattice.log_likelihoods(np.log(probs)))
    for weight, (word, likelihood) in enumerate(zip(words, likelihoods), 1):
        segmentations = list(enumerate_segmentations(word.encode()))
        np.testing.assert_allclose(
            likelihood,
            sum(probs[piece_ids].prod(axis=0) for piece_ids in segmentations),
        )
        for piece_ids in segmentations:
            np.add.at(
                counts, piece_ids, weight * probs[piece_ids, 0].prod() / likelihood[0]
            )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probs[:, 0]), np.arange(1, len(words) + 1)),
        counts,
    )


def test_long_word_does_not_underflow():
    actual = Lattice(pa.array(["x" * 5_000]), VOCABULARY).log_likelihoods(
        np.full(len(VOCABULARY.pieces), -3.0)
    )
    assert actual.tolist() == [-15_000.0]


def test_predicts_language_of_held_out_documents(spark, sample):
    rows = (
        language_predictions(spark, sample)
        .join(read_corpus(spark, sample), "doc_id")
        .drop("text")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    rows = [
        (1, "abab aab", "y", None),
        (2, "abab aab", "x", None),
        (3, "éé aé", "z", None),
        (4, "123", "n", None),
    ]
    model = fit_language_model(create_local_df(spark, rows, DOCUMENT_SCHEMA), PIECES)
    mixed_text = "abab " * 2_000 + "ÉÉ " * 9_000
    actual = {
        row.text: row[1:]
        for row in predictions(
            model, documents(spark, ["abab abab", mixed_text, "12 + 3", "\u0301"])
        )
    }
    assert model.languages == ["x", "y", "z"]
    assert actual["abab abab"] == ("x", pytest.approx(0.5, abs=0.01)) and actual[
        mixed_text
    ] == ("z", 1.0)
    assert actual["12 + 3"] == actual["\u0301"] == ("und", 0.0)


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(odd_docs):
    rows = predictions(fit_language_model(odd_docs, PIECES, iterations=1), odd_docs)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        math.isfinite(row.score) for row in rows
    )
    assert all(
        (row.lang_pred in ("de", "en")) == any(map(str.isalpha, row.text or ""))
        for row in rows
    )


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    model = fit_language_model(no_docs, PIECES)
    assert predictions(model, no_docs) == []
    assert predictions(model, documents(spark, ["abab"])) == [("abab", "und", 0.0)]
