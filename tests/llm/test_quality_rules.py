from collections import Counter

import numpy as np
import pytest

from custometry.llm.corpus import read_corpus
from custometry.llm.quality_rules import BAD, fit_label_model, evaluate_quality
from custometry.llm.queries import quality_rule_verdicts
from custometry.llm.queries_sql import BASE_TEXT_COUNTS
from tests.llm.corpora import (
    VOCABULARY,
    assert_agrees_with_sql,
    collect_by_doc_id,
    documents,
    prose,
)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    np.testing.assert_allclose(model.accuracies(), accuracies, atol=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.posterior((1, 0, 0, -1, -1)) > 0.5 > model.posterior((-1, 0, 0, 1, 1))


def test_sample_counts_match_sql_and_predictions_match_labels(spark, sample):
    quality_df = quality_rule_verdicts(spark, sample)
    assert_agrees_with_sql(
        quality_df, BASE_TEXT_COUNTS, documents=read_corpus(spark, sample)
    )
    rows = quality_df.join(read_corpus(spark, sample, "labels"), "doc_id").collect()
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        >= 0.98
    )
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05
    assert not any(row.kept for row in rows if row.base_failed)


def test_boundary_counts_and_single_negative_vote(spark):
    five_words = "a b c d e "
    texts = [
        "x x x x x x",
        "a#\n \na#\n \nb\r\nb",
        five_words * 2 + " ".join(VOCABULARY[:40]),
        five_words * 2 + " ".join(VOCABULARY[:39]),
        " ".join(VOCABULARY[:10]),
        " ".join(VOCABULARY[:9]),
        "\nMenu\n".join(prose(seed) for seed in range(9)),
    ]
    rows = collect_by_doc_id(
        evaluate_quality(documents(spark, [*texts, *map(prose, range(100))]))
    )
    assert (rows[0].n_repeat_words, rows[2].n_repeat_words) == (6, 10)
    assert (
        rows[1].n_words,
        rows[1].word_chars,
        rows[1].n_symbols,
        rows[1].n_dup_lines,
    ) == (4, 6, 2, 1)
    assert [rows[i].base_failed for i in range(2, 6)] == [False, True, False, True]
    assert rows[6].votes.count(BAD) == 1 and all(rows[i].kept for i in range(6, 107))


def test_high_quality_corpus_is_not_split_into_two_classes(spark, sample):
    high_quality_df = read_corpus(spark, sample).join(
        read_corpus(spark, sample, "labels").filter("quality = 1"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.kept
                for row in evaluate_quality(high_quality_df).collect()
                if not row.base_failed
            ]
        )
        >= 0.98
    )


def test_edge_case_counts_match_sql(odd_docs):
    assert_agrees_with_sql(
        evaluate_quality(odd_docs), BASE_TEXT_COUNTS, documents=odd_docs
    )


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_quality(no_docs).collect() == []
