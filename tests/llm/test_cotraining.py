import random

import numpy as np
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.llm.corpus import read_corpus
from custometry.llm.cotraining import cotrain
from custometry.llm.views import SparseMatrix, fit_logistic_weights, sigmoid
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    normalize_rows,
    prose,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(len(features)) < sigmoid(features @ [2.0, -1.0, 0.0] + 0.5)
    np.testing.assert_allclose(
        fit_logistic_weights(SparseMatrix.of(features), labels.astype(float), 0.1),
        [2, -1, 0, 0.5],
        atol=0.1,
    )


def test_predicts_held_out_labels_and_keeps_clean_documents(spark, sample):
    docs = read_corpus(spark, sample)
    labels = read_corpus(spark, sample, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    rows = (
        cotrain(docs, labels.filter(~is_held_out))
        .score(docs)
        .join(labels.filter(is_held_out), "doc_id")
        .collect()
    )
    assert np.mean([(row.quality_score >= 0.5) == row.quality for row in rows]) >= 0.95
    assert np.mean([(row.quality_score - row.quality) ** 2 for row in rows]) <= 0.03
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.97


def test_cotraining_learns_features_absent_from_labelled_data(spark):
    # Synthetic spam. Only 'casino' on farm-a is labelled as spam; unlabelled documents link it to 'raffle' and farm-b.
    pairs = [
        ("garden", "news"),
        ("garden", "blog"),
        ("casino", "farm-a"),
        ("raffle", "farm-a"),
        ("casino", "farm-b"),
    ]
    rng = random.Random(0)
    sampled_pairs = [pairs[i % 3] for i in range(900)] + rng.choices(pairs, k=1_000)
    rows = [
        (i, f"{prose(i, 3)} {word}", "en", source)
        for i, (word, source) in enumerate(sampled_pairs)
    ]
    docs = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    labels = create_local_df(
        spark, [(i, int(i % 3 < 2), None) for i in range(900)], LABEL_SCHEMA
    )
    test_docs = [(0, "raffle", "new"), (1, "meadow", "farm-b"), (2, "meadow", "new")]
    test_docs = create_local_df(
        spark,
        [(i, f"{prose(-1, 3)} {word}", "en", source) for i, word, source in test_docs],
        DOCUMENT_SCHEMA,
    )

    def compute_logits(exchanges: int) -> np.ndarray:
        scores = collect_by_doc_id(
            cotrain(docs, labels, exchanges=exchanges).score(test_docs)
        )
        return np.log(
            [scores[i].quality_score / (1 - scores[i].quality_score) for i in range(3)]
        )

    baseline = compute_logits(0)
    cotrained = compute_logits(2)
    assert np.abs(baseline[:2] - baseline[2]).max() < 0.5
    assert (cotrained[:2] < cotrained[2] - 2).all()


def test_drops_toxic_documents_despite_high_quality(spark):
    # 'nitwit' is a stand-in for toxic content.
    docs = documents(
        spark, [f"{prose(i, 3)} {'nitwit' * (i % 8 == 0)}" for i in range(600)]
    )
    labels = create_local_df(
        spark, [(i, 1, int(i % 8 == 0)) for i in range(400)], LABEL_SCHEMA
    )
    assert set(
        collect_by_doc_id(cotrain(docs, labels, max_labelled=300).keep(docs))
    ) == {i for i in range(600) if i % 8}


def test_scores_every_row_with_edge_case_documents_and_labels(strained, odd_docs):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (2, 0, None),
        (4, 0, 0),
        (7, 1, 0),
        (8, 0, None),
        (9, None, None),
    ]
    labels = create_local_df(
        strained, [*label_rows, (None, 0, 1), (77, 1, 1)], LABEL_SCHEMA
    )
    model = cotrain(odd_docs, with_colliding_columns(labels))
    scores = model.score(odd_docs).collect()
    filtered_df = model.keep(odd_docs)
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.quality_score <= 1 >= row.toxic_score >= 0 for row in scores
    )
    assert filtered_df.columns == odd_docs.columns
    assert normalize_rows(filtered_df.select("doc_id").collect()) == normalize_rows(
        [row.doc_id] for row in scores if row.kept
    )


def test_empty_labels_or_documents_reject_nothing(spark, no_docs):
    docs = documents(spark, [prose(1), None])
    no_labels = create_local_df(spark, [], LABEL_SCHEMA)
    assert normalize_rows(cotrain(docs, no_labels).score(docs).collect()) == [
        (0, 0.5, 0.5, True),
        (1, 0.5, 0.5, True),
    ]
    assert (
        cotrain(no_docs, create_local_df(spark, [(1, 1, 0)], LABEL_SCHEMA))
        .keep(no_docs)
        .collect()
        == []
    )
