"""A semi-supervised document classifier based on co-training (Blum and Mitchell, 1998).

A content classifier and a page classifier are fitted on the labelled documents, then both score the
entire unlabelled corpus. When only one of them is confident, its prediction becomes a pseudo-label
for the other, and both are refitted. Finally, their calibrated log odds are combined into a single
probability.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import materialize, measure
from custometry.llm.batches import iter_chunk_slices
from custometry.llm.corpus import (
    pack_columns,
    text_or_empty,
    deterministic_uniform,
    configure_arrow_batch_size,
)
from custometry.llm.views import (
    TAG_BUCKETS,
    VIEWS_SCHEMA,
    ContentClassifier,
    SparseMatrix,
    PageClassifier,
    extract_views,
    fit_logistic_weights,
    sigmoid,
)

log = logging.getLogger(__name__)

# Maps each label column to the value a document needs in order to be kept.
TARGET_LABELS = {"quality": 1, "toxic": 0}
CLASSIFIERS = (ContentClassifier, PageClassifier)
CALIBRATION_SHARE = 0.2
# Term budget per allowed row. Samples of long texts are downsampled further to stay within it.
TERMS_PER_ROW = 500


class LabelledExamples(NamedTuple):
    """Document feature views and their binary labels."""

    views: pa.StructArray
    labels: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Return the examples selected by a boolean mask."""
        return LabelledExamples(self.views.filter(mask), self.labels[mask])

    def plus(self, other: Self) -> Self:
        """Return these examples concatenated with `other`."""
        return LabelledExamples(
            pa.concat_arrays([self.views, other.views]),
            np.concatenate([self.labels, other.labels]),
        )


@dataclass(frozen=True)
class LabelHead:
    """The two classifiers for one label, with their Platt scaling parameters and ensemble weights."""

    classifiers: Sequence[ContentClassifier | PageClassifier]
    base_logit: float
    scalings: np.ndarray
    blend: np.ndarray

    @classmethod
    def calibrated(
        cls, classifiers: Sequence, base_rate: float, held_out: LabelledExamples
    ) -> Self:
        """Build a head calibrated on held-out ground-truth labels. With few labels, calibration has little effect."""
        base_logit = np.log(base_rate / (1 - base_rate))
        logits = np.column_stack(
            [classifier.logits(held_out.views) for classifier in classifiers]
        )
        scalings = np.array(
            [
                fit_logistic_weights(
                    SparseMatrix.of(column[:, None]), held_out.labels, 3.0, [1, 0]
                )
                for column in logits.T
            ]
        )
        evidence = logits * scalings[:, 0] + scalings[:, 1] - base_logit
        blend = fit_logistic_weights(
            SparseMatrix.of(evidence), held_out.labels, 3.0, [1, 1, base_logit]
        )
        return cls(classifiers, base_logit, scalings, blend)

    def evidence(self, views: pa.StructArray) -> np.ndarray:
        """Return calibrated log odds relative to the base rate, one column per classifier. Zero means no signal."""
        logits = np.column_stack(
            [classifier.logits(views) for classifier in self.classifiers]
        )
        return logits * self.scalings[:, 0] + self.scalings[:, 1] - self.base_logit

    def probability(self, views: pa.StructArray) -> np.ndarray:
        """Return the positive-class probability, combining both views."""
        return sigmoid(self.evidence(views) @ self.blend[:-1] + self.blend[-1])


def _apply_to_views(
    func: Callable[[pa.StructArray], pa.Array],
    schema: str,
    metadata_cols: Sequence[str],
) -> Column:
    """Apply `func` to the two feature views of each document."""

    @F.arrow_udf(schema)
    def apply(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(extract_views(texts[chunk], tags[chunk]))
                for chunk in iter_chunk_slices(texts)
            ]
        )

    tags = F.array(
        *(F.pmod(F.hash(F.lit(name), name), TAG_BUCKETS) for name in metadata_cols)
    )
    return apply(text_or_empty(), tags.cast("array<int>"))


@dataclass(frozen=True)
class QualityModel:
    """A model with one co-trained head per label. A label without training examples has no head and scores 0.5."""

    heads: Mapping[str, LabelHead]
    wanted: Mapping[str, int]
    metadata: Sequence[str]

    def _scores(self) -> Column:
        def score(views: pa.StructArray) -> pa.StructArray:
            scores = dict.fromkeys(self.wanted, np.full(len(views), 0.5))
            scores |= {
                label: head.probability(views) for label, head in self.heads.items()
            }
            return pa.record_batch(scores).to_struct_array()

        return _apply_to_views(
            score, ", ".join(f"{label} double" for label in self.wanted), self.metadata
        ).alias("scores")

    def _kept(self) -> Column:
        target_probs = (
            F.col("scores")[label] if value else 1 - F.col("scores")[label]
            for label, value in self.wanted.items()
        )
        return F.array_min(F.array(*target_probs)) >= 0.5

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's positive-class probability per label (`<label>_score`) and a `kept` flag.

        `kept` is true when the target value of every label has a probability of at least 0.5.
        """
        scores = (
            F.col("scores")[label].alias(f"{label}_score") for label in self.wanted
        )
        return docs.select("doc_id", self._scores()).select(
            "doc_id", *scores, self._kept().alias("kept")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that `score` marks as `kept`, without a shuffle."""
        return pack_columns(docs, self._scores()).filter(self._kept()).select("row.*")


def _collect_sample(features_df: DataFrame, sample_df: DataFrame) -> pa.RecordBatch:
    """Collect a bounded sample of texts in deterministic order, each with the views of its first document."""
    first_views = F.min_by("views", F.struct("doc_id", "views.tags")).alias("views")
    table = (
        features_df.join(F.broadcast(sample_df), "text_hash")
        .groupBy(sample_df.columns)
        .agg(first_views)
        .toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in sample_df.columns])
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _sampling_rate(max_rows: int, rows: int, terms: int | None) -> float:
    return max_rows / max(1, rows, (terms or 0) / TERMS_PER_ROW)


def _sample_labelled_texts(
    features_df: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample the labels of up to roughly `max_rows` texts, resolving duplicate texts by majority vote."""
    majority_votes = (
        F.when(F.avg(name) != 0.5, F.round(F.avg(name))).alias(name)
        for name in label_cols
    )
    labels_by_id = (
        labels.select("doc_id", *label_cols)
        .groupBy("doc_id")
        .agg(*(F.avg(name).alias(name) for name in label_cols))
    )
    labels_by_text = (
        features_df.join(labels_by_id, "doc_id")
        .groupBy("text_hash")
        .agg(*majority_votes, F.max("n_terms").alias("n_terms"))
        .dropna(how="all", subset=list(label_cols))
    )
    labels_by_text, stats = measure(
        labels_by_text, rows=F.count("*"), terms=F.sum("n_terms")
    )
    return labels_by_text.filter(
        deterministic_uniform("text_hash") < _sampling_rate(max_rows, **stats)
    ).drop("n_terms")


class PseudoLabelSpec(NamedTuple):
    """A pseudo-label that assigns `value` to `label`, used to train the classifier at index `student`."""

    label: str
    student: int
    value: int


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    heads: Mapping[str, LabelHead],
    specs: Sequence[PseudoLabelSpec],
    confidence: float,
    max_rows: int,
) -> DataFrame:
    """Find pseudo-label candidates for each spec and hash-sample them. The `lesson` column holds the spec index."""
    logit_threshold = np.log(confidence / (1 - confidence))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = {
                label: head.evidence(batch["views"]) for label, head in heads.items()
            }
            for spec_idx, (label, student, value) in enumerate(specs):
                margins = evidence[label] if value else -evidence[label]
                is_candidate = (margins[:, 1 - student] >= logit_threshold) & (
                    np.abs(margins[:, student]) < logit_threshold
                )
                candidates = batch.select(["text_hash", "n_terms"]).filter(is_candidate)
                yield candidates.append_column(
                    "lesson", pa.array(np.full(len(candidates), spec_idx, np.int32))
                )

    candidates_df = unlabelled_df.mapInArrow(
        find_candidates, "text_hash bigint, n_terms int, lesson int"
    )
    candidates_df = materialize(candidates_df.distinct())
    sizes = (
        candidates_df.groupBy("lesson").agg(F.count("*"), F.sum("n_terms")).collect()
    )
    rates = {
        spec_idx: _sampling_rate(max_rows, rows, terms)
        for spec_idx, rows, terms in sizes
    }
    rate = F.lit([rates.get(spec_idx, 0.0) for spec_idx in range(len(specs))])[
        F.col("lesson")
    ]
    return candidates_df.filter(
        deterministic_uniform("text_hash", "lesson", rate) < rate
    ).drop("n_terms")


def cotrain(
    docs: DataFrame,
    labels: DataFrame,
    target_labels: Mapping[str, int] = TARGET_LABELS,
    metadata_cols: Sequence[str] = ("source", "lang"),
    max_labelled: int = 20_000,
    exchanges: int = 3,
    samples_per_exchange: int = 250,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train on labelled and unlabelled `docs` to predict the binary `labels` columns named in `target_labels`.

    The classifiers are fitted on a hash sample of `max_labelled` labelled texts. In each of the
    `exchanges` rounds, a classifier receives a sample of `samples_per_exchange` pseudo-labels per label
    and value. Both limits are expected sizes. Only these samples are collected to the driver.

    Null labels, labels with no matching document and documents with a null id provide no direct
    supervision. Duplicate rows and texts count once, and are ignored if their labels tie. Nulls in
    `metadata_cols` are treated as a regular category. If there are no labels, as with empty tables,
    the model keeps every document.
    """
    configure_arrow_batch_size(docs.sparkSession)
    views = _apply_to_views(lambda x: x, VIEWS_SCHEMA, metadata_cols).alias("views")
    features_df = docs.select(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), views
    )
    features_df = materialize(features_df.withColumn("n_terms", F.size("views.terms")))
    sampled_df = _sample_labelled_texts(
        features_df, labels, list(target_labels), max_labelled
    )
    sample = _collect_sample(
        features_df,
        sampled_df.withColumn(
            "held_out", deterministic_uniform("text_hash", F.lit(1)) < CALIBRATION_SHARE
        ),
    )
    is_held_out = sample["held_out"].to_numpy(zero_copy_only=False)
    ground_truth = {
        label: LabelledExamples(
            sample["views"], sample[label].to_numpy(zero_copy_only=False)
        )
        for label in target_labels
    }
    ground_truth = {
        label: examples
        for label, examples in ground_truth.items()
        if np.isfinite(examples.labels[~is_held_out]).any()
    }
    pseudo_labelled = {
        key: LabelledExamples(sample["views"][:0], np.empty(0))
        for key in product(ground_truth, range(len(CLASSIFIERS)))
    }
    specs = [
        PseudoLabelSpec(*key, value) for key in pseudo_labelled for value in (0, 1)
    ]

    def fit_head(label: str) -> LabelHead:
        examples = ground_truth[label]
        has_label = np.isfinite(ground_truth[label].labels)
        train_set = examples.where(has_label & ~is_held_out)
        classifiers = [
            classifier_cls.fit(*train_set.plus(pseudo_labelled[label, i]))
            for i, classifier_cls in enumerate(CLASSIFIERS)
        ]
        base_rate = (train_set.labels.sum() + 1) / (len(train_set.labels) + 2)
        return LabelHead.calibrated(
            classifiers, base_rate, examples.where(has_label & is_held_out)
        )

    # Arrow's memory pool retains the pages used to collect and sort the sample, and NumPy cannot reuse them.
    pa.default_memory_pool().release_unused()
    heads = {label: fit_head(label) for label in ground_truth}
    for _ in range(exchanges if heads else 0):
        unlabelled_df = features_df.join(
            F.broadcast(sampled_df.select("text_hash")), "text_hash", "left_anti"
        )
        pseudo_labels_df = _sample_pseudo_labels(
            unlabelled_df, heads, specs, confidence, samples_per_exchange
        )
        pseudo_batch = _collect_sample(features_df, pseudo_labels_df)
        log.info("The classifiers exchanged %d pseudo-labels.", len(pseudo_batch))
        if not len(pseudo_batch):
            break
        for spec_idx, (label, student, value) in enumerate(specs):
            candidates = LabelledExamples(
                pseudo_batch["views"], np.full(len(pseudo_batch), float(value))
            )
            pseudo_labelled[label, student] = pseudo_labelled[label, student].plus(
                candidates.where(pseudo_batch["lesson"].to_numpy() == spec_idx)
            )
        sampled_df = sampled_df.select("text_hash").union(
            pseudo_labels_df.select("text_hash")
        )
        heads = {label: fit_head(label) for label in ground_truth}
    return QualityModel(heads, dict(target_labels), tuple(metadata_cols))
