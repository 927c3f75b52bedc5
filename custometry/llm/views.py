"""Feature extraction and classifiers for the two document views used in co-training.

The content view contains only the terms in the text. The page view contains only source metadata
and layout features. Neither view includes the other's features.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from custometry.llm.batches import TokenizedWords, lengths_to_offsets, split_words

TERM_BITS = 22
TAG_BUCKETS = 256
# A term is selected if its G statistic reaches this (p is about 0.0001) and it changes the odds at least threefold.
MIN_EVIDENCE = 15.0
MIN_ODDS_RATIO = 3.0

VIEWS_SCHEMA = "struct<terms array<int>, layout array<float>, tags array<int>>"
_LETTERS = r"[\p{L}\p{M}]+"
_NOT_LETTERS = r"[^\p{L}\p{M}]+"


def _hash_terms(strings: pa.Array) -> np.ndarray:
    return (
        np.fromiter(
            map(zlib.crc32, strings.cast(pa.binary()).to_numpy(False)), np.int64
        )
        % 2**TERM_BITS
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _extract_term_features(
    words: TokenizedWords, row_word_pairs: np.ndarray, letters: pa.Array, n_texts: int
) -> pa.Array:
    """Return each text's distinct term ids: hashed words, hashed non-letter patterns and repeated-word run lengths."""
    rows = row_word_pairs >> 32
    codes = row_word_pairs & 0xFFFFFFFF
    word_hashes = _hash_terms(pc.utf8_lower(letters))
    patterns = pc.replace_substring_regex(
        words.distinct, _LETTERS, " "
    ).dictionary_encode()
    pattern_hashes = _hash_terms(patterns.dictionary)[patterns.indices.to_numpy()]
    run_starts = np.flatnonzero(np.diff(words.rows << 32 | words.codes, prepend=-1))
    run_lengths = np.diff(run_starts, append=len(words.codes))
    is_repeated = run_lengths > 1
    run_features = words.rows[run_starts[is_repeated]] << TERM_BITS | np.minimum(
        run_lengths[is_repeated], 5
    )
    features = _sorted_distinct(
        np.r_[
            rows << TERM_BITS | word_hashes[codes],
            rows << TERM_BITS | pattern_hashes[codes],
            run_features,
        ]
    )
    offsets = lengths_to_offsets(np.bincount(features >> TERM_BITS, minlength=n_texts))
    return pa.ListArray.from_arrays(offsets, (features % 2**TERM_BITS).astype(np.int32))


def _extract_layout_features(
    texts: pa.Array,
    words: TokenizedWords,
    row_word_pairs: np.ndarray,
    letters: pa.Array,
) -> pa.Array:
    """Return each text's length, line structure, lexical diversity and typography features."""

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return np.bincount(
            words.rows,
            word_values.to_numpy(zero_copy_only=False)[words.codes],
            len(texts),
        )

    n_words = np.bincount(words.rows, minlength=len(texts)).clip(1)
    n_chars = sum_per_text(pc.utf8_length(words.distinct)).clip(1)
    n_distinct = np.bincount(row_word_pairs >> 32, minlength=len(texts)).clip(1)
    features = np.column_stack(
        [
            np.log(n_words),
            np.log(n_words / (pc.count_substring(texts, "\n").to_numpy() + 1)),
            np.log(n_chars / n_words),
            np.log(n_distinct / n_words),
            sum_per_text(pc.utf8_length(letters)) / n_chars,
            sum_per_text(pc.equal(letters, "")) / n_words,
            sum_per_text(pc.utf8_is_upper(letters)) / n_words,
        ]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * features.shape[1],
        features.astype(np.float32).ravel(),
    )


def extract_views(texts: pa.Array, tags: pa.Array) -> pa.StructArray:
    """Extract the content and page views for a batch of documents. `tags` holds their metadata hash buckets."""
    words = split_words(texts)
    row_word_pairs = _sorted_distinct(words.rows << 32 | words.codes)
    letters = pc.replace_substring_regex(words.distinct, _NOT_LETTERS, "")
    views = {
        "terms": _extract_term_features(words, row_word_pairs, letters, len(texts)),
        "layout": _extract_layout_features(texts, words, row_word_pairs, letters),
    }
    return pa.record_batch({**views, "tags": tags}).to_struct_array()


class SparseMatrix(NamedTuple):
    """A sparse design matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> Self:
        """Build a sparse matrix from a dense one."""
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the column weights and add the intercept, the last element of `weights`."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])
            + weights[-1]
        )

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by `residuals` and append their sum as the intercept gradient."""
        return np.append(
            np.bincount(
                self.columns, self.values * residuals[self.rows], self.shape[1]
            ),
            residuals.sum(),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic_weights(
    design: SparseMatrix,
    labels: np.ndarray,
    ridge: float,
    prior: Sequence[float] | None = None,
) -> np.ndarray:
    """Fit logistic regression, L2-regularized towards `prior`, with the Newton conjugate gradient method."""
    prior = np.zeros(design.shape[1] + 1) if prior is None else np.array(prior, float)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.logits(weights)
        return (
            np.sum(np.logaddexp(0.0, logits) - labels * logits)
            + ridge * np.sum((weights - prior) ** 2) / 2
        )

    weights, loss = prior, compute_loss(prior)
    while True:
        probs = sigmoid(design.logits(weights))
        neg_gradient = -design.gradient(probs - labels) - ridge * (weights - prior)
        step = np.zeros_like(weights)
        residual = neg_gradient
        direction = neg_gradient
        while residual @ residual > max(0.01 * neg_gradient @ neg_gradient, 1e-12):
            hessian_product = (
                design.gradient(probs * (1 - probs) * design.logits(direction))
                + ridge * direction
            )
            step_size = residual @ residual / (direction @ hessian_product)
            step = step + step_size * direction
            next_residual = residual - step_size * hessian_product
            residual, direction = next_residual, next_residual + direction * (
                next_residual @ next_residual
            ) / (residual @ residual)
        while (candidate_loss := compute_loss(weights + step)) > loss:
            step /= 2
        weights, improvement, loss = (
            weights + step,
            loss - candidate_loss,
            candidate_loss,
        )
        if improvement <= 0.001 * loss:
            return weights


def _entries(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array, returning the row index and value of each element."""
    lengths = pc.list_value_length(lists).to_numpy()
    return (
        np.repeat(np.arange(len(lists), dtype=np.int32), lengths),
        lists.flatten().to_numpy(),
    )


def _select_informative_terms(terms: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Select terms associated with the label by G-test and odds ratio. The remaining terms would only add noise."""
    rows, term_ids = _entries(terms)
    frequencies = np.bincount(term_ids, minlength=1)
    candidates = np.flatnonzero(frequencies > 1)
    positive_counts = np.bincount(
        term_ids[(labels > 0)[rows]], minlength=len(frequencies)
    )[candidates]
    present_counts = np.stack(
        [frequencies[candidates] - positive_counts, positive_counts]
    )
    observed = (
        np.stack(
            [
                present_counts,
                np.array([[len(labels) - labels.sum()], [labels.sum()]])
                - present_counts,
            ]
        )
        + 1e-9
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / max(1, len(labels))
    )
    g_statistic = 2 * np.sum(observed * np.log(observed / expected), axis=(0, 1))
    abs_log_odds_ratio = np.abs(
        np.log(observed[0, 0] * observed[1, 1] / (observed[0, 1] * observed[1, 0]))
    )
    selected = np.flatnonzero(
        (g_statistic >= MIN_EVIDENCE) & (abs_log_odds_ratio >= np.log(MIN_ODDS_RATIO))
    )
    return candidates[selected]


@dataclass(frozen=True)
class ContentClassifier:
    """Logistic regression on binary term-presence features."""

    terms: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _design(views: pa.StructArray, terms: np.ndarray) -> SparseMatrix:
        rows, term_ids = _entries(views.field("terms"))
        in_vocab = np.flatnonzero(np.isin(term_ids, terms, kind="table"))
        return SparseMatrix(
            rows[in_vocab],
            np.searchsorted(terms, term_ids[in_vocab]),
            np.ones(len(in_vocab)),
            (len(views), len(terms)),
        )

    @classmethod
    def fit(cls, views: pa.StructArray, labels: np.ndarray) -> Self:
        """Select informative terms and fit their weights."""
        terms = _select_informative_terms(views.field("terms"), labels)
        return cls(
            terms, fit_logistic_weights(cls._design(views, terms), labels, ridge=0.3)
        )

    def logits(self, views: pa.StructArray) -> np.ndarray:
        """Return the log odds of label 1."""
        return self._design(views, self.terms).logits(self.weights)


@dataclass(frozen=True)
class PageClassifier:
    """Logistic regression on hashed metadata values and standardized layout features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _design(
        views: pa.StructArray, mean: np.ndarray, std: np.ndarray
    ) -> SparseMatrix:
        layout = SparseMatrix.of(
            (views.field("layout").flatten().to_numpy().reshape(-1, len(mean)) - mean)
            / std
        )
        rows, tags = _entries(views.field("tags"))
        columns = np.r_[layout.columns + TAG_BUCKETS, tags]
        values = np.r_[layout.values, np.ones(len(tags))]
        return SparseMatrix(
            np.r_[layout.rows, rows],
            columns,
            values,
            (len(views), TAG_BUCKETS + len(mean)),
        )

    @classmethod
    def fit(cls, views: pa.StructArray, labels: np.ndarray) -> Self:
        """Standardize the layout features and fit layout and metadata weights. Requires at least one document."""
        layout = (
            views.field("layout")
            .flatten()
            .to_numpy()
            .reshape(len(views), -1)
            .astype(float)
        )
        mean = layout.mean(axis=0)
        std = layout.std(axis=0).clip(0.01)
        return cls(
            mean,
            std,
            fit_logistic_weights(cls._design(views, mean, std), labels, ridge=1.0),
        )

    def logits(self, views: pa.StructArray) -> np.ndarray:
        """Return the log odds of label 1."""
        return self._design(views, self.centre, self.spread).logits(self.weights)
