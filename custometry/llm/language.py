"""Language identification using unigram models that marginalise over all segmentations.

All languages share one fixed vocabulary of subword pieces, with per-language probabilities learned
by expectation-maximisation (EM). A text's likelihood under a language is summed over all possible
segmentations, which avoids bias towards the language a particular tokenizer was built for.
Pieces do not cross whitespace, so the sum factorises over words, each computed once per batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import collect_bounded, create_local_df, materialize
from custometry.llm.batches import iter_chunk_slices, split_words
from custometry.llm.corpus import (
    text_or_empty,
    deterministic_uniform,
    configure_arrow_batch_size,
)
from custometry.llm.lattice import Lattice, Vocabulary

UNDETERMINED = "und"
# Exceeds the number of ISO 639-3 codes, so a column with more distinct values is not a language column.
MAX_LANGUAGES = 10_000
# Probability mass distributed uniformly, so that unseen pieces get the same penalty in every language.
SMOOTHING = 0.01
# Fraction of words assumed to come from any language, so that no single word dominates the prediction.
FOREIGN_SHARE = 0.05
_LATTICE_CELLS = 2**20
_CHUNK_CELLS = 2**25


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word, strip non-letters and prepend a space."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", "")
    return pc.utf8_replace_slice(letters, 0, 0, " ")


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language identification model. `log_probs` has one row per piece and one column per language."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def _word_evidence(self, normalized_words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood given each text language, up to a per-word constant."""
        log_likelihoods = Lattice(normalized_words, self.vocabulary).log_likelihoods(
            self.log_probs
        )
        likelihood_ratios = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return np.log(
            (1 - FOREIGN_SHARE) * likelihood_ratios
            + FOREIGN_SHARE * likelihood_ratios.mean(axis=1, keepdims=True)
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        n_languages = len(self.languages)
        word_has_letter = _has_letter(words.distinct)
        best_idx = np.full(len(texts), n_languages)
        scores = np.zeros(len(texts))
        if n_languages and word_has_letter.any():
            normalized_words = _normalize_words(words.distinct.filter(word_has_letter))
            chunks = iter_chunk_slices(normalized_words, _LATTICE_CELLS // n_languages)
            word_evidence = np.zeros((n_languages, len(word_has_letter)))
            word_evidence[:, word_has_letter] = np.vstack(
                [self._word_evidence(normalized_words[chunk]) for chunk in chunks]
            ).T
            text_evidence = np.column_stack(
                [
                    np.bincount(words.rows, evidence[words.codes], len(texts))
                    for evidence in word_evidence
                ]
            )
            text_has_letter = (
                np.bincount(words.rows, word_has_letter[words.codes], len(texts)) > 0
            )
            log_joint = text_evidence[text_has_letter] + self.log_priors
            best_idx[text_has_letter] = log_joint.argmax(axis=1)
            scores[text_has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.record_batch(
            {"lang_pred": predictions, "score": scores}
        ).to_struct_array()

    def identify(self, text: Column) -> Column:
        """Return a struct with the whole text's most likely language (`lang_pred`) and its posterior probability (`score`).

        Ties go to the first language in code point order. Texts that are null or contain no letters get
        `und` with a score of 0, as do all texts if the model has no languages.
        """

        @F.arrow_udf("struct<lang_pred string, score double>")
        def predict(texts: pa.Array) -> pa.Array:
            chunks = iter_chunk_slices(
                texts, _CHUNK_CELLS // max(4, len(self.languages))
            )
            return pa.concat_arrays([self._predict(texts[chunk]) for chunk in chunks])

        return predict(F.coalesce(text, F.lit("")))


def _count_words(samples: DataFrame) -> DataFrame:
    """Count the occurrences of each normalized word (`spelling`) per `language`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in iter_chunk_slices(batch["text"])):
                words = split_words(rows["text"])
                packed_keys = (
                    rows["language"].to_numpy()[words.rows] << 32 | words.codes
                )
                packed_keys, counts = np.unique(
                    packed_keys[_has_letter(words.distinct)[words.codes]],
                    return_counts=True,
                )
                normalized_words = _normalize_words(words.distinct).take(
                    packed_keys & 0xFFFFFFFF
                )
                yield pa.record_batch(
                    {
                        "language": packed_keys >> 32,
                        "spelling": normalized_words,
                        "n": counts,
                    }
                )

    partial_counts = samples.mapInArrow(
        count_partition, "language bigint, spelling string, n bigint"
    )
    return partial_counts.groupBy("language", "spelling").agg(F.sum("n").alias("n"))


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. Only one expected count per piece and language is collected to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(log_probs)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                for rows in (
                    language_batch[chunk]
                    for chunk in iter_chunk_slices(
                        language_batch["spelling"], _LATTICE_CELLS
                    )
                ):
                    lattice = Lattice(rows["spelling"], vocabulary)
                    totals[:, language] += lattice.expected_counts(
                        log_probs[:, language].copy(), rows["n"].to_numpy()
                    )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "expected": totals.flat[nonzero_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell bigint, expected double"
    )
    aggregated = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    counts = np.zeros_like(log_probs)
    counts.flat[aggregated["cell"].to_numpy()] = aggregated["expected"].to_numpy()
    return np.log(
        (1 - SMOOTHING) * counts / counts.sum(axis=0).clip(1.0)
        + SMOOTHING / len(counts)
    )


def fit_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    documents_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities on `text` for each value of `lang`.

    Languages with more than `documents_per_language` texts are hash-sampled down to that expected size.
    Rows with a null `lang` or no letters are ignored, and duplicate rows are not deduplicated.
    An empty table produces a model with no languages.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = sorted(
        collect_bounded(
            labelled_df.select("lang").groupBy("lang").count(),
            MAX_LANGUAGES,
            "languages",
        )
    )
    sampling_rates = [
        (lang, lang_idx, documents_per_language / n)
        for lang_idx, (lang, n) in enumerate(lang_counts)
    ]
    samples = (
        labelled_df.select(
            "lang",
            text_or_empty().alias("text"),
            deterministic_uniform("doc_id", "text").alias("draw"),
        )
        .join(
            F.broadcast(
                create_local_df(
                    docs.sparkSession,
                    sampling_rates,
                    "lang string, language bigint, rate double",
                )
            ),
            "lang",
        )
        .filter(F.col("draw") < F.col("rate"))
    )
    word_counts = materialize(_count_words(samples.select("language", "text")))

    vocabulary = Vocabulary(pieces)
    log_probs = np.full(
        (len(vocabulary.pieces), len(lang_counts)), -np.log(len(vocabulary.pieces))
    )
    for _ in range(iterations):
        log_probs = _run_em_step(word_counts, vocabulary, log_probs)
    doc_counts = np.array([n for _, n in lang_counts], float)
    return LanguageModel(
        vocabulary,
        [lang for lang, _ in lang_counts],
        np.log(doc_counts / doc_counts.sum()),
        log_probs,
    )
