"""Explainable propensity models: feature selection, fitting, and in-sample, k-fold and out-of-time validation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from custometry.execution import run_concurrently, create_local_df, measure
from custometry.functions.levels import level_name
from custometry.functions.numeric import coalesce_zero, ratio
from custometry.operators.cooccurrence import count_co_occurrences
from custometry.operators.equations import DesignSpec
from custometry.operators.logistic import (
    Z_95,
    LogisticModel,
    TrainingSample,
    fit_logistic,
    fit_logistic_models,
    predict_probability_by_model,
)
from custometry.operators.ordering import add_rank
from custometry.operators.validation import SCORE_COL, rank_by_score, compute_roc_auc

CHECKS = ("in_sample", "cross_validated", "out_of_time")
RIDGE = 0.5
CANDIDATES_AT_ONCE = 200
NEARLY_COLLINEAR = 0.8


@dataclass(frozen=True)
class TrainingCells:
    """Entities aggregated into one cell per combination of `factors` levels, with per-fold totals.

    Each cell holds the entity counts `n`, `events` and `later_events`, and per-fold counts in the
    arrays `fold_n` and `fold_events`.
    """

    cells: DataFrame
    factors: Sequence[str]
    fold_rows: list[int]
    fold_events: list[int]
    later_events: int

    @property
    def rows(self) -> int:
        return sum(self.fold_rows)

    @property
    def events(self) -> int:
        return sum(self.fold_events)

    def without(self, fold: int) -> "TrainingCells":
        """Return the training cells excluding `fold`, with the remaining folds combined into one."""
        cells = self.cells.select(*self.factors, *_counts_excluding_fold(fold)).filter(
            F.col("n") > 0
        )
        n_rows = self.rows - self.fold_rows[fold]
        n_events = self.events - self.fold_events[fold]
        return TrainingCells(cells, self.factors, [n_rows], [n_events], 0)


def _counts_excluding_fold(fold: int) -> list[Column]:
    return [
        (F.col(count_col) - F.col(f"fold_{count_col}")[fold]).alias(count_col)
        for count_col in ("n", "events")
    ]


def build_training_cells(
    entities: DataFrame,
    factors: Sequence[str],
    label_col: str,
    holdout_label_col: str | None = None,
    folds: int = 1,
) -> TrainingCells:
    """Aggregate entities into cells in one pass; all fitting and validation then reads the cells.

    `holdout_label_col` flags entities that converted in the holdout period. It is used only by
    `evaluate_model`, never for fitting. Folds are assigned by hashing the entity ID, so they are
    deterministic across reruns and task retries.
    """
    fold_conditions = [F.col("fold") == fold for fold in range(folds)]
    cells = (
        entities.withColumn("fold", F.pmod(F.xxhash64("entity_id"), F.lit(folds)))
        .groupBy(*factors)
        .agg(
            F.count("*").alias("n"),
            F.sum(label_col).alias("events"),
            F.sum(holdout_label_col or F.lit(0)).alias("later_events"),
            F.array(*map(F.count_if, fold_conditions)).alias("fold_n"),
            F.array(
                *(
                    F.count_if(in_fold & (F.col(label_col) == 1))
                    for in_fold in fold_conditions
                )
            ).alias("fold_events"),
        )
    )

    def sum_per_fold(counts_col: str) -> Column:
        return F.array(
            *(coalesce_zero(F.sum(F.col(counts_col)[fold])) for fold in range(folds))
        )

    cells, totals = measure(
        cells,
        rows=sum_per_fold("fold_n"),
        events=sum_per_fold("fold_events"),
        later=coalesce_zero(F.sum("later_events")),
    )
    return TrainingCells(
        cells, factors, list(totals["rows"]), list(totals["events"]), totals["later"]
    )


def _count_by_level(training: TrainingCells) -> DataFrame:
    """Count entities (`n`) and positive labels (`events`) per `factor` and `term`."""
    levels = [
        F.struct(F.lit(name).alias("factor"), level_name(name).alias("term"))
        for name in training.factors
    ]
    return (
        training.cells.select(F.inline(F.array(*levels)), "n", "events")
        .groupBy("factor", "term")
        .agg(F.sum("n").alias("n"), F.sum("events").alias("events"))
    )


def _build_design_from_levels(levels: Sequence[Row]) -> DesignSpec:
    terms_by_factor: dict[str, list[str]] = {}
    for level in sorted(levels, key=lambda level: level.term):
        terms_by_factor.setdefault(level.factor, []).append(level.term)
    return DesignSpec(terms_by_factor)


def build_full_design(
    training: TrainingCells, min_events: Mapping[str, int]
) -> DesignSpec:
    """Build a design with a term for each level with enough events; pool the rest into their factor's baseline.

    The baseline is the factor's most frequent level. A level whose expected event count reaches
    `min_events` keeps its term even with fewer observed events, since their absence is informative.
    There is no other limit on the terms, and only qualifying levels are collected to the driver.
    """
    min_events_map = F.create_map(
        *(
            F.lit(item)
            for name in training.factors
            for item in (name, min_events.get(name, 1))
        )
    )
    support = F.greatest(
        "events", F.col("n") * (training.events / max(training.rows, 1))
    )
    supported_levels = _count_by_level(training).filter(
        support >= min_events_map[F.col("factor")]
    )
    levels_by_size = sorted(
        supported_levels.collect(), key=lambda level: (-level.n, level.term)
    )
    baselines = {level.factor: level.term for level in reversed(levels_by_size)}
    return _build_design_from_levels(
        [level for level in levels_by_size if level.term != baselines[level.factor]]
    )


def compute_indicator_covariance(
    training: TrainingCells, terms: Sequence[str]
) -> np.ndarray:
    """Compute the covariance matrix of the 0/1 indicator terms over all entities."""
    term_index = {term: i for i, term in enumerate(terms)}
    joint_freq = np.zeros((len(terms), len(terms)))
    if terms:
        active_terms = F.filter(
            F.array(*map(level_name, training.factors)), lambda term: term.isin(*terms)
        )
        for a, b, n in count_co_occurrences(
            training.cells.select(active_terms.alias("terms"), "n"), "terms", "n"
        ).collect():
            joint_freq[term_index[a], term_index[b]] = joint_freq[
                term_index[b], term_index[a]
            ] = (n / training.rows)
    return joint_freq - np.outer(np.diag(joint_freq), np.diag(joint_freq))


def _score_candidate_levels(training: TrainingCells) -> DataFrame:
    """Compute each level's `chi_square` statistic against the label, keeping levels where it is positive."""
    base_rate = training.events / max(training.rows, 1)
    n = F.col("n").cast("double")
    variance = n * (1 - n / max(training.rows, 1)) * (base_rate * (1 - base_rate))
    chi_square = F.try_divide((F.col("events") - n * base_rate) ** 2, variance)
    return (
        _count_by_level(training)
        .withColumn("chi_square", chi_square)
        .filter(F.col("chi_square") > 0)
    )


@dataclass(frozen=True)
class FeatureSelection:
    """Feature selection result: the reduced design, the covariance of its terms, and the candidate levels."""

    design: DesignSpec
    covariance: np.ndarray
    candidates: DataFrame
    n_considered: int

    def decisions(self) -> DataFrame:
        """Return each candidate's `signal_rank`, `term`, `chi_square` and selection `decision`."""
        decision = (
            F.when(F.col("term").isin(self.design.terms), "selected")
            .when(F.col("signal_rank") <= self.n_considered, "collinear")
            .otherwise("over_budget")
        )
        ranked_df = add_rank(
            self.candidates, [], [F.desc("chi_square"), "term"], "signal_rank"
        )
        return ranked_df.select(
            F.col("signal_rank").cast("int"),
            "term",
            "chi_square",
            decision.alias("decision"),
        )


def select_design_within_budget(
    training: TrainingCells, budget: int
) -> FeatureSelection:
    """Greedily select up to `budget` levels in descending order of chi-square against the label.

    A level is skipped if the selected terms explain at least `NEARLY_COLLINEAR` of its variance:
    fitted together, collinear terms cancel out and both look insignificant. Candidates are collected
    one page at a time until the budget is reached.
    """
    candidates, selected_levels, covariance, n_considered = (
        _score_candidate_levels(training),
        [],
        np.zeros((0, 0)),
        0,
    )
    sorted_df = candidates.orderBy(F.desc("chi_square"), "term")
    while len(selected_levels) < budget and (
        page := sorted_df.offset(n_considered).limit(CANDIDATES_AT_ONCE).collect()
    ):
        levels, selected_indices = [*selected_levels, *page], list(
            range(len(selected_levels))
        )
        covariance = compute_indicator_covariance(
            training, [level.term for level in levels]
        )
        for i in range(len(selected_levels), len(levels)):
            if len(selected_indices) == budget:
                break
            cross_cov = covariance[selected_indices, i]
            n_considered = n_considered + 1
            explained_variance = cross_cov @ np.linalg.solve(
                covariance[np.ix_(selected_indices, selected_indices)], cross_cov
            )
            if explained_variance < NEARLY_COLLINEAR * covariance[i, i]:
                selected_indices.append(i)
        selected_levels, covariance = [levels[i] for i in selected_indices], covariance[
            np.ix_(selected_indices, selected_indices)
        ]

    design = _build_design_from_levels(selected_levels)
    terms = [level.term for level in selected_levels]
    term_order = [terms.index(term) for term in design.terms]
    return FeatureSelection(
        design, covariance[np.ix_(term_order, term_order)], candidates, n_considered
    )


def fit_propensity(training: TrainingCells, design: DesignSpec) -> LogisticModel:
    """Fit the design on all entities."""
    return fit_logistic(training.cells, design, training.rows, training.events, RIDGE)


def score_and_rank(
    model: LogisticModel, entities: DataFrame, label_col: str
) -> DataFrame:
    """Score the materialized entities and add `call_rank` for prospects (label 0). Only prospects are sorted."""
    scored_df = entities.select(
        "entity_id", label_col, model.probability().alias(SCORE_COL)
    )
    is_prospect = F.col(label_col) == 0
    return rank_by_score(scored_df.filter(is_prospect)).unionByName(
        scored_df.filter(~is_prospect), allowMissingColumns=True
    )


def evaluate_model(
    training: TrainingCells,
    model: LogisticModel,
    fold_models: Mapping[int, LogisticModel] | None = None,
) -> DataFrame:
    """Compute `n_rows`, `positives` and `auc` for each `check_name` in one pass over the cells.

    'in_sample' evaluates the model on its training data, and 'out_of_time' on later conversions
    among unconverted entities. With `fold_models`, 'cross_validated' scores each entity with the
    model that held out its fold. The AUC is null if any of a check's models saw only one class.
    """
    models, eval_sets = [model], []

    def add_eval_set(
        check_name: str, model_index: int, n_rows: Column, positives: Column
    ) -> None:
        fields = {
            "check_name": F.lit(check_name),
            "which": F.lit(model_index),
            "won": positives,
            "lost": n_rows - positives,
        }
        eval_sets.append(F.struct(*(expr.alias(name) for name, expr in fields.items())))

    add_eval_set("in_sample", 0, F.col("n"), F.col("events"))
    add_eval_set("out_of_time", 0, F.col("n") - F.col("events"), F.col("later_events"))
    trained_by_check = dict.fromkeys(
        ["in_sample", "out_of_time"], model.saw_both_classes
    )
    if fold_models is not None:
        trained_by_check["cross_validated"] = all(
            fold_model.saw_both_classes for fold_model in fold_models.values()
        )
        for fold, fold_model in fold_models.items():
            add_eval_set(
                "cross_validated",
                len(models),
                F.col("fold_n")[fold],
                F.col("fold_events")[fold],
            )
            models.append(fold_model)

    positives, negatives = F.col("won"), F.col("lost")
    eval_df = training.cells.select(
        *training.factors, F.inline(F.array(*eval_sets))
    ).filter(positives + negatives > 0)
    auc_df = compute_roc_auc(
        eval_df.withColumn(
            SCORE_COL, predict_probability_by_model(models, F.col("which"))
        ),
        positives,
        negatives,
        ["check_name"],
    )
    checks_df = create_local_df(
        training.cells.sparkSession,
        trained_by_check.items(),
        "check_name string, trained boolean",
    )
    return checks_df.join(auc_df, "check_name", "left").select(
        "check_name",
        coalesce_zero(F.col("positives") + F.col("negatives")).alias("n_rows"),
        coalesce_zero("positives").alias("positives"),
        F.when(F.col("trained"), F.col("auc")).alias("auc"),
    )


def fit_and_validate(
    training: TrainingCells, select_design: Callable[[TrainingCells], DesignSpec]
) -> tuple[LogisticModel, DataFrame]:
    """Select terms and fit on all data and with each fold held out; return the full model and its evaluation.

    Supervised feature selection is part of fitting. Running it once for all folds would leak each
    fold's labels into its own model, and noise would cross-validate as signal.
    """
    folds = [fold for fold, n_rows in enumerate(training.fold_rows) if n_rows]
    splits = [training, *map(training.without, folds)]
    designs = run_concurrently(training.cells.sparkSession, select_design, splits)
    count_exprs = [(F.col("n"), F.col("events")), *map(_counts_excluding_fold, folds)]
    samples = [
        TrainingSample(design, split.rows, split.events, *counts)
        for design, split, counts in zip(designs, splits, count_exprs)
    ]
    model, *fold_models = fit_logistic_models(training.cells, samples, RIDGE)
    return model, evaluate_model(training, model, dict(zip(folds, fold_models)))


def summarize_factor_effects(
    training: TrainingCells, model: LogisticModel
) -> DataFrame:
    """Return adjusted and raw effects per `factor` and `level`, for a model with one baseline per factor.

    The raw effect is that of a single-factor model and is computed from the counts. A level that is
    significant only in its raw effect is confounded with another predictor.
    """
    level_counts = _count_by_level(training)
    negatives = F.col("n") - F.col("events")
    variance = ratio(1, "events") + ratio(1, negatives)
    log_odds_df = level_counts.withColumns(
        {"log_odds": F.log(ratio("events", negatives)), "variance": variance}
    )
    levels = log_odds_df.join(
        model.coefficient_table(level_counts.sparkSession), "term", "left"
    )
    is_baseline = F.col("coefficient").isNull()
    baselines = levels.filter(is_baseline).select(
        "factor", F.struct("log_odds", "variance").alias("baseline")
    )
    raw_coefficient = F.when(
        ~is_baseline, F.col("log_odds") - F.col("baseline.log_odds")
    )
    raw_std_error = F.when(
        ~is_baseline, F.sqrt(F.col("variance") + F.col("baseline.variance"))
    )
    finding = (
        F.when(is_baseline, "baseline")
        .when(F.col("significant"), "predicts")
        .when(F.abs(raw_coefficient) > Z_95 * raw_std_error, "only_appears_to")
        .otherwise("no_signal")
    )
    return levels.join(F.broadcast(baselines), "factor").select(
        "factor",
        F.substr("term", F.length("factor") + 2).alias("level"),
        F.col("n").alias("n_entities"),
        F.col("events").alias("positives"),
        "coefficient",
        "std_error",
        raw_coefficient.alias("raw_coefficient"),
        raw_std_error.alias("raw_std_error"),
        finding.alias("finding"),
    )
