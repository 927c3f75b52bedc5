"""Test the fitted models against brute-force fits and holdout accuracy, since they have no reference SQL."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.operators import propensity
from custometry.operators.equations import DesignSpec
from custometry.operators.logistic import fit_logistic
from custometry.operators.specification import variance_inflation
from custometry.operators.validation import (
    SCORE_COL,
    compute_calibration_deciles,
    compute_roc_auc,
)
from custometry.plans import (
    conversions_sql,
    features_sql,
    inputs_sql,
    models,
    specification,
)
from custometry.sources.publishing import get_latest_publication
from tests import brute_force
from tests.compare import assert_rows_equal, run_sql
from tests.rows import day
from tests.variants import copy_tables


def load_feature_snapshot(
    data_dir, freeze_date="2024-01-01", family="flagship"
) -> pd.DataFrame:
    return run_sql(
        data_dir, features_sql.feature_snapshot_sql(freeze_date, family)
    ).df()


def make_synthetic_market(spark, signal: float, rows: int = 3000):
    """Generate entities whose purchase probability depends on `kind`, with effect size `signal`.

    `twin` is nearly collinear with the null level of `kind`, and `noise` is independent of the labels.
    """
    rng = np.random.default_rng(5)
    kind = rng.integers(0, 3, rows)
    probability = 1 / (1 + np.exp(2 - signal * kind))
    converted_early = rng.random(rows) < probability
    pdf = pd.DataFrame(
        {
            "entity_id": np.arange(rows),
            "kind": np.array(["a", "b", None])[kind],
            "twin": ((kind == 2) ^ (rng.random(rows) < 0.01)).astype(int),
            "noise": rng.integers(0, 120, rows),
            "early": converted_early.astype(int),
            "late": (~converted_early & (rng.random(rows) < probability)).astype(int),
        }
    )
    schema = "entity_id bigint, kind string, twin int, noise int, early int, late int"
    return create_local_df(spark, pdf.itertuples(index=False), schema)


def test_auc_counts_ties_as_half_and_requires_both_classes(strained):
    rows = [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.1, 0), ("b", 0.3, 1)]
    scored_df = create_local_df(
        strained, rows, f"family string, {SCORE_COL} double, won int"
    )
    assert_rows_equal(
        compute_roc_auc(scored_df, F.col("won"), 1 - F.col("won"), ["family"]),
        [("a", 2, 2, 0.875), ("b", 1, 0, None)],
    )


def test_larger_deciles_come_first_and_factor_is_null_without_positives(strained):
    rows = [(i, 0.5, int(i == 0)) for i in range(23)]
    scored_df = create_local_df(
        strained, rows, f"entity_id int, {SCORE_COL} double, won int"
    )
    remaining_deciles = [
        (decile, 3 if decile <= 3 else 2, 0.5, 0.0, None) for decile in range(2, 11)
    ]
    assert_rows_equal(
        compute_calibration_deciles(scored_df, "won"),
        [(1, 3, 0.5, 0.3333, 1.5), *remaining_deciles],
    )


@pytest.mark.parametrize("tables", ["sample", "hostile"])
def test_coefficients_match_row_level_fit(request, spark, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    rows = run_sql(
        data_dir,
        f"from {inputs_sql.labelled_population_sql('2024-01-01', 'flagship')} where founded_year is not null",
    ).df()
    is_large = rows.employee_band.isin(["50-249", "250+"])
    age = 2024 - rows.founded_year
    terms = {
        "intercept": 1,
        "is_municipal": rows.legal_form_code == "MUNI",
        "is_education": rows.legal_form_code == "EDU",
        "is_professional": rows.legal_form_code == "LAW",
        "is_large": is_large,
        "age": age,
        "is_large:age": is_large * age,
    }
    betas, std_errors = brute_force.fit_logistic_regression(
        pd.DataFrame(terms).to_numpy(float), rows.bought.to_numpy(float)
    )
    coefficients_df = models.propensity_coefficients(
        spark, data_dir, out_dir=str(tmp_path)
    )
    actual = coefficients_df.toPandas().set_index("term").loc[[*terms]]
    assert actual.coefficient.to_numpy() == pytest.approx(betas, rel=1e-7)
    assert actual.std_error.to_numpy() == pytest.approx(std_errors, rel=1e-7)
    assert actual.ci_low.to_numpy() == pytest.approx(
        betas - 1.959964 * std_errors, abs=1e-7
    )
    assert (actual.significant == (actual.ci_low * actual.ci_high > 0)).all()
    assert get_latest_publication(
        spark, f"{tmp_path}/coefficients/flagship/2024-01-01"
    ).manifest["notes"]["converged"]


@pytest.mark.parametrize(
    "cells", [[(0, 0, 9, 2), (1, 2, 9, 5)], [(0, 1, 9, 0), (1, 0, 9, 9), (0, 0, 5, 0)]]
)
def test_fit_reports_non_convergence_on_collinear_or_separable_data(spark, cells):
    design = DesignSpec({}, ["x", "y"])
    counts_df = create_local_df(spark, cells, "x int, y int, n int, events int")
    model = fit_logistic(
        counts_df,
        design,
        sum(cell[2] for cell in cells),
        sum(cell[3] for cell in cells),
    )
    assert not model.converged
    assert model.coefficient_table(spark).count() == 3


def test_vif_matches_per_feature_regressions(spark, hostile):
    rows = load_feature_snapshot(hostile, "2025-01-01").dropna(
        subset="entity_age_years"
    )
    rows["is_public_admin"] = rows.industry_group == "84"
    vif_df = specification.variance_inflation(spark, hostile)
    x = rows[[row.feature_name for row in vif_df.collect()]].astype(float)
    assert len(x.columns) == 7
    assert_rows_equal(
        vif_df,
        [
            (
                name,
                1 / (1 - brute_force.r_squared(x.drop(columns=name), x[name])),
                False,
            )
            for name in x
        ],
    )


def test_constant_and_linearly_dependent_features_are_singular(spark):
    rows = [(a, b, a + b, 7, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    df = create_local_df(
        spark,
        [*rows, (None, 1, 1, 1, 1)],
        "a int, b int, total int, constant int, free int",
    )
    singular = [(name, None, True) for name in ("a", "b", "total", "constant")]
    assert_rows_equal(
        variance_inflation(df, df.columns), [*singular, ("free", 1.0, False)]
    )


def test_validation_metrics_match_row_level_scoring(spark):
    entities_df = make_synthetic_market(spark, signal=1.2)
    training = propensity.build_training_cells(
        entities_df, ["kind"], "early", "late", folds=3
    )
    model, checks_df = propensity.fit_and_validate(
        training, lambda split: propensity.build_full_design(split, {})
    )
    scored = entities_df.withColumn(SCORE_COL, model.probability()).toPandas()
    unconverted = scored[scored.early == 0]
    metrics = {row.check_name: row[1:] for row in checks_df.collect()}
    assert metrics["in_sample"] == pytest.approx(
        (3000, scored.early.sum(), brute_force.auc(scored[SCORE_COL], scored.early))
    )
    assert metrics["out_of_time"] == pytest.approx(
        (
            len(unconverted),
            unconverted.late.sum(),
            brute_force.auc(unconverted[SCORE_COL], unconverted.late),
        )
    )
    assert metrics["cross_validated"] == pytest.approx(metrics["in_sample"], abs=0.02)
    assert scored[SCORE_COL].to_numpy() == pytest.approx(
        brute_force.segment_mean_score(scored, "kind", "early"), abs=0.005
    )


def test_cross_validation_detects_overfitting_to_noise(spark):
    training = propensity.build_training_cells(
        make_synthetic_market(spark, signal=0), ["noise"], "early", "late", folds=5
    )
    _, checks_df = propensity.fit_and_validate(
        training, lambda split: propensity.build_full_design(split, {})
    )
    aucs = dict(checks_df.select("check_name", "auc").collect())
    assert aucs["in_sample"] > 0.63
    assert [aucs["cross_validated"], aucs["out_of_time"]] == pytest.approx(
        [0.5, 0.5], abs=0.05
    )


def test_feature_selection_on_noise_does_not_inflate_cross_validated_auc(spark):
    training = propensity.build_training_cells(
        make_synthetic_market(spark, signal=0, rows=2100), ["noise"], "early", "late", 5
    )
    _, checks_df = propensity.fit_and_validate(
        training, lambda split: propensity.select_design_within_budget(split, 22).design
    )
    aucs = dict(checks_df.select("check_name", "auc").collect())
    assert aucs["in_sample"] > 0.6 and aucs["cross_validated"] == pytest.approx(
        0.5, abs=0.05
    )


def test_rare_predictive_level_is_retained_in_high_cardinality_design(spark):
    entity_id = F.col("entity_id")
    is_rare = F.col("entity_id") >= 100_000
    legal_form = F.when(is_rare, "MUNI").otherwise("LTD")
    label = (is_rare | (entity_id < 10_000)).cast("int")
    entities_df = (
        spark.range(100_015)
        .toDF("entity_id")
        .withColumns({"area": entity_id % 5_000, "form": legal_form, "won": label})
    )
    training = propensity.build_training_cells(entities_df, ["area", "form"], "won")
    model = propensity.fit_propensity(
        training, propensity.build_full_design(training, {})
    )
    assert (
        model.converged
        and len(model.design.terms) == 5_000
        and model.by_term["form=MUNI"] > 3
    )
    decisions_df = propensity.select_design_within_budget(training, 2).decisions()
    assert dict(decisions_df.groupBy("decision").count().collect()) == {
        "selected": 2,
        "collinear": 1,
        "over_budget": 4999,
    }


def test_feature_selection_is_independent_of_candidate_batch_size(spark, monkeypatch):
    training = propensity.build_training_cells(
        make_synthetic_market(spark, signal=1.2), ["kind", "twin", "noise"], "early"
    )
    single_batch = propensity.select_design_within_budget(training, 4)
    monkeypatch.setattr(propensity, "CANDIDATES_AT_ONCE", 2)
    multi_batch = propensity.select_design_within_budget(training, 4)
    assert (multi_batch.design, multi_batch.n_considered) == (
        single_batch.design,
        single_batch.n_considered,
    )
    assert multi_batch.covariance == pytest.approx(single_batch.covariance)


def test_feature_selection_picks_strongest_levels_and_skips_collinear_terms(spark):
    training = propensity.build_training_cells(
        make_synthetic_market(spark, signal=1.2), ["kind", "twin", "noise"], "early"
    )
    selection = propensity.select_design_within_budget(training, budget=2)
    decisions = {
        term: decision for _, term, _, decision in selection.decisions().collect()
    }
    assert sorted(decisions[term] for term in ("kind is null", "twin=0", "twin=1")) == [
        "collinear"
    ] * 2 + ["selected"]
    assert decisions["kind=a"] == "selected"
    assert len(selection.design.terms) == 2
    assert propensity.build_full_design(training, {"noise": 100}).levels.keys() == {
        "kind",
        "twin",
    }


@pytest.mark.parametrize("tables", ["tiny", "hostile"])
def test_call_list_ranks_all_prospects_and_beats_legal_form_baseline(
    request, spark, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    call_list = models.propensity_call_list(
        spark, data_dir, out_dir=str(tmp_path)
    ).toPandas()
    snapshot = load_feature_snapshot(data_dir)
    rows = snapshot.merge(call_list, on=["entity_id", "is_converted"])
    assert len(rows) == len(snapshot) == len(call_list)
    assert rows[SCORE_COL].between(0, 1).all()

    prospects = rows[rows.is_converted == 0].sort_values(
        [SCORE_COL, "entity_id"], ascending=[False, True]
    )
    assert prospects.call_rank.tolist() == list(range(1, len(prospects) + 1))
    assert rows[rows.is_converted == 1].call_rank.isna().all()
    baseline_scores = brute_force.segment_mean_score(
        rows, "legal_form_code", "is_converted"
    )
    assert brute_force.auc(rows[SCORE_COL], rows.is_converted) > brute_force.auc(
        baseline_scores, rows.is_converted
    )

    publication = get_latest_publication(
        spark, f"{tmp_path}/call_list/flagship/2024-01-01"
    )
    assert publication.manifest["notes"]["caution"] == models.RANKING_ONLY_NOTE
    assert (
        publication.read("coefficients")
        .filter("term = 'legal_form_code=MUNI'")
        .first()
        .coefficient
        > 0
    )


def test_published_model_reproduces_scores_and_can_score_later_snapshot(
    spark, tiny, tmp_path
):
    original_rows = models.propensity_call_list(
        spark, tiny, out_dir=str(tmp_path)
    ).collect()
    model_dir = f"{tmp_path}/call_list/flagship/2024-01-01"
    assert_rows_equal(
        models.current_call_list(
            spark, tiny, model_dir=model_dir, as_of=day("2024-01-01")
        ),
        original_rows,
    )

    current_df = models.current_call_list(spark, tiny, model_dir=model_dir)
    snapshot = load_feature_snapshot(tiny, "2026-06-01")[["entity_id", "is_converted"]]
    assert_rows_equal(
        current_df.select(*snapshot), list(snapshot.itertuples(index=False))
    )
    assert_rows_equal(models.current_call_list(spark, tiny), current_df.collect())


def test_data_after_freeze_date_does_not_affect_scores(spark, tiny, tmp_path):
    table_overrides = {
        "crm_activities": "from t where activity_ts < '2024-01-01'",
        "order_lines": "from t where order_date < '2024-01-01'",
        "crm_accounts": "select * replace (not is_customer as is_customer) from t",
        "legacy_scores": "from t limit 0",
    }
    point_in_time_df = models.propensity_call_list(
        spark, copy_tables(tiny, tmp_path, table_overrides)
    )
    assert_rows_equal(
        point_in_time_df, models.propensity_call_list(spark, tiny).collect()
    )


def test_model_beats_baseline_in_all_validation_checks(spark, sample, tmp_path):
    checks = (
        models.three_way_model_validation(spark, sample, out_dir=str(tmp_path))
        .toPandas()
        .set_index("check_name")
    )
    rows = load_feature_snapshot(sample).merge(
        run_sql(sample, conversions_sql.OUT_OF_TIME_SPLIT).df()
    )
    rows["by_form"] = brute_force.segment_mean_score(rows, "legal_form_code", "y_train")
    eval_sets = dict.fromkeys(["in_sample", "cross_validated"], (rows, "y_train"))
    for name, (split, label) in {
        **eval_sets,
        "out_of_time": (rows[rows.y_train == 0], "y_holdout"),
    }.items():
        assert (checks.n_rows[name], checks.positives[name]) == (
            len(split),
            split[label].sum(),
        )
        assert checks.auc[name] > brute_force.auc(split.by_form, split[label])

    publication = get_latest_publication(
        spark, f"{tmp_path}/validation/flagship/2024-01-01"
    )
    holdout = publication.read("holdout_scores").toPandas()
    assert brute_force.auc(holdout[SCORE_COL], holdout.y_holdout) == pytest.approx(
        checks.auc["out_of_time"]
    )
    assert publication.rows("calibration") == 10


def test_small_sample_model_respects_parameter_budget(spark, sample, tmp_path):
    summary = models.small_sample_propensity_model(
        spark, sample, out_dir=str(tmp_path)
    ).first()
    rows = load_feature_snapshot(sample, "2025-01-01", "municipal")
    orders_sql = """from order_lines
                where product_family = 'municipal' and order_status = 'confirmed' and year(order_date) = 2025"""
    unconverted = rows[rows.is_converted == 0]
    holdout_labels = unconverted.entity_id.isin(
        run_sql(sample, orders_sql).df().entity_id
    )
    assert summary[:3] == (
        len(rows),
        rows.is_converted.sum(),
        rows.is_converted.sum() // 10,
    )
    assert 0 < summary.n_params <= min(22, summary.max_defensible_params)
    assert (summary.events_per_param, summary.holdout_positives) == (
        summary.positive_events / summary.n_params,
        holdout_labels.sum(),
    )
    assert summary.out_of_time_auc > brute_force.auc(
        unconverted.is_municipal, holdout_labels
    )

    publication = get_latest_publication(
        spark, f"{tmp_path}/small_sample_model/municipal/2025-01-01"
    )
    assert publication.rows("coefficients") == summary.n_params + 1
    assert (
        publication.read("variance_inflation").filter("vif < 10").count()
        == summary.n_params
    )


def test_renamed_product_is_matched_by_item_id(spark, hostile, tmp_path):
    scores = models.renamed_product_model(
        spark, hostile, out_dir=str(tmp_path)
    ).toPandas()
    wins_sql = """select entity_id, year(min(order_date)) as won_in from order_lines join catalogue_items using (item_id)
                 where order_status = 'confirmed' and product_class = 'corporate_core' group by all"""
    wins = run_sql(hostile, wins_sql).df().dropna().astype(int)
    rows = (
        load_feature_snapshot(hostile, family="corporate")
        .merge(scores, how="outer")
        .merge(wins, how="left")
    )
    assert (rows.y_train == (rows.won_in < 2024)).all()
    assert (rows.y_holdout == rows.won_in.isin([2024, 2025])).all()
    baseline_scores = brute_force.segment_mean_score(rows, "employee_band", "y_train")
    assert brute_force.auc(rows[SCORE_COL], rows.y_train) > brute_force.auc(
        baseline_scores, rows.y_train
    )

    publication = get_latest_publication(
        spark, f"{tmp_path}/renamed_product_model/corporate_core/2024-01-01"
    )
    win_counts = publication.read("wins_found").first()
    assert 0 < win_counts.wins_by_current_name < win_counts.wins_by_item_id == len(wins)
    assert publication.read("auc").filter("auc > 0.5").count() == 2
