"""Test the scoring run, model variants, recalibration and cluster stability against reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custometry.operators.clustering import build_sparse_vectors
from custometry.operators.codebook import cluster_codes
from custometry.operators.regression import fit_effects
from custometry.operators.validation import SCORE_COL
from custometry.plans import (
    features_sql,
    inputs_sql,
    models,
    portfolio,
    recommendations,
    scores,
    statuses,
)
from custometry.sources.publishing import get_latest_publication
from tests import brute_force
from tests.compare import assert_rows_equal, run_sql
from tests.rows import (
    SINGLE_TERRITORY_CODEBOOK,
    day,
    entity,
    read_all_files,
    order,
    score,
)
from tests.variants import copy_tables


def test_scoring_run_end_to_end_from_stored_features_to_next_best_product(
    spark, tiny, tmp_path
):
    data_dir = str(
        copy_tables(
            tiny, tmp_path / "data", {"legacy_scores": "select * from t limit 0"}
        )
    )
    out_dir = tmp_path / "out"
    result_df = portfolio.portfolio_scoring_run(spark, data_dir, out_dir=str(out_dir))
    rows = result_df.toPandas()
    assert [*rows] == [
        "entity_id",
        "product_family",
        "is_converted",
        SCORE_COL,
        "is_owned",
        "is_recommended",
    ]
    for family, family_rows in rows.groupby("product_family"):
        snapshot = run_sql(
            data_dir, features_sql.feature_snapshot_sql("2026-01-01", family)
        ).df()
        joined = snapshot.merge(family_rows, on=["entity_id", "is_converted"])
        baseline_auc = brute_force.auc(
            brute_force.segment_mean_score(joined, "legal_form_code", "is_converted"),
            joined.is_converted,
        )
        assert (
            len(joined) == len(snapshot) == len(family_rows)
            and brute_force.auc(joined[SCORE_COL], joined.is_converted)
            > baseline_auc - 0.01
        )

    contracts_sql = inputs_sql.active_contracts_sql("2026-01-01")
    owned_keys = set(
        run_sql(
            data_dir, f"select customer_id, product_family from {contracts_sql}"
        ).fetchall()
    )
    assert rows.is_owned.tolist() == [
        key in owned_keys for key in zip(rows.entity_id, rows.product_family)
    ]
    account_ids = run_sql(data_dir, "from crm_accounts").df().account_id
    unowned = rows[~rows.is_owned & rows.entity_id.isin(account_ids)]
    top_products = unowned.sort_values(
        [SCORE_COL, "product_family"], ascending=[False, True]
    ).drop_duplicates("entity_id")
    assert set(top_products.index) == set(rows.index[rows.is_recommended])
    offers_df = recommendations.next_best_product(
        spark, data_dir, freeze_date=day("2026-01-01"), scores_dir=str(out_dir)
    )
    assert offers_df.count() == len(top_products)

    files_before = read_all_files(out_dir)
    history_tables = ("register_entities", "crm_activities", "order_lines")
    no_history_dir = str(
        copy_tables(
            data_dir,
            tmp_path / "no_history",
            dict.fromkeys(history_tables, "select * from t limit 0"),
        )
    )
    rescored_df = portfolio.portfolio_scoring_run(
        spark, no_history_dir, stages=["scores"], out_dir=str(out_dir)
    )
    assert_rows_equal(rescored_df, result_df.collect())
    assert {
        path.relative_to(out_dir).parts[0]
        for path, _ in read_all_files(out_dir).items() ^ files_before.items()
    } == {"scores"}
    with pytest.raises(FileNotFoundError, match="no snapshot"):
        portfolio.portfolio_scoring_run(spark, data_dir, stages=["models"])


def test_leakage_free_features_exclude_events_on_or_after_conversion_date(
    spark, extract, tmp_path
):
    contacts = [
        (1, "2020-05-31 23:59", "accepted"),
        (1, "2020-06-01", "refused"),
        (2, "2023-12-31", "refused"),
    ]
    data_dir = extract(
        codebooks=SINGLE_TERRITORY_CODEBOOK,
        register_entities=[entity(i) for i in (1, 2, 3)],
        crm_activities=[
            {"account_id": i, "activity_ts": ts, "outcome_code": outcome}
            for i, ts, outcome in contacts
        ],
        order_lines=[
            *(
                order(1, "2020-06-01"),
                order(1, "2020-05-31", "forms"),
                order(1, "2020-06-01", "payroll"),
            ),
            *(
                order(2, "2024-01-01"),
                order(2, "2023-01-01", "forms"),
                order(3, None),
                order(3, "2026-01-01"),
            ),
        ],
    )
    result_df = models.leakage_free_model(spark, data_dir, out_dir=str(tmp_path))
    assert_rows_equal(
        result_df.filter(
            "original_score between 0 and 1 and clean_score between 0 and 1"
        ).select(result_df.columns[:-2]),
        [
            (1, 1, 0, 1, 0, 0, 1310, 1),
            (2, 0, 1, 1, 1, 0, 1, 1),
            (3, 0, 0, 0, 0, 0, None, 0),
        ],
    )


def test_target_leakage_inflates_in_sample_auc(spark, sample, tmp_path):
    rows = models.leakage_free_model(spark, sample, out_dir=str(tmp_path)).toPandas()
    publication = get_latest_publication(
        spark, f"{tmp_path}/leakage_free_model/flagship/2024-01-01"
    )
    aucs = (
        publication.read("auc")
        .toPandas()
        .set_index("check_name")[["original_auc", "clean_auc"]]
    )
    unconverted = rows[rows.is_converted == 0]
    assert aucs.clean_auc.out_of_time == pytest.approx(
        brute_force.auc(unconverted.clean_score, unconverted.y_holdout)
    )
    assert aucs.original_auc.in_sample == pytest.approx(
        brute_force.auc(rows.original_score, rows.is_converted)
    )
    auc_gap = aucs.loc["in_sample"] - aucs.loc["out_of_time"]
    assert auc_gap.original_auc > auc_gap.clean_auc


def test_industry_model_matches_row_level_fits(spark, sample, tmp_path):
    actual = (
        models.industry_split_model(spark, sample, out_dir=str(tmp_path))
        .toPandas()
        .set_index(["factor", "level"])
    )
    rows = run_sql(
        sample, f"from {inputs_sql.labelled_population_sql('2024-01-01', 'flagship')}"
    ).df()
    industry_levels = (
        run_sql(sample, features_sql.RARE_LEVEL_COLLAPSE)
        .df()
        .set_index("industry_code")
        .model_level
    )
    levels = {"industry": rows.industry_code.map(industry_levels).fillna("OTHER")}
    labels = rows.bought.to_numpy(float)
    for factor, column in list(models.PROFILE_FACTORS.items())[1:]:
        levels[factor] = rows[column].where(
            rows.groupby(column).bought.transform("sum") >= 10, "OTHER"
        )
    baselines = {
        factor: values.value_counts().sort_index().idxmax()
        for factor, values in levels.items()
    }
    terms = pd.concat(
        {
            name: pd.get_dummies(levels[name]).drop(columns=baselines[name])
            for name in levels
        },
        axis=1,
    )

    def assert_fit(x: pd.DataFrame, columns: list[str]) -> pd.Series:
        betas, std_errors = brute_force.fit_logistic_regression(
            np.column_stack([np.ones(len(x)), x.to_numpy(float)]), labels
        )
        assert actual.loc[x.columns, columns].to_numpy() == pytest.approx(
            np.column_stack([betas, std_errors])[1:], rel=1e-6
        )
        return pd.Series(np.abs(betas / std_errors)[1:] > 1.959964, x.columns)

    significant_adjusted = assert_fit(terms, ["coefficient", "std_error"])
    significant_unadjusted = pd.concat(
        assert_fit(terms[[factor]], ["raw_coefficient", "raw_std_error"])
        for factor in levels
    )
    expected = np.select(
        [significant_adjusted, significant_unadjusted],
        ["predicts", "only_appears_to"],
        "no_signal",
    )
    assert actual.finding[terms.columns].tolist() == expected.tolist()
    assert set(actual.drop(terms.columns).index) == set(baselines.items())
    assert actual.drop(terms.columns).iloc[:, 2:6].isna().all(axis=None)
    assert actual.groupby("factor").n_entities.sum().tolist() == [len(rows)] * 4
    publication = get_latest_publication(
        spark, f"{tmp_path}/industry_split_model/flagship/2024-01-01"
    )
    assert publication.manifest["notes"]["converged"] and publication.rows(
        "scores"
    ) == len(rows)


def test_isotonic_calibration_pools_adjacent_violators_and_interpolates_linearly(
    strained, extract, tmp_path
):
    training_rows = [
        (0.1, 0),
        (0.2, 1),
        (0.3, 0),
        (0.3, 0),
        (0.3, 0),
        (0.5, 1),
        (0.5, 0),
        (None, 1),
    ]
    current_scores = [0.0, 0.15, 0.25, 0.4, 1.0, float("nan"), None, 1.5]
    conversions = [
        (i, "2025-12-31") for i, (_, label) in enumerate(training_rows) if label
    ] + [(20, "2026-01-01")]
    data_dir = extract(
        legacy_scores=[score(i, value) for i, (value, _) in enumerate(training_rows)]
        + [
            score(i, value, freeze_date="2026-01-01")
            for i, value in [(1, 0.9), *enumerate(current_scores, 20)]
        ],
        order_lines=[
            order(i, order_date, source_channel="selfservice")
            for i, order_date in conversions
        ],
    )
    assert_rows_equal(
        scores.score_recalibration(strained, data_dir, out_dir=str(tmp_path)),
        [
            (20, 0.0, 0.0),
            (21, 0.15, 0.125),
            (22, 0.25, 0.25),
            (23, 0.4, 0.375),
            (24, 1.0, 0.5),
        ],
    )
    notes = get_latest_publication(
        strained, f"{tmp_path}/recalibration/flagship/2026-01-01"
    ).manifest["notes"]
    assert notes == pytest.approx({"expected_by_score": 1.8, "expected_by_curve": 1.25})
    no_training_data_dir = extract(
        legacy_scores=[score(1, 0.3, freeze_date="2026-01-01")]
    )
    assert_rows_equal(
        scores.score_recalibration(strained, no_training_data_dir), [(1, 0.3, None)]
    )


def test_cluster_stability_metrics_match_returned_assignments(spark, sample):
    rows = (
        statuses.status_cluster_stability(spark, sample)
        .toPandas()
        .set_index("status_type_id")
    )
    records = run_sql(
        sample, "from account_statuses where valid_from >= '2023-01-01'"
    ).df()
    shares = (
        pd.get_dummies(records[[*statuses.BEHAVIOUR_DIMENSIONS]], dummy_na=True)
        .groupby(records.status_type_id)
        .mean()
    )
    assigned_distance, nearest_distance = brute_force.distances_to_centroids(
        shares.loc[rows.index], rows.late_cluster
    )
    assert rows.late_cluster.nunique() == 7 and assigned_distance == pytest.approx(
        nearest_distance, abs=1e-6
    )

    early, late = (
        np.equal.outer(*[rows[name].to_numpy()] * 2)
        for name in ("early_cluster", "late_cluster")
    )
    assert rows.cluster_overlap.to_numpy() == pytest.approx(
        (early & late).sum(axis=1) / (early | late).sum(axis=1)
    )
    a, b = np.array(
        [(early[pair], late[pair]) for pair in combinations(range(len(rows)), 2)]
    ).T
    chance_agreement = a.mean() * b.mean()
    expected = ((a & b).mean() - chance_agreement) / (
        (a.mean() + b.mean()) / 2 - chance_agreement
    )
    assert rows.adjusted_rand.to_numpy() == pytest.approx(expected)


def test_clusters_are_stable_when_behaviour_is_unchanged(spark, extract):
    roles = [
        (type_id, role)
        for type_id in range(12)
        for role in "a" * type_id + "bc"[type_id % 2] * 5
    ]
    dates = ["2022-12-31", "2023-01-01", "2023-01-01", None]
    records = [
        {"status_type_id": f"T{i}", "applied_by_role": role, "valid_from": d}
        for i, role in roles
        for d in dates
    ]
    data_dir = extract(
        codebooks=[
            {"code": f"T{type_id}", "book": "status_type"} for type_id in range(13)
        ],
        account_statuses=[
            *records,
            {"status_type_id": "T12", "valid_from": "2020-01-01"},
        ],
    )
    rows = statuses.status_cluster_stability(spark, data_dir).collect()
    assert len(rows) == 12 and {
        (r.late_records / r.early_records, *r[-2:]) for r in rows
    } == {(2.0, 1.0, 1.0)}


def test_fit_effects_handles_high_cardinality_factors(spark):
    area = F.col("id") % 5_200
    band = F.floor(F.col("id") / 5_200)
    df = spark.range(520_000).withColumns(
        {"family": F.lit("f"), "area": area, "band": band}
    )
    target = (F.col("area") % 7 + F.col("band") * 2).cast("double")
    (model,) = fit_effects(df, "family", ["area", "band"], {"level": target})
    assert (model.n, model.r_squared) == (520_000, pytest.approx(1.0))
    assert model.effects["area=5199"] - model.effects["area=0"] == pytest.approx(
        5199 % 7
    )


def test_clustering_handles_high_dimensional_features(spark):
    entries_df = spark.range(100_001).selectExpr(
        "id % 2 as point", "string(id) as name", "1d as value"
    )
    vectors = [
        row.features
        for row in build_sparse_vectors(entries_df, ["point"])
        .orderBy("point")
        .collect()
    ]
    assert [(vector.size, vector.numNonzeros()) for vector in vectors] == [
        (100_001, 50_001),
        (100_001, 50_000),
    ]
    records_df = spark.range(24_000).selectExpr(
        "string(id % 4) as status_type_id", "concat(id % 2, id div 4) as role"
    )
    assignments_df, profiles_df = cluster_codes(
        records_df, records_df.select("status_type_id").distinct(), ["role"], 2, seed=1
    )
    cluster_ids = dict(assignments_df.select("status_type_id", "cluster_id").collect())
    assert (
        cluster_ids["0"] == cluster_ids["2"] != cluster_ids["1"] == cluster_ids["3"]
        and profiles_df.count() == 12_000
    )
