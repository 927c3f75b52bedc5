import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from custometry.execution import VerificationError, create_local_df
from custometry.operators import recommend
from custometry.operators.regression import fit_effects
from custometry.plans import recommendations, value
from custometry.plans.inputs_sql import BINDING_CONTRACTS, TERRITORIES, VALID_SCORES
from custometry.plans.value_sql import FIRST_CONFIRMED_CONTRACTS
from custometry.sources.publishing import get_latest_publication
from tests import brute_force
from tests.compare import assert_rows_equal, run_sql
from tests.rows import contract, entity, score


@pytest.mark.parametrize("tables", ["tiny", "hostile"])
def test_hedonic_model_matches_row_level_ols(request, spark, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    buyers_sql = f"""from {FIRST_CONFIRMED_CONTRACTS} join register_entities using (entity_id)
                 left join {TERRITORIES} using (municipality_id)
                 where worth > 0 and product_family in ('flagship', 'municipal', 'corporate')"""
    expected = [
        (
            family,
            target_name,
            len(rows),
            brute_force.r_squared(rows[value.BUYER_ATTRIBUTES], target),
        )
        for family, rows in run_sql(data_dir, buyers_sql).df().groupby("product_family")
        for target_name, target in {
            "level": rows.worth,
            "log": np.log(rows.worth),
        }.items()
    ]
    assert_rows_equal(
        value.hedonic_value_model(spark, data_dir, out_dir=str(tmp_path)), expected
    )
    coefficients_df = get_latest_publication(
        spark, f"{tmp_path}/hedonic_value_model"
    ).read("coefficients")
    assert not coefficients_df.filter("term = 'employee_band=1-9'").isEmpty()


def test_fit_effects_handles_collinearity_large_offsets_and_constant_targets(spark):
    samples = [
        ("a", "p", 1.0),
        ("a", "q", 4.0),
        ("b", "p", 2.0),
        ("b", "q", 9.0),
        (None, "q", 3.0),
        (None, "q", 5.0),
    ]
    rows = [("varied", x, x, z, 1e9 + y) for x, z, y in samples] + [
        ("flat", x, x, z, 0.1) for x, z, _ in samples
    ]
    df = create_local_df(
        spark, rows, "group string, x string, copy string, z string, y double"
    )
    flat_fit, varied_fit = fit_effects(
        df, "group", ["x", "copy", "z"], {"y": F.col("y")}
    )
    assert flat_fit.r_squared is None

    fitted_pdf = (
        df.filter("group = 'varied'")
        .withColumn("fitted", varied_fit.prediction())
        .toPandas()
    )
    x, y = fitted_pdf[["x", "z"]], fitted_pdf.y - 1e9
    assert varied_fit.r_squared == pytest.approx(brute_force.r_squared(x, y))
    assert (fitted_pdf.fitted - 1e9).to_numpy() == pytest.approx(
        brute_force.ols_fitted_values(x, y), abs=1e-5
    )


def test_expected_value_favors_prospects_in_higher_value_segments(spark, extract):
    def signed_contract(customer_id, contract_date, contract_value):
        return contract(
            customer_id, contract_date=contract_date, contract_value=contract_value
        )

    employee_bands = {1: "1-9", 2: "250+", 3: "1-9", 4: "250+", 5: "250+"}
    data_dir = extract(
        register_entities=[
            entity(i, employee_band=band) for i, band in employee_bands.items()
        ],
        legacy_scores=[
            score(1, 1.0),
            score(3, 0.9),
            score(4, 0.01),
            score(5, 0.5),
            score(3, 0.2, "unsold"),
        ],
        # If the later contracts leaked into training, the model would predict higher values for small buyers.
        crm_contracts=[
            *(
                signed_contract(1, "2020-01-01", 100),
                signed_contract(2, "2023-12-31", 1000),
            ),
            *(
                signed_contract(3, "2024-01-01", 80_000),
                signed_contract(3, "2025-01-01", 7),
            ),
            *(
                signed_contract(4, "2026-01-01", 300),
                signed_contract(5, "2025-12-31", 800),
            ),
        ],
    )
    assert_rows_equal(
        value.expected_value_ranking(spark, data_dir),
        [("flagship", 3, 1, 80_000, 800, 0, -99.0), ("unsold", 1, 1, 0, 0, 0, None)],
    )


def test_captured_value_matches_brute_force_holdout_ranking(
    strained, hostile, tmp_path
):
    actual_df = value.expected_value_ranking(strained, hostile, out_dir=str(tmp_path))
    coefficient_rows = (
        get_latest_publication(strained, f"{tmp_path}/expected_value/2024-01-01")
        .read("coefficients")
        .collect()
    )
    coefficients = {
        (row.product_family, row.term): row.coefficient for row in coefficient_rows
    }
    holdout_sql = f"""
        select product_family, entity_id, propensity_score, if(year(signed) < 2026, coalesce(worth, 0), 0),
               employee_band, legal_form_code, territory_id
        from {VALID_SCORES} join register_entities using (entity_id) left join {TERRITORIES} using (municipality_id)
        left join (select customer_id as entity_id, product_family, min(contract_date) as signed,
                          first(contract_value order by contract_date, contract_id) as worth
                   from {BINDING_CONTRACTS} where contract_date is not null group by all) using (entity_id, product_family)
        where freeze_date = '2024-01-01' and coalesce(signed >= freeze_date, true)"""
    rows_by_family = {}
    for family, entity_id, propensity, realised_value, *levels in run_sql(
        hostile, holdout_sql
    ).fetchall():
        sector = {"MUNI": "municipal", "EDU": "education", "STATE": "state"}.get(
            levels[1], "private"
        )
        attributes = zip([*value.BUYER_ATTRIBUTES, "sector_group"], [*levels, sector])
        terms = [
            f"{name} is null" if level is None else f"{name}={level}"
            for name, level in attributes
        ]
        predicted_value = (
            round(
                sum(
                    coefficients.get((family, term), 0)
                    for term in ["intercept", *terms]
                )
                * 100
            )
            / 100
        )
        rows_by_family.setdefault(family, []).append(
            (
                (propensity, propensity * predicted_value, predicted_value),
                entity_id,
                realised_value,
            )
        )

    def sum_top_decile_value(rows, score_index):
        top_decile = sorted(rows, key=lambda row: (-row[0][score_index], row[1]))[
            : math.ceil(len(rows) / 10)
        ]
        return sum((row[2] for row in top_decile), Decimal(0))

    expected = [
        (
            family,
            len(rows),
            math.ceil(len(rows) / 10),
            *(sum_top_decile_value(rows, score_index) for score_index in range(3)),
        )
        for family, rows in rows_by_family.items()
    ]
    assert_rows_equal(actual_df.drop("uplift_pct"), expected)


def test_next_best_product_excludes_owned_products_and_has_no_fallback(spark, extract):
    data_dir = extract(
        crm_accounts=[{"account_id": i} for i in (1, 2, 3, 4, 5)],
        legacy_scores=[
            *(score(1, 0.9), score(1, 0.2, "corporate")),
            score(2, 0.9),
            *(score(3, 0.5), score(3, 0.5, "corporate")),
            *(
                score(4, 0.0),
                score(4, math.nan, "corporate"),
                score(4, None, "academy"),
            ),
        ],
        crm_contracts=[contract(1), contract(2), contract(4, valid_to="2024-01-01")],
    )
    recommendations_df = recommendations.next_best_product(spark, data_dir).drop(
        "customer_segment"
    )
    assert_rows_equal(
        recommendations_df, [(1, "corporate"), (3, "corporate"), (4, "flagship")]
    )


def test_rule_backtest_scores_only_buyers_and_rejects_owned_products(
    spark, extract, monkeypatch
):
    segments = {1: "public", 2: None, 3: None}
    later_contracts = [contract(1, "2025-12-31", product_family="municipal")]
    later_contracts += [contract(2, "2024-01-02", product_family="corporate")]
    data_dir = extract(
        crm_accounts=[
            {"account_id": i, "customer_segment": segment}
            for i, segment in segments.items()
        ],
        crm_contracts=[*map(contract, segments), *later_contracts],
        legacy_scores=[
            score(1, 0.9),
            score(1, 0.4, "corporate"),
            score(1, 7.0, "municipal"),
        ],
    )
    assert_rows_equal(
        recommendations.recommendation_rule_backtest(spark, data_dir),
        [("ladder", 3, 2, 1, 0.5), ("segment", 3, 2, 2, 1.0), ("score", 1, 1, 0, 0.0)],
    )
    monkeypatch.setattr(
        recommend, "rule_recommendation", lambda order, owned: F.get(order, 0)
    )
    with pytest.raises(VerificationError, match="already owned"):
        recommendations.recommendation_rule_backtest(spark, data_dir)
