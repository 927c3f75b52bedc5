"""First-contract value modelling: diagnostics, regression and ranking evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import create_local_df, materialize
from custometry.functions.levels import sum_of_effects
from custometry.functions.numeric import coalesce_zero, ratio
from custometry.operators.ordering import (
    build_cumulative_histogram,
    interpolate_quantile,
    select_top_fraction,
)
from custometry.operators.regression import EffectsModel, fit_effects
from custometry.sources.schemas import MONEY_TOTAL

FAMILY_COL = "product_family"


def get_first_contract_values(contracts: DataFrame) -> DataFrame:
    """Return the date and value of the first contract per `entity_id` and family, sorting null dates last.

    Renewals are excluded because they reflect an existing relationship, not what a prospect would sign.
    """
    sort_key = F.struct(
        F.col("contract_date").isNull(),
        "contract_date",
        "contract_id",
        "contract_value",
    )
    return (
        contracts.filter(
            F.col("customer_id").isNotNull() & F.col(FAMILY_COL).isNotNull()
        )
        .groupBy(F.col("customer_id").alias("entity_id"), FAMILY_COL)
        .agg(F.min(sort_key).alias("first"))
        .select("entity_id", FAMILY_COL, "first.contract_date", "first.contract_value")
    )


def aggregate_value_cells(values: DataFrame, cell_cols: Sequence[str]) -> DataFrame:
    """Return `n`, `mean_value` and the population standard deviation per cell (combination of `cell_cols`)."""
    value = F.col("contract_value")
    return values.groupBy(*cell_cols).agg(
        F.count("*").alias("n"),
        ratio(F.sum(value), F.count(value)).alias("mean_value"),
        F.stddev_pop(value).alias("sd_within_cell"),
    )


def compute_value_diagnostics(values: DataFrame, cell_cols: Sequence[str]) -> DataFrame:
    """Compute the between-cell share of variance and right-tail statistics per family.

    `between_share` is an upper bound on the R-squared of any model that uses only `cell_cols`.
    """
    value = F.col("contract_value")
    values = materialize(
        values.filter(value.isNotNull()).select(FAMILY_COL, *cell_cols, value)
    )
    moments = values.groupBy(FAMILY_COL).agg(
        F.count("*").alias("n"),
        F.var_pop(value).alias("variance"),
        F.skewness(value).alias("skewness"),
    )
    within_variance = (
        aggregate_value_cells(values, [FAMILY_COL, *cell_cols])
        .groupBy(FAMILY_COL)
        .agg(
            (F.sum(F.col("n") * F.col("sd_within_cell") ** 2) / F.sum("n")).alias(
                "within"
            )
        )
    )
    quantiles = (
        build_cumulative_histogram(values, [FAMILY_COL], "contract_value")
        .groupBy(FAMILY_COL)
        .agg(
            interpolate_quantile(value, 0.5).alias("median_value"),
            interpolate_quantile(value, 0.99).alias("p99"),
        )
    )
    between_variance = F.greatest(F.col("variance") - F.col("within"), F.lit(0.0))
    return (
        moments.join(within_variance, FAMILY_COL)
        .join(quantiles, FAMILY_COL)
        .select(
            FAMILY_COL,
            "n",
            ratio(between_variance, "variance").alias("between_share"),
            "skewness",
            "median_value",
            ratio("p99", "median_value").alias("p99_over_median"),
        )
    )


def fit_value_models(
    values: DataFrame, factors: Sequence[str], with_logs: bool = False
) -> list[EffectsModel]:
    """Fit a hedonic regression of `contract_value` per family ('level'), and of its log ('log') if `with_logs`."""
    value = F.col("contract_value").cast("double")
    targets = {"level": value, "log": F.log(value)} if with_logs else {"level": value}
    return fit_effects(
        values.filter(value > 0 if with_logs else value.isNotNull()),
        FAMILY_COL,
        factors,
        targets,
    )


def build_value_model_sheets(
    spark: SparkSession, models: Sequence[EffectsModel]
) -> dict[str, DataFrame]:
    """Convert the models to two tables: `fit` statistics and `coefficients` by factor level."""
    key_schema = f"{FAMILY_COL} string, specification string"
    fit_rows = [(m.group, m.target, m.n, m.r_squared) for m in models]
    coefficient_rows = [
        (m.group, m.target, *term) for m in models for term in m.effects.items()
    ]
    return {
        "fit": create_local_df(
            spark, fit_rows, f"{key_schema}, n bigint, r_squared double"
        ),
        "coefficients": create_local_df(
            spark, coefficient_rows, f"{key_schema}, term string, coefficient double"
        ),
    }


def predicted_value(models: Sequence[EffectsModel]) -> Column:
    """Predict each row's value with its family's model, rounded to cents; families without a model get 1.0."""
    if not models:
        return F.lit(1.0)
    model_index = F.array_position(
        F.lit([model.group for model in models]), F.col(FAMILY_COL)
    ).cast("int")
    effects = [{"intercept": 1.0}, *(model.effects for model in models)]
    return F.rint(sum_of_effects(models[0].factors, effects, model_index) * 100) / 100


def compare_rankings(
    holdout: DataFrame,
    rankings: Mapping[str, Column],
    realised_col: str,
    group_cols: Sequence[str],
    top_fraction: float = 0.1,
) -> DataFrame:
    """Compare, per group, the realised value each ranking captures with the same number of sales calls.

    Returns `n_holdout`, `n_calls` and a `value_by_<name>` column for each ranking.
    """
    id_cols = [*group_cols, "entity_id", realised_col]
    scores = materialize(
        holdout.select(
            *id_cols, *(score.alias(name) for name, score in rankings.items())
        )
    )
    candidates = scores.unpivot(id_cols, list(rankings), "ranking", "score")
    top_candidates = select_top_fraction(
        candidates,
        [*group_cols, "ranking"],
        "score",
        "entity_id",
        top_fraction,
        "rank",
        "size",
    )

    def sum_realised_value(name: str) -> Column:
        total = coalesce_zero(
            F.sum(F.when(F.col("ranking") == name, F.col(realised_col)))
        )
        return total.cast(MONEY_TOTAL).alias(f"value_by_{name}")

    count_exprs = F.max("size").alias("n_holdout"), F.max("rank").alias("n_calls")
    return top_candidates.groupBy(*group_cols).agg(
        *count_exprs, *map(sum_realised_value, rankings)
    )
