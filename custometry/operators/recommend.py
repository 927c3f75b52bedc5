"""Next-best-product recommendations and backtests of recommendation rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import measure
from custometry.functions.dates import is_valid_on
from custometry.functions.numeric import ratio
from custometry.operators.holdings import filter_binding_contracts
from custometry.operators.validation import SCORE_COL


@dataclass(frozen=True)
class ProductLadder:
    """Priority order for recommending product families, with optional per-segment overrides."""

    default: Sequence[str]
    by_segment: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def families(self) -> list[str]:
        return sorted(
            {
                *self.default,
                *(name for order in self.by_segment.values() for name in order),
            }
        )

    def order(self, segment: str = "customer_segment") -> Column:
        """Return an array column of families in priority order for each row's segment."""
        overrides = (
            F.when(F.col(segment) == name, F.lit(list(order)))
            for name, order in self.by_segment.items()
        )
        return F.coalesce(*overrides, F.lit(list(self.default)))


def collect_families_where(families: Sequence[str], condition: Column) -> Column:
    """Return an aggregate expression that collects the `families` with at least one row matching `condition`."""
    family = F.col("product_family")
    return F.array_compact(
        F.array(
            *(F.when(F.max((family == name) & condition), name) for name in families)
        )
    )


def rule_recommendation(order: Column, owned: Column | str) -> Column:
    """Return the first family in `order` that is not in `owned`, or null if there is none."""
    return F.get(F.array_except(order, owned), 0)


def recommend_next_best_product(
    scores: DataFrame, customers: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Add `next_best_product` to `customers`: the highest-scoring family they do not already hold.

    Null and NaN scores sort last, and ties are broken by name. Customers with no eligible family
    are dropped, because a default value could be mistaken for a recommendation.
    """
    score = F.when(~F.isnan(SCORE_COL), F.col(SCORE_COL))
    sort_key = F.struct(score.isNull(), -score, "product_family")
    recommendations = (
        scores.join(holdings, ["customer_id", "product_family"], "left_anti")
        .groupBy("customer_id")
        .agg(F.min(sort_key)["product_family"].alias("next_best_product"))
    )
    return customers.join(recommendations, "customer_id")


def rank_families_by_score(scores: DataFrame, families: Sequence[str]) -> DataFrame:
    """Return each customer's scored `families` as `by_score`, sorted by descending score, then name."""
    entries = [
        F.struct(
            F.min(F.when(F.col("product_family") == name, -F.col(SCORE_COL))).alias(
                "cost"
            ),
            F.lit(name).alias("name"),
        )
        for name in families
    ]
    scored = F.filter(F.array(*entries), lambda entry: entry["cost"].isNotNull())
    return scores.groupBy("customer_id").agg(
        F.sort_array(scored)["name"].alias("by_score")
    )


def collect_owned_and_bought(
    contracts: DataFrame, families: Sequence[str], freeze_date: date, eval_end: date
) -> DataFrame:
    """For each customer active on `freeze_date`, collect the `families` `owned` then and newly `bought` before `eval_end`."""
    started_in_eval_window = (F.col("valid_from") > freeze_date) & (
        F.col("valid_from") < eval_end
    )
    return (
        filter_binding_contracts(contracts)
        .filter(
            F.col("product_family").isNotNull()
            & (is_valid_on(freeze_date) | started_in_eval_window)
        )
        .groupBy("customer_id")
        .agg(
            F.max(is_valid_on(freeze_date)).alias("was_customer"),
            collect_families_where(families, is_valid_on(freeze_date)).alias("owned"),
            collect_families_where(families, started_in_eval_window).alias("started"),
        )
        .filter("was_customer")
        .select(
            "customer_id", "owned", F.array_except("started", "owned").alias("bought")
        )
    )


def backtest_rules(customers: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute each rule's hit rate among the buyers who received a recommendation.

    `rules` maps rule names to expressions that return a family, and `customers` must have the array
    columns `owned` and `bought`. Non-buyers carry no information about product choice, so they are
    excluded from accuracy. `already_owned` should be 0.
    """
    bought_any = F.size("bought") > 0
    rule_metrics = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(recommendation).alias("recommended"),
            F.count_if(recommendation.isNotNull() & bought_any).alias("buyers"),
            F.count_if(F.array_contains("bought", recommendation)).alias("hits"),
            F.count_if(F.array_contains("owned", recommendation)).alias(
                "already_owned"
            ),
        )
        for name, recommendation in rules.items()
    ]
    per_rule = customers.agg(F.array(*rule_metrics).alias("tallies")).select(
        F.inline("tallies")
    )
    return per_rule.withColumn("accuracy", ratio("hits", "buyers"))


def compare_purchase_order(win_dates: DataFrame, families: Sequence[str]) -> DataFrame:
    """For each pair of families, count which one was bought first by the customers who bought both.

    Expects the output of `pivot_win_dates`. Purchase order is biased towards older products, so the
    counts are repeated for the 'after_launch' cohort: customers whose first purchase came once all
    the families were on sale.
    """
    win_date_by_family = {name: F.col("won_on")[i] for i, name in enumerate(families)}
    dates, launch_stats = measure(
        win_dates, last=F.array_max(F.array(*map(F.min, win_date_by_family.values())))
    )
    joined_after_launch = F.array_min("won_on") >= F.lit(launch_stats["last"]).cast(
        "date"
    )
    comparisons = [
        F.struct(
            F.lit(a).alias("product_a"),
            F.lit(b).alias("product_b"),
            F.datediff(win_date_by_family[b], win_date_by_family[a]).alias("lead"),
        )
        for a, b in combinations(sorted(win_date_by_family), 2)
    ]
    lead_days = F.col("lead")
    cohorts = F.when(F.col("joined_late"), F.lit(["all", "after_launch"])).otherwise(
        F.lit(["all"])
    )
    return (
        dates.select(
            joined_after_launch.alias("joined_late"), F.inline(F.array(*comparisons))
        )
        .filter(lead_days.isNotNull())
        .withColumn("cohort", F.explode(cohorts))
        .groupBy("cohort", "product_a", "product_b")
        .agg(
            F.count("*").alias("n_both"),
            F.count_if(lead_days > 0).alias("a_first"),
            F.count_if(lead_days < 0).alias("b_first"),
            F.count_if(lead_days == 0).alias("same_day"),
        )
        .withColumn("a_first_share", ratio("a_first", "n_both"))
    )
