"""Next-best-product recommendations and the jobs that evaluate the recommendation rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import VerificationError, measure
from custometry.operators import recommend
from custometry.operators.features import pivot_win_dates
from custometry.operators.holdings import get_holdings_as_of
from custometry.operators.validation import filter_valid_scores
from custometry.plans import inputs
from custometry.plans.defaults import EVAL_END, FREEZE_DATE, MODELLED_FAMILIES
from custometry.sources.extract import Extract, read_table

FIXED_LADDER = recommend.ProductLadder(("flagship", "municipal", "corporate"))
SEGMENT_LADDER = recommend.ProductLadder(
    ("flagship", "corporate", "municipal"), {"public": FIXED_LADDER.default}
)


def _customers(extract: Extract) -> DataFrame:
    return extract["crm_accounts"].select(
        F.col("account_id").alias("customer_id"), "customer_segment"
    )


def _scores(extract: Extract, freeze_date: date, scores_dir: str | None) -> DataFrame:
    snapshot = inputs.scores(extract, scores_dir).filter(
        F.col("freeze_date") == freeze_date
    )
    return snapshot.withColumnRenamed("entity_id", "customer_id")


def next_best_product(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Recommend to each account the highest-scoring product family that it does not own yet.

    Uses the legacy model's scores unless `scores_dir` points to the `out_dir` of a scoring run.
    """
    extract = Extract(spark, data_dir)
    holdings = get_holdings_as_of(extract["crm_contracts"], freeze_date)
    return recommend.recommend_next_best_product(
        _scores(extract, freeze_date, scores_dir), _customers(extract), holdings
    )


def recommendation_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    scores_dir: str | None = None,
) -> DataFrame:
    """Backtest three next-product rules against customer purchases after the freeze date.

    The rules are a fixed product ladder, a per-segment ladder, and the highest score. Each uses only
    data available at the freeze date. The job fails if any rule recommends a product already owned.
    """
    extract = Extract(spark, data_dir)
    families = SEGMENT_LADDER.families
    scores = filter_valid_scores(_scores(extract, freeze_date, scores_dir))
    customers = (
        recommend.collect_owned_and_bought(
            extract["crm_contracts"], families, freeze_date, eval_end
        )
        .join(_customers(extract), "customer_id")
        .join(recommend.rank_families_by_score(scores, families), "customer_id", "left")
    )
    rankings = {
        "ladder": FIXED_LADDER.order(),
        "segment": SEGMENT_LADDER.order(),
        "score": F.col("by_score"),
    }
    rules = {
        name: recommend.rule_recommendation(ranking, "owned")
        for name, ranking in rankings.items()
    }
    results, metrics = measure(
        recommend.backtest_rules(customers, rules), owned=F.sum("already_owned")
    )
    if metrics["owned"]:
        raise VerificationError(
            f"{metrics['owned']} recommendations name a product that is already owned."
        )
    return results.drop("already_owned")


def product_ladder_test(
    spark: SparkSession, data_dir: str, *, families: Sequence[str] = MODELLED_FAMILIES
) -> DataFrame:
    """Test whether customers buy products in a fixed order, or only in the order they were launched."""
    return recommend.compare_purchase_order(
        pivot_win_dates(read_table(spark, data_dir, "order_lines"), families), families
    )
