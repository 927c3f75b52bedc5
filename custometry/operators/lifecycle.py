"""Customer lifecycle analysis, measured in days relative to each contract's end date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import materialize
from custometry.functions.dates import truncate_to_day
from custometry.functions.numeric import (
    to_wide_decimal,
    coalesce_zero,
    ratio,
    rounded_ratio,
)
from custometry.operators.holdings import filter_binding_contracts
from custometry.operators.ordering import add_rank_and_lead

FAMILY_COL = "product_family"
BUCKET_DAYS = 30


@dataclass(frozen=True)
class PhaseWindows:
    """How many days before a contract's end the retention phase and the quiet phase begin."""

    retention_days: int = 90
    quiet_days: int = 180

    def __post_init__(self):
        if not 0 <= self.retention_days <= self.quiet_days:
            raise ValueError("The retention window must lie within the quiet window.")

    def phase(self, days_to_end: Column) -> Column:
        """Map `days_to_end` to a lifecycle phase; null maps to 'open_ended'."""
        return (
            F.when(days_to_end.isNull(), "open_ended")
            .when(days_to_end < 0, "post_contract")
            .when(days_to_end <= self.retention_days, "retention")
            .when(days_to_end <= self.quiet_days, "quiet")
            .otherwise("open")
        )


def assign_lifecycle_phases(
    contracts: DataFrame, as_of: date, windows: PhaseWindows
) -> DataFrame:
    """Add `days_to_end`, `lifecycle_phase` and `permitted_action`, derived from `valid_to`.

    Only renewal is permitted near and after the end date, since an upsell could put the renewal at risk.
    """
    days_to_end = F.datediff("valid_to", F.lit(as_of))
    with_phase = contracts.withColumns(
        {"days_to_end": days_to_end, "lifecycle_phase": windows.phase(days_to_end)}
    )
    can_upsell = F.col("lifecycle_phase").isin("open", "open_ended")
    return with_phase.withColumn(
        "permitted_action",
        F.when(can_upsell, "upsell_allowed").otherwise("renewal_only"),
    )


def has_one_phase_per_contract(contracts: DataFrame, phases: DataFrame) -> bool:
    """Check that `phases` contains each contract exactly once and no other contracts."""
    expected = contracts.select("contract_id", F.lit(1).alias("balance"))
    actual = phases.filter(F.col("lifecycle_phase").isNotNull()).select(
        "contract_id", F.lit(-1).alias("balance")
    )
    balances = (
        expected.unionByName(actual)
        .groupBy("contract_id")
        .agg(F.sum("balance").alias("balance"))
    )
    return balances.filter(F.col("balance") != 0).isEmpty()


def summarize_lifecycle_phases(phases: DataFrame) -> DataFrame:
    """Return the contract count (as `customers`) and mean days to contract end for each phase."""
    mean_days = rounded_ratio(F.sum("days_to_end"), F.count("*"), 0).cast("bigint")
    return (
        phases.groupBy("lifecycle_phase", "permitted_action")
        .agg(F.count("*").alias("customers"), mean_days.alias("avg_days_to_end"))
        .select("lifecycle_phase", "customers", "avg_days_to_end", "permitted_action")
    )


def build_timeline(contracts: DataFrame) -> DataFrame:
    """Sequence binding contracts by start date per customer and product, across all channels.

    Adds `sequence_no`, `next_start`, `open_ended` and `gap_days` to the next contract, which is
    negative for an overlap.
    """
    valid = filter_binding_contracts(contracts).filter(
        F.col("product_key").isNotNull() & F.col("valid_from").isNotNull()
    )
    partition_cols = ["customer_id", "product_key"]
    order_cols = ["valid_from", "contract_id"]
    return add_rank_and_lead(
        valid, partition_cols, order_cols, "sequence_no", {"next_start": "valid_from"}
    ).withColumns(
        {
            "gap_days": F.datediff("next_start", "valid_to"),
            "open_ended": F.col("valid_to").isNull(),
        }
    )


def _range_join_contract_ends(
    contract_ends: DataFrame,
    daily: DataFrame,
    min_offset: int,
    max_offset: int,
    how: str = "inner",
) -> DataFrame:
    """Range join contract ends to their customer's `day` rows, `min_offset` to `max_offset` days after `valid_to`.

    `daily` has one row per customer and day. Dates are grouped into bins as wide as the range and
    the bin is part of the join key, so each contract end is compared with at most two bins instead
    of the customer's whole history, and a large customer is spread across tasks.
    """
    bin_size = max_offset - min_offset + 1
    day_bin = F.floor(F.unix_date("day") / bin_size)
    binned = daily.select(
        F.col("customer_id").alias("_customer"),
        F.explode(F.array(day_bin, day_bin - 1)).alias("_block"),
        *(name for name in daily.columns if name != "customer_id"),
    )
    offset = F.datediff("day", "valid_to")
    join_conditions = [
        F.col("customer_id") == F.col("_customer"),
        F.floor((F.unix_date("valid_to") + min_offset) / bin_size) == F.col("_block"),
        offset.between(min_offset, max_offset),
    ]
    return (
        contract_ends.join(binned, join_conditions, how)
        .withColumn("offset", offset)
        .drop("_customer", "_block")
    )


def summarize_outcomes_by_offset(
    activities: DataFrame, contracts: DataFrame, first_bucket: int, last_bucket: int
) -> DataFrame:
    """Aggregate contact outcomes per product family and 30-day `offset_bucket` from the contract's end.

    Bucket 0 starts on the first day the contract no longer covers. A contact counts once for each
    contract in range. Both sides are pre-aggregated per day, so only the counts are joined.
    """
    outcome = F.col("outcome_code")
    daily_contacts = (
        activities.filter(
            F.col("account_id").isNotNull() & F.col("activity_ts").isNotNull()
        )
        .select(
            "activity_id",
            F.col("account_id").alias("customer_id"),
            truncate_to_day("activity_ts").alias("day"),
            outcome,
        )
        .distinct()
        .groupBy("customer_id", "day")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(outcome == "accepted").alias("accepted"),
            F.count_if(outcome == "refused").alias("refused"),
        )
    )
    contract_ends = (
        filter_binding_contracts(contracts)
        .filter(F.col(FAMILY_COL).isNotNull() & F.col("valid_to").isNotNull())
        .groupBy("customer_id", FAMILY_COL, "valid_to")
        .agg(F.count("*").alias("contracts"))
    )
    pairs = _range_join_contract_ends(
        contract_ends,
        daily_contacts,
        first_bucket * BUCKET_DAYS,
        (last_bucket + 1) * BUCKET_DAYS - 1,
    )
    weight = F.col("contracts")
    n_pairs, accepted, refused = (
        F.sum(F.col(name) * weight) for name in ("n_pairs", "accepted", "refused")
    )
    return pairs.groupBy(
        FAMILY_COL,
        F.floor(F.col("offset") / BUCKET_DAYS).cast("int").alias("offset_bucket"),
    ).agg(
        n_pairs.alias("n_pairs"),
        F.count_distinct("customer_id").alias("n_customers"),
        accepted.alias("accepted"),
        refused.alias("refused"),
        ratio(accepted, n_pairs).alias("accept_rate"),
        ratio(refused, n_pairs).alias("refusal_rate"),
    )


def find_largest_rate_changes(outcomes: DataFrame, n_breaks: int = 2) -> DataFrame:
    """Find the months in `summarize_outcomes_by_offset` output where each family's acceptance rate changes most."""
    offset_window = Window.partitionBy(FAMILY_COL).orderBy("offset_bucket")
    bucket_stats = F.struct("offset_bucket", "accepted", "n_pairs", "accept_rate")
    previous = F.col("before")
    # Compute the difference as a single exact fraction, so that equal changes tie in the ranking.
    rate_change = ratio(
        to_wide_decimal("accepted") * previous["n_pairs"]
        - to_wide_decimal(previous["accepted"]) * F.col("n_pairs"),
        to_wide_decimal("n_pairs") * previous["n_pairs"],
    )
    rank_window = Window.partitionBy(FAMILY_COL).orderBy(
        F.abs("rate_change").desc(), F.desc("offset_bucket")
    )
    return (
        outcomes.withColumn("before", F.lag(bucket_stats).over(offset_window))
        .filter(previous["offset_bucket"] == F.col("offset_bucket") - 1)
        .withColumn("rate_change", rate_change)
        .select(
            FAMILY_COL,
            F.row_number().over(rank_window).alias("break_rank"),
            (-F.col("offset_bucket")).alias("months_before_end"),
            previous["accept_rate"].alias("rate_before"),
            F.col("accept_rate").alias("rate_after"),
            "rate_change",
        )
        .filter(F.col("break_rank") <= n_breaks)
    )


def compute_transition_rates(
    timeline: DataFrame, items: DataFrame, as_of: date, grace_days: int = 30
) -> DataFrame:
    """Compute renewal, win-back and extra purchase rates per product family.

    Covers contracts for `items` that ended more than `grace_days` before `as_of`. A contract is
    renewed if the next one starts within the grace period, and won back if it starts later. A
    renewal has an extra purchase if the customer first bought a different product within
    `grace_days` before or after the end date.
    """
    gap_days = F.col("gap_days")
    group_cols = ["customer_id", "product_key", FAMILY_COL, "valid_to"]
    timeline = materialize(
        timeline.select(*group_cols, "item_id", "valid_from", "sequence_no", gap_days)
    )
    contract_ends = (
        timeline.filter(F.datediff(F.lit(as_of), "valid_to") > grace_days)
        .join(items, "item_id", "left_semi")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("ended"),
            F.count_if(gap_days <= grace_days).alias("renewed"),
            F.count_if(gap_days > grace_days).alias("won_back"),
        )
    )
    # A day's first purchases include a different product if and only if their min or max key differs from the contract's.
    first_purchases = (
        timeline.filter(F.col("sequence_no") == 1)
        .groupBy("customer_id", F.col("valid_from").alias("day"))
        .agg(
            F.min("product_key").alias("first_new"),
            F.max("product_key").alias("last_new"),
        )
    )
    has_other_product = (F.col("first_new") != F.col("product_key")) | (
        F.col("last_new") != F.col("product_key")
    )
    ended = F.sum("ended")
    renewed = F.sum("renewed")
    won_back = F.sum("won_back")
    extra_purchases = coalesce_zero(
        F.sum(F.when(F.col("bought_more"), F.col("renewed")))
    )
    return (
        _range_join_contract_ends(
            contract_ends, first_purchases, -grace_days, grace_days, "left"
        )
        .groupBy(*contract_ends.columns)
        .agg(F.max(has_other_product).alias("bought_more"))
        .groupBy(FAMILY_COL)
        .agg(
            ended.alias("ended"),
            renewed.alias("renewed"),
            (ended - renewed).alias("lapsed"),
            won_back.alias("won_back"),
            extra_purchases.alias("extra_purchases"),
            ratio(renewed, ended).alias("renewal_rate"),
            ratio(won_back, ended - renewed).alias("win_back_rate"),
            ratio(extra_purchases, renewed).alias("extra_purchase_rate"),
        )
    )
