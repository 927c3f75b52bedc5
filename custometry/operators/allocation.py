"""Allocate invoiced amounts across sellers and periods, exact to the cent."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import skew_safe_join, broadcast_aggregate_if_small
from custometry.functions.numeric import flag, coalesce_zero, integer_divide
from custometry.sources.schemas import MONEY, MONEY_TOTAL


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def _array_sum(values: Column) -> Column:
    """Sum an array of longs, returning null on overflow."""
    return F.aggregate(values, F.lit(0).cast("bigint"), F.try_add)


def _floor_allocations(shares: Column, cents: Column, zero: Column) -> Column:
    """Return each share's `no` and floored `cents`, largest remainder first, computed in the data type of `zero`."""

    def sort_by_remainder(total_weight: Column) -> Column:
        def prorate(share: Column) -> Column:
            numerator = (zero + cents) * share["weight"]
            part = F.struct(
                share["no"].alias("no"),
                integer_divide(numerator, total_weight).alias("cents"),
            )
            return F.struct(-(numerator % total_weight), part.alias("part"))

        return F.sort_array(F.transform(shares, prorate))["part"]

    return F.aggregate(
        shares["weight"], zero, lambda acc, weight: acc + weight, sort_by_remainder
    )


def _with_share_details(part: Column) -> Column:
    """Add the share's seller and period to an allocated part, and apply the sign of the line's `net_amount`."""
    share = F.get("shares", part["no"] - 1)
    signed_cents = F.when(F.col("net_amount") < 0, -part["cents"]).otherwise(
        part["cents"]
    )
    return F.struct(
        part["no"].alias("share_no"),
        share["seller_code"].alias("seller_code"),
        share["period_start"].alias("period_start"),
        (signed_cents * Decimal("0.01")).cast(MONEY).alias("allocated_amount"),
    )


def allocate_amounts(lines: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Allocate each line's `net_amount` across its positive-weight `shares` using the largest remainder method.

    Returns `keep_columns` plus `share_no`, `seller_code`, `period_start` and `allocated_amount`.
    A line with no positive-weight shares is allocated in full to share 0. Allocation is computed
    per row without a shuffle, and the job fails if a line's parts do not sum to its amount.
    """
    cents = F.col("_cents")
    valid_shares = F.col("_usable")

    def index_share(share: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("no"), _to_cents(share["weight"]).alias("weight")
        )

    def add_remainder_cent(part: Column, index: Column) -> Column:
        return F.struct(
            part["no"].alias("no"),
            (part["cents"] + flag(index < F.col("_spare"))).alias("cents"),
        )

    # Decimal division is slow, so use it only for lines whose products would overflow a long.
    long_parts, decimal_parts = (
        _floor_allocations(valid_shares, cents, F.lit(0).cast(dtype))
        for dtype in ("bigint", "decimal(38,0)")
    )
    fits_in_long = F.try_multiply(cents, _array_sum(valid_shares["weight"])).isNotNull()
    # Store each step in its own column so that lambdas reuse the previous result instead of recomputing it.
    allocated = (
        lines.withColumn("_cents", _to_cents(F.abs("net_amount")))
        .withColumn(
            "_usable",
            F.filter(
                F.transform("shares", index_share), lambda share: share["weight"] > 0
            ),
        )
        .withColumn("_parts", F.when(fits_in_long, long_parts).otherwise(decimal_parts))
        .withColumn("_spare", cents - _array_sum(F.col("_parts.cents")))
        # Flooring loses less than one cent per part, so this condition fails only when there are no parts.
        .withColumn(
            "_parts",
            F.when(
                F.col("_spare") < F.size("_parts"),
                F.transform("_parts", add_remainder_cent),
            ),
        )
        .withColumn(
            "_parts",
            F.coalesce(
                "_parts", F.array(F.struct(F.lit(0).alias("no"), cents.alias("cents")))
            ),
        )
    )
    error_message = F.concat(
        F.lit("An allocation does not add up to its line: "),
        F.to_json(F.struct(*keep_columns)),
    )
    is_balanced = _array_sum(F.col("_parts.cents")) == cents
    # Add share details before exploding, otherwise every output row would carry a copy of the shares array.
    allocations = F.when(
        is_balanced, F.transform("_parts", _with_share_details)
    ).otherwise(F.raise_error(error_message))
    return allocated.select(*keep_columns, F.inline_outer(allocations))


def compute_commission_base(allocations: DataFrame) -> DataFrame:
    """Aggregate invoiced, credited and commissionable amounts by seller, item and period.

    Commission is based on net amounts after discounts, and credit notes claw it back. Amounts with
    no seller earn no commission and are reported as `unassigned_amount`, so `commissionable_amount`
    and `unassigned_amount` sum to revenue.
    """
    amount = F.col("allocated_amount")
    is_credit = F.col("document_type") == "credit_note"
    has_seller = F.col("seller_code").isNotNull()
    conditions = {
        "invoiced_amount": ~is_credit,
        "credited_amount": is_credit,
        "commissionable_amount": has_seller,
        "unassigned_amount": ~has_seller,
    }
    return allocations.groupBy("seller_code", "item_id", "period_start").agg(
        F.count("*").alias("n_shares"),
        *(
            coalesce_zero(F.sum(F.when(condition, amount)))
            .cast(MONEY_TOTAL)
            .alias(name)
            for name, condition in conditions.items()
        ),
    )


def apply_commission_rules(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Add commission columns to sales with `seller_code`, `product_class`, `net_amount` and `paid_amount`.

    The most specific rule applies: seller and class, then seller, then class, then the default. Ties go
    to the latest rule. Null flags are treated as false. Commission is `payable` now or `deferred` until
    the customer pays. Both are null rather than zero when there is no applicable rule or rate.
    """
    rule_struct = F.struct(
        "rule_id", "commission_rate", "is_excluded", "requires_payment"
    )
    join_keys = ["seller_code", "product_class"]
    latest_rules = broadcast_aggregate_if_small(
        rules.groupBy(*join_keys).agg(F.max(rule_struct).alias("rule"))
    )
    key_combinations = product(
        *([F.col(name), F.lit(None).cast("string")] for name in join_keys)
    )
    scopes = F.array(
        *(
            F.struct(*(value.alias(name) for value, name in zip(key_values, join_keys)))
            for key_values in key_combinations
        )
    )
    candidates = sales.select(
        F.struct("*").alias("sale"), F.posexplode(scopes).alias("breadth", "scope")
    )
    sales_with_rules = (
        skew_safe_join(
            candidates.select("sale", "breadth", "scope.*"), latest_rules, join_keys
        )
        .groupBy("sale")
        .agg(
            F.min_by("rule", F.when(F.col("rule").isNotNull(), F.col("breadth"))).alias(
                "rule"
            )
        )
        .select("sale.*", "rule.*")
    )
    rate = F.when(F.col("is_excluded"), 0).otherwise(F.col("commission_rate"))
    payable_base = F.when(F.col("requires_payment"), F.col("paid_amount")).otherwise(
        F.col("net_amount")
    )
    payable = F.round(payable_base * rate, 2)
    earned = F.round(F.col("net_amount") * rate, 2)
    status = (
        F.when(F.col("rule_id").isNull(), "NO_RULE")
        .when(F.col("is_excluded"), "EXCLUDED")
        .when(rate.isNull(), "NO_RATE")
        .otherwise("OK")
    )
    amounts = payable.cast(MONEY_TOTAL).alias("payable"), (earned - payable).cast(
        MONEY_TOTAL
    ).alias("deferred")
    return sales_with_rules.select(
        *sales.columns, "rule_id", "commission_rate", *amounts, status.alias("status")
    )
