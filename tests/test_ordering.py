import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.operators import ordering
from custometry.operators.concentration import compute_gini_concentration
from custometry.operators.validation import ntile_from_rank
from tests.compare import assert_rows_equal

SCHEMA = "id int, group string, value int"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a hot group dominated by one value, plus a null group and a single-row group."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", None]
    values = [5] * 12 + list(range(12))
    return [(i, rng.choice(groups), rng.choice(values)) for i in range(400)] + [
        (400, "single", 3)
    ]


def test_add_rank_matches_window_row_number(strained, rows):
    df = create_local_df(strained, rows, SCHEMA)
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy("group")
    expected_df = df.select(
        "id", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert_rows_equal(
        ordering.add_rank(df, ["group"], order_by, "rank", "size").select(
            "id", "rank", "size"
        ),
        expected_df.collect(),
    )


def test_add_rank_spreads_hot_group_ties_across_partitions(strained, rows):
    ranked_df = ordering.add_rank(
        create_local_df(strained, rows, SCHEMA), ["group"], ["value", "id"], "rank"
    )
    partition_ids_df = (
        ranked_df.withColumn("task", F.spark_partition_id())
        .filter("group = 'hot' and value = 5")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 1


def test_running_totals_match_window_sum(strained, rows):
    df = create_local_df(strained, rows, SCHEMA)
    window = Window.partitionBy("group")
    expected_df = df.select(
        "id",
        F.sum("value").over(window.orderBy("id")) - F.col("value"),
        F.sum("value").over(window),
    )
    totals_df = ordering.add_running_totals(df, ["group"], ["id"], ["value"])
    assert_rows_equal(
        totals_df.select("id", "value_before", "value_total"), expected_df.collect()
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_rank_and_lead_match_window_with_and_without_group_splitting(
    request, session, rows
):
    df = create_local_df(request.getfixturevalue(session), rows, SCHEMA)
    window = Window.partitionBy("group").orderBy("value", "id")
    expected_df = df.select(
        "id", F.row_number().over(window), F.lead("id").over(window)
    )
    actual_df = ordering.add_rank_and_lead(
        df, ["group"], ["value", "id"], "rank", {"next_id": "id"}
    )
    assert_rows_equal(actual_df.select("id", "rank", "next_id"), expected_df.collect())


@pytest.mark.parametrize("share", [0.1, 0.5, 1.0])
def test_select_top_fraction_is_exact_across_group_sizes(strained, share):
    sizes_df = (
        strained.range(1, 131)
        .union(strained.range(199, 203))
        .union(strained.range(120_000, 120_001))
    )
    members_df = sizes_df.select(
        F.col("id").alias("group"), F.explode(F.sequence(F.lit(1), "id")).alias("key")
    )
    df = members_df.withColumn(
        "score", F.xxhash64("group", "key") % 5000 / 7
    ).repartition(7)
    window = Window.partitionBy("group")
    rank_columns = {
        "rank": F.row_number().over(window.orderBy(F.desc("score"), "key")),
        "size": F.count("*").over(window),
    }
    expected_df = df.withColumns(rank_columns).filter(
        f"(rank - 1) * 10 < size * {round(share * 10)}"
    )
    actual_df = ordering.select_top_fraction(
        df, ["group"], "score", "key", share, "rank", "size"
    )
    assert_rows_equal(actual_df.select(expected_df.columns), expected_df.collect())


def test_interpolated_quantiles_match_numpy(strained, rows):
    quantiles = [0, 0.1, Fraction(1, 3), 0.99, 1]
    histogram_df = ordering.build_cumulative_histogram(
        create_local_df(strained, rows, SCHEMA), ["group"], "id"
    )
    actual_df = histogram_df.groupBy("group").agg(
        *(ordering.interpolate_quantile("id", q) for q in quantiles)
    )
    ids_by_group = {
        group: [row[0] for row in rows if row[1] == group] for _, group, _ in rows
    }
    assert_rows_equal(
        actual_df,
        [
            (group, *np.quantile(ids, list(map(float, quantiles))))
            for group, ids in ids_by_group.items()
        ],
    )


def test_ntile_from_rank_matches_window_ntile_across_group_sizes(spark):
    ranks_df = spark.range(1, 45).select(
        F.col("id").alias("size"), F.explode(F.sequence(F.lit(1), "id")).alias("rank")
    )
    ntile = F.ntile(10).over(Window.partitionBy("size").orderBy("rank"))
    assert (
        ranks_df.select(
            (ntile_from_rank(F.col("rank"), F.col("size"), 10) != ntile).alias("off")
        )
        .filter("off")
        .isEmpty()
    )


def test_gini_concentration_of_known_distributions(strained):
    distributions = {
        "even": [1, 1, 1, 1],
        "one": [9],
        "steep": [1, 1, 1, 97],
        "unused": [0, 0],
    }
    amounts_df = create_local_df(
        strained,
        [(k, x) for k, xs in distributions.items() for x in xs],
        "name string, amount bigint",
    )
    assert_rows_equal(
        compute_gini_concentration(amounts_df, "amount", ["name"]),
        [
            ("even", 4, 4, 0.0, 0.25, 2),
            ("one", 1, 9, 0.0, 1.0, 1),
            ("steep", 4, 100, 0.72, 0.97, 1),
            ("unused", 2, 0, None, None, 0),
        ],
    )
