import math
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.functions import dates, numeric, stats, text
from custometry.operators.periods import (
    filter_by_time_ranges,
    get_ranges_excluding_weeks,
)
from tests.rows import at, day


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    rows = [(201, 200), (-201, 200), (201, -200), (1, 0), (None, 1), (0, -5)]
    rounded = evaluate(
        spark, numeric.rounded_ratio("a", "b", 2), "a bigint, b bigint", rows
    )
    assert rounded == [1.01, -1.01, -1.01, None, None, 0.0]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**12), 10**12), st.integers(-(10**18), 10**18).filter(bool)
        ),
        min_size=20,
    )
)
def test_rounded_ratio_matches_decimal_arithmetic(spark, pairs):
    with localcontext(prec=60):
        expected = [
            float((Decimal(a) / b).quantize(Decimal("0.001"), ROUND_HALF_UP))
            for a, b in pairs
        ]
    assert (
        evaluate(spark, numeric.rounded_ratio("a", "b", 3), "a bigint, b bigint", pairs)
        == expected
    )


def test_exceeds_tolerance_is_false_at_boundary(spark):
    rows = [(98, 100), (97, 100), (-102, -100), (1, 0), (0, 0)]
    actual = evaluate(
        spark, numeric.exceeds_tolerance("a", "b", 0.02), "a int, b int", rows
    )
    assert actual == [False, True, False, True, False]


def test_ceil_share_rounds_up_only_fractional_results(spark):
    assert evaluate(
        spark, numeric.ceil_share("n", 0.1), "n bigint", [0, 1, 30, 31]
    ) == [0, 1, 3, 4]


def test_two_sided_p_value_matches_erfc(spark):
    z_scores = [0.0, 1e-9, -0.2, 1.959964, -5.0, 8.4, 40.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    *actual, null_result = evaluate(
        spark, stats.two_sided_p_value("z"), "z double", [*z_scores, None]
    )
    assert actual == pytest.approx(expected, abs=1e-13)
    assert null_result is None


def test_bucket_upper_bound_is_inclusive(spark):
    labels = evaluate(
        spark, stats.bucket_label("n", (0, 3)), "n int", [-1, 0, 1, 3, 4, None]
    )
    assert labels == ["<=0", "<=0", "<=3", "<=3", ">3", None]


def test_timestamp_truncation_ignores_session_time_zone(strained):
    timestamps = [at("2026-03-08 02:30:00"), at("1969-12-31 23:59:59.999999")]
    buckets = evaluate(
        strained,
        F.struct(dates.truncate_to_hour("t"), dates.truncate_to_week("t")),
        "t timestamp_ntz",
        timestamps,
    )
    assert buckets == [
        (at("2026-03-08 02:00"), day("2026-03-02")),
        (at("1969-12-31 23:00"), day("1969-12-29")),
    ]


def test_time_ranges_include_gaps_between_excluded_weeks(spark):
    time_ranges = get_ranges_excluding_weeks(
        map(day, ["2026-01-05", "2026-01-12", "2026-01-26", "2026-03-02"]),
        day("2026-02-09"),
    )
    included = ["2026-01-04 23:59:59.999999", "2026-01-19", "2026-02-02"]
    excluded = ["2026-01-05", "2026-01-12", "2026-02-01 23:59", "2026-02-09"]
    df = create_local_df(
        spark, [(None,), *((at(ts),) for ts in included + excluded)], "t timestamp_ntz"
    )
    assert [
        row.t for row in filter_by_time_ranges(df, "t", *time_ranges).collect()
    ] == list(map(at, included))


def test_normalize_registration_number_strips_padding_and_leading_zeros(spark):
    keys = evaluate(
        spark,
        text.normalize_registration_number("n"),
        "n string",
        [" 0070 ", "0 7", "000", " ", None],
    )
    assert keys == ["70", " 7", None, None, None]


def test_extract_file_date_requires_valid_date_suffix(spark):
    file_names = [
        f"a_2026-{suffix}"
        for suffix in (
            "02-28.csv",
            "02-30.csv",
            "02-28.csv.bak",
            "02-28.csv\n",
            "2-8.csv",
        )
    ] + [None]
    assert evaluate(spark, text.extract_file_date("n"), "n string", file_names) == [
        day("2026-02-28"),
        *[None] * 5,
    ]
