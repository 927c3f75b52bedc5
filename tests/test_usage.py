from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from custometry.functions.dates import timestamp_ntz_literal
from custometry.operators.usage import (
    estimate_active_users,
    compute_request_size_quantiles,
    weekly_consumption,
)
from custometry.plans import usage
from custometry.sources.extract import read_table
from custometry.sources.publishing import get_latest_publication
from tests.compare import assert_rows_equal, run_sql
from tests.rows import at, day, read_all_files

WEEK = day("2026-05-25")


def usage_event(user_id, event_ts, units, domain="a.example"):
    return {
        "customer_id": 1,
        "user_id": user_id,
        "event_ts": event_ts,
        "metered_units": units,
        "email_domain": domain,
    }


def test_weekly_report_compares_with_previous_week(spark, extract, tmp_path):
    usage_rows = [
        *((1, "05-18", 100), (1, "05-31 23:59:59", 150), (1, "06-01", 999)),
        *((2, "05-24", 0), (2, "05-25", 5)),
        *((3, "05-25", 5), (4, "05-20", 5)),
        *((None, "05-20", 1), (None, "05-26", 2)),
    ]
    events = [
        {
            "customer_id": c,
            "product_key": "p",
            "event_ts": f"2026-{t}",
            "billable_units": n,
        }
        for c, t, n in usage_rows
    ]
    data_dir = extract(usage_events=events)
    out_dir = tmp_path / "out"
    usage.weekly_consumption_report(
        spark, data_dir, week_start=day("2026-05-18"), out_dir=str(out_dir)
    )
    files_before = read_all_files(out_dir)

    report_df = usage.weekly_consumption_report(spark, data_dir, out_dir=str(out_dir))
    assert_rows_equal(
        report_df.select(
            "customer_id", "billable_units", "billable_units_prev", "pct_change"
        ),
        [
            (1, 150, 100, 50.0),
            (2, 5, 0, None),
            (3, 5, None, None),
            (None, 2, None, None),
        ],
    )
    assert_rows_equal(
        weekly_consumption(read_table(spark, data_dir, "usage_events"), WEEK),
        report_df.collect(),
    )
    summary_df = get_latest_publication(spark, f"{out_dir}/weekly_report/{WEEK}").read(
        "summary"
    )
    assert_rows_equal(summary_df, [(WEEK, "p", 3, 1, 4, 162, 106, 52.8)])
    assert files_before.items() <= read_all_files(out_dir).items()
    with pytest.raises(ValueError, match="Tuesday"):
        usage.weekly_consumption_report(spark, data_dir, week_start=day("2026-05-26"))


def test_heavy_users_accumulates_ties_per_row_and_reports_unmapped_domains(
    spark, extract, tmp_path, caplog
):
    events = [
        usage_event(user_id, "2026-03-02", units)
        for user_id, units in ((7, 25), (8, 50), (9, 25))
    ]
    data_dir = extract(
        usage_events=[*events, usage_event(6, "2026-02-10", 900, "A.EXAMPLE")],
        codebooks=[
            {"code": "a.example", "book": "email_domain", "code_value": "North"}
        ],
    )
    top_users_df = usage.pilot_heavy_users(
        spark, data_dir, customer_id=1, top_n=2, out_dir=str(tmp_path)
    )
    assert_rows_equal(
        top_users_df, [(1, "North", 1, 50, 50.0, 50.0), (2, "North", 1, 25, 25.0, 75.0)]
    )

    publication = get_latest_publication(spark, f"{tmp_path}/pilot_usage/1")
    expected_counts = {
        "summary": 1,
        "sub_units": 2,
        "top_users": 2,
        "time_series": 2,
        "unmapped_domains": 1,
    }
    assert {
        sheet: publication.rows(sheet) for sheet in publication.manifest["sheets"]
    } == expected_counts
    assert_rows_equal(
        publication.read("summary"),
        [(4, 4, 1000, 1.0, at("2026-02-10"), at("2026-03-02"))],
    )
    assert "1 active email domains have no sub-unit" in caplog.text


def test_gap_equal_to_timeout_does_not_end_session(spark, extract):
    timestamps = [
        at(f"2026-03-02 {time}")
        for time in ("10:30:00.000001", "09:00", "09:30", "10:00", "10:00")
    ]
    data_dir = extract(
        usage_events=[
            usage_event(7, ts, units)
            for ts, units in zip(timestamps, (8, 1, None, 5, 2))
        ]
    )
    assert_rows_equal(
        usage.heavy_user_sessions(spark, data_dir),
        [
            (7, timestamps[1], timestamps[3], 4, 8, 5, 2.0),
            (7, timestamps[0], timestamps[0], 1, 8, 8, 8.0),
        ],
    )


def test_active_user_estimates_are_within_tolerance(spark, hostile):
    exact_sql = """select product_key, date_trunc('week', event_ts)::date as week, count(*), count(distinct user_id),
                      count(distinct customer_id)
               from usage_events where event_ts is not null and product_key is not null
               group by product_key, rollup (week)"""
    expected = {row[:2]: row[2:] for row in run_sql(hostile, exact_sql).fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in usage.approx_weekly_active_users(spark, hostile).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (request_count, *distinct_counts) in expected.items():
        assert actual[key][0] == request_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    events_df = spark.range(0, 200_000, 1, 1).select(
        F.col("id").alias("user_id"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit("p").alias("product_key"),
        timestamp_ntz_literal(WEEK).alias("event_ts"),
    )
    baseline = estimate_active_users(events_df).drop("request_count").collect()
    assert [row[2:] for row in baseline] == [pytest.approx((200_000, 0), rel=0.03)] * 2
    assert_rows_equal(
        estimate_active_users(events_df.union(events_df).repartition(7)).drop(
            "request_count"
        ),
        baseline,
    )


def assert_quantile_ranks_close(row, sorted_values):
    assert (row.n, row.max_units) == (len(sorted_values), sorted_values[-1])
    for quantile, estimate in (
        (0.5, row.p50_units),
        (0.9, row.p90_units),
        (0.99, row.p99_units),
    ):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.002 * row.n + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * row.n <= max_rank + tolerance


def test_request_size_quantiles_are_within_rank_tolerance(spark, hostile):
    exact_sql = """select service_key, date_trunc('week', event_ts)::date, list(metered_units order by metered_units)
               from usage_events where event_ts is not null and service_key is not null and metered_units > 0
               group by all"""
    expected = {row[:2]: row[2] for row in run_sql(hostile, exact_sql).fetchall()}
    actual = usage.approx_request_size_quantiles(spark, hostile).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert_quantile_ranks_close(row, expected[row[:2]])

    large_df = spark.range(1, 300_001).toDF("metered_units").repartition(9)
    row = compute_request_size_quantiles(
        large_df.withColumns(
            {"service_key": F.lit("s"), "event_ts": timestamp_ntz_literal(WEEK)}
        )
    ).first()
    assert_quantile_ranks_close(row, range(1, 300_001))


def test_summary_pct_change_for_flat_lapsed_and_new_products(spark, extract, tmp_path):
    flat_usage = [(1, "flat", 10), (None, "flat", 90)]
    events = [
        {
            "customer_id": customer_id,
            "product_key": product_key,
            "event_ts": ts,
            "billable_units": units,
        }
        for ts, rows in {
            "2026-05-24 23:59": [*flat_usage, (1, "gone", 7)],
            "2026-05-25": [*flat_usage, (1, "new", 3)],
        }.items()
        for customer_id, product_key, units in rows
    ]
    usage.weekly_consumption_report(
        spark, extract(usage_events=events), out_dir=str(tmp_path)
    )
    summary_df = get_latest_publication(spark, f"{tmp_path}/weekly_report/{WEEK}").read(
        "summary"
    )
    assert_rows_equal(
        summary_df.select(
            "product_key", "billable_units", "billable_units_prev", "pct_change"
        ),
        [("flat", 100, 100, 0.0), ("gone", 0, 7, -100.0), ("new", 3, 0, None)],
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Prague"])
def test_sessionization_is_timezone_independent_across_dst_gap(spark, extract, zone):
    zoned_spark = spark.newSession()
    zoned_spark.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [at("2026-03-29 02:10"), at("2026-03-29 03:15")]
    sessions_df = usage.heavy_user_sessions(
        zoned_spark, extract(usage_events=[usage_event(7, ts, 1) for ts in timestamps])
    )
    assert_rows_equal(
        sessions_df.select("session_start", "session_end"),
        list(zip(timestamps, timestamps)),
    )
