"""Test usage reports and weekly monitoring checks on small inputs with hand-computed results."""

from datetime import datetime, timedelta
from decimal import Decimal

from custometry.plans import usage, verification
from tests.compare import assert_rows_equal
from tests.rows import at, day

REPORT_CODEBOOK_ENTRY = {
    "code": "r",
    "book": "report",
    "metric_keys": ["seats", "fee", "users"],
}


def file_row(file_name: str | None, **other) -> dict:
    return {"report": "r", "origin": "file", "file_name": file_name, **other}


def evidence_row(week_start: str | None, **other) -> dict:
    return {"report": "r", "origin": "evidence", "week_start": week_start, **other}


def test_pilot_usage_breakdown_reports_unmapped_domains_separately(spark, extract):
    # The domains are fictitious. Both customers have the same row count, so the lower ID is chosen as the pilot.
    requests = [
        ("a.example", 1, "2026-03-01T23:59", 10),
        ("a.example", 1, "2026-03-02T00:00", 20),
        ("A.EXAMPLE", 2, "2026-03-02T09:00", 10),
        (None, None, "2026-03-03T09:00", None),
        ("b.example", 3, None, 99),
    ]
    columns = ("customer_id", "email_domain", "user_id", "event_ts", "metered_units")
    rows = [*[(2, *requests[0])] * 5, *((1, *request) for request in requests)]
    data_dir = extract(
        codebooks=[
            {"code": "a.example", "book": "email_domain", "code_value": "North"}
        ],
        usage_events=[dict(zip(columns, row)) for row in rows],
    )
    first_week = day("2026-02-23")
    second_week = day("2026-03-02")
    assert_rows_equal(
        usage.pilot_usage_breakdown(spark, data_dir),
        [
            ("overall", None, None, 2, 4, 40, 1.0),
            ("sub_unit", "North", None, 1, 2, 30, 0.75),
            ("sub_unit", "UNMAPPED", None, 1, 2, 10, 0.25),
            ("week", None, first_week, 1, 1, 10, 0.25),
            ("week", None, second_week, 2, 3, 30, 0.75),
            ("sub_unit_week", "North", first_week, 1, 1, 10, 0.25),
            ("sub_unit_week", "North", second_week, 1, 1, 20, 0.5),
            ("sub_unit_week", "UNMAPPED", second_week, 1, 2, 10, 0.25),
        ],
    )
    assert_rows_equal(
        usage.unmapped_email_domains(spark, data_dir),
        [
            ("A.EXAMPLE", 1, 1, 10, at("2026-03-02T09:00")),
            (None, 0, 1, 0, at("2026-03-03T09:00")),
        ],
    )


def test_concentration_threshold_of_half_the_units_is_inclusive(spark, extract):
    rows = [
        (1, 1, 1),
        (1, 2, 1),
        (1, 3, 1),
        (1, 3, 1),
        (1, None, 50),
        (1, 4, -5),
        (2, 1, 3),
        (2, 2, 3),
        (None, 1, 9),
    ]
    events = [
        dict(zip(("customer_id", "user_id", "metered_units"), row)) for row in rows
    ]
    assert_rows_equal(
        usage.user_consumption_concentration(spark, extract(usage_events=events)),
        [(1, 3, 4, 1 / 6, 0.5, 1), (2, 2, 6, 0.0, 0.5, 1)],
    )


def test_drift_flags_spike_given_enough_history_and_only_replay_is_point_in_time(
    spark, extract
):
    histories = {
        "long": [10] * 11,
        "short": [10] * 9,
        "outgrown": [10] * 11,
        "gap": [5, None],
        "new": [],
    }
    events = [
        {
            "product_key": product,
            "event_ts": datetime(2026, 5, 25) - timedelta(weeks=weeks_ago),
            "billable_units": units,
        }
        for product, history in histories.items()
        for weeks_ago, units in enumerate([30, *reversed(history)])
    ]
    later_event = {
        "product_key": "outgrown",
        "event_ts": "2026-06-01",
        "billable_units": 3_000,
    }
    data_dir = extract(usage_events=[*events, later_event])
    week = day("2026-05-25")
    assert_rows_equal(
        verification.weekly_metric_drift(spark, data_dir),
        [
            (week, "long", 10, 30, 3.0, "INVESTIGATE"),
            (week, "short", 10, 30, 3.0, "OK"),
            (week, "outgrown", 10, 30, 3.0, "OK"),
            (week, "gap", None, 30, None, "NO BASELINE"),
        ],
    )
    assert_rows_equal(
        verification.metric_drift_replay(spark, data_dir).filter(
            f"week_start = '{week}'"
        ),
        [
            ("long", week, 30, 3.0, 11, 13 / 11, "INVESTIGATE"),
            ("short", week, 30, 3.0, 9, 11 / 9, "OK"),
            ("outgrown", week, 30, 3.0, 11, 13 / 11, "INVESTIGATE"),
            ("gap", week, 30, None, 0, None, "NO BASELINE"),
            ("new", week, 30, None, 0, None, "NO BASELINE"),
        ],
    )


def test_default_setting_is_compared_with_previous_active_week_and_ties_use_lowest_value(
    spark, extract
):
    settings = {
        "2026-01-05": ["b", None, None],
        "2026-01-11T23:59": "a",
        "2026-01-26": "bba",
        "2026-02-02": "b",
    }
    events = [
        {"product_key": "p", "event_ts": ts, "model_setting": setting}
        for ts in settings
        for setting in settings[ts]
    ]
    assert_rows_equal(
        verification.silent_default_changes(spark, extract(usage_events=events)),
        [
            ("p", day("2026-01-05"), "a", 0.5, None, False),
            ("p", day("2026-01-26"), "b", 2 / 3, "a", True),
            ("p", day("2026-02-02"), "b", 1.0, "b", False),
        ],
    )


def test_evidence_gaps_cover_every_week_and_match_files_by_week_start(spark, extract):
    file_names = [
        "r_2025-12-01.csv",
        "s_2025-12-01.csv",
        "r_2025-12-08.csv",
        "r_2025-12-23.csv",
        "r_2025-13-01.csv",
        None,
    ]
    rows = [
        *map(file_row, file_names),
        *map(evidence_row, ["2025-12-01", "2025-12-15", None]),
    ]
    expected = [
        (True, True, "OK"),
        (True, False, "NOT_RECORDED"),
        (False, True, "FILE_MISSING"),
    ]
    expected += [(False, False, "NEVER_PRODUCED")] * 23
    assert_rows_equal(
        verification.report_evidence_gaps(
            spark, extract(codebooks=[REPORT_CODEBOOK_ENTRY], report_rows=rows)
        ),
        [
            ("r", day("2025-12-01") + timedelta(weeks=week), *status)
            for week, status in enumerate(expected)
        ],
    )


def test_metric_position_is_verified_only_when_mapping_and_header_are_present(
    spark, extract
):
    values = [Decimal(1), Decimal(2), None, Decimal(4)]
    week = day("2026-01-05")
    rows = [
        evidence_row(week_start, metric_values=values)
        for week_start in ("2026-01-05", "2026-01-05", None)
    ]
    rows += [
        file_row("r_2026-01-05.csv", headers=headers)
        for headers in (["seats", "extra"], ["seats", "fee", None])
    ]
    assert_rows_equal(
        verification.positional_metric_alignment(
            spark, extract(codebooks=[REPORT_CODEBOOK_ENTRY], report_rows=rows)
        ),
        [
            ("r", week, 1, "seats", "seats", 2, "OK"),
            ("r", week, 2, "fee", "extra", 4, "MISMATCH"),
            ("r", week, 3, "users", None, None, "UNVERIFIABLE"),
            ("r", week, 4, None, None, 8, "UNMAPPED"),
        ],
    )
