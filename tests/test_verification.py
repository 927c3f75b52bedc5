import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.operators import checks
from custometry.operators.drift import metric_drift
from custometry.plans import verification
from custometry.sources.report_files import ReportFolder
from tests.compare import assert_rows_equal
from tests.rows import day, read_all_files, write_rows
from tests.variants import copy_tables


def report_file_row(report, file_name, customer_id=1, modified_at=None, **metrics):
    metadata = {
        "report": report,
        "origin": "file",
        "file_name": file_name,
        "modified_at": modified_at,
    }
    return {
        **metadata,
        "customer_id": customer_id,
        "headers": [*metrics],
        "metric_values": [*map(Decimal, metrics.values())],
    }


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(content)
    return str(base_dir)


@pytest.mark.parametrize(
    ("values", "baseline", "verdict"),
    [
        ([100] * 12 + [200], "all", "INVESTIGATE"),
        ([100] * 10 + [170], "to_date", "OK"),
        ([10**12] * 10 + [10**12 + 7], "to_date", "OK"),
        ([100, 101, 100, 102, 100, 200], "all", "OK"),
        ([100, 101, 100, 102, 100, 200], "prior", "INVESTIGATE"),
        ([3**week for week in range(15)], "all", "OK"),
        ([100, None, 100], "all", "NO BASELINE"),
    ],
)
def test_metric_drift_verdict_for_latest_week(spark, values, baseline, verdict):
    series_df = create_local_df(
        spark,
        [("m", *point) for point in enumerate(values)],
        "metric string, week int, value bigint",
    )
    drift_df = metric_drift(series_df, ["metric"], "week", baseline=baseline)
    assert drift_df.orderBy(F.desc("week")).first().verdict == verdict


def test_latest_report_file_is_selected_by_file_name_date(spark, extract):
    rows = [
        report_file_row("r", "r_2026-01-05.csv", modified_at="2026-05-30", seats=1),
        report_file_row("r", "r_2026-01-12.csv", modified_at="2026-01-19", seats=2),
        report_file_row("r", "r_2026-13-01.csv", modified_at="2026-05-31", seats=3),
    ]
    latest_df = verification.latest_report_files(spark, extract(report_rows=rows))
    assert_rows_equal(
        latest_df, [("r", day("2026-01-12"), "r_2026-01-12.csv", 1, "seats", 2)]
    )


def test_reports_are_compared_by_header_with_one_cent_tolerance(spark, extract):
    rows = [
        report_file_row("adoption", "a_2026-01-05.csv", seats=5, fee="9.99", logins=70),
        report_file_row("commercial", "c_2026-01-05.csv", fee=10, seats=6),
        report_file_row("commercial", "c_2026-01-05.csv", customer_id=2, fee=1),
    ]
    mismatches_df = verification.cross_report_consistency(
        spark, extract(report_rows=rows)
    ).drop("week_start")
    assert_rows_equal(
        mismatches_df, [(1, "seats", 5, 6, -1), (2, "fee", None, 1, None)]
    )


def test_corrupt_table_fails_only_dependent_checks_and_writes_nothing(
    spark, tiny, tmp_path, monkeypatch, caplog
):
    data_dir = copy_tables(tiny, tmp_path, {})
    # Synthetic file, deliberately corrupted for this test.
    (data_dir / "usage_events.parquet").write_text("not Parquet")
    files_before = read_all_files(data_dir)
    for write_api in ("write", "checkpoint"):
        monkeypatch.setattr(type(spark.range(0)), write_api, None)

    findings = verification.monday_verification(spark, str(data_dir)).collect()
    failed_checks = {
        row.check_name: row.verdict
        for row in findings
        if row.subject.startswith("check failed")
    }
    assert failed_checks == {
        "metric_drift": "UNVERIFIABLE",
        "default_change": "UNVERIFIABLE",
    }
    assert {row.check_name for row in findings} - failed_checks.keys() == {
        "evidence_present",
        "cross_report",
        "key_mapping",
    }
    assert "Could not verify metric_drift" in caplog.text
    assert read_all_files(data_dir) == files_before


def test_rejects_non_monday_week_start(spark, tiny):
    with pytest.raises(ValueError, match="Sunday"):
        verification.monday_verification(spark, tiny, week_start=day("2026-05-24"))


def test_large_checks_are_fully_counted_and_failures_are_isolated(spark, caplog):
    large_df = spark.range(12_000).select(
        F.col("id").cast("string").alias("subject"), F.lit(None).alias("findings")
    )
    late_failure_df = large_df.withColumn(
        "findings",
        F.when(F.col("subject") == "9999", F.raise_error("stop")).otherwise(0),
    )
    results_df = checks.run_checks(
        spark, {"many": lambda: large_df, "broken": lambda: late_failure_df}
    )
    assert_rows_equal(
        results_df.groupBy("check_name").agg(F.count_if(F.isnull("findings"))),
        [("many", 12_000), ("broken", 1)],
    )
    assert "Could not verify many for 12000 subjects" in caplog.text


def test_events_are_scanned_once_per_run_without_stale_cache(spark, extract):
    def build_events(current_setting: str) -> list[dict]:
        settings_by_week = {"2026-05-18": "old", "2026-05-25": current_setting}
        return [
            {"product_key": "p", "event_ts": week, "model_setting": value}
            for week, value in settings_by_week.items()
        ]

    data_dir = extract()
    for setting, expected_changes in [("old", 0), ("newer", 1)]:
        write_rows(
            Path(data_dir, "usage_events.parquet"),
            "usage_events",
            build_events(setting),
        )
        findings_df = verification.monday_verification(spark, data_dir)
        assert (
            findings_df.filter("check_name = 'default_change'").first().findings
            == expected_changes
        )
    plan = findings_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"FileScan parquet \[[^]]*event_ts[^]]*]", plan))) == 1


def test_run_checks_returns_verdict_for_every_subject(spark):
    subjects_df = create_local_df(
        spark,
        [("a", 0), ("b", 3), ("c", None), ("d", 0)],
        "subject string, findings int",
    )
    assert_rows_equal(
        checks.run_checks(spark, {"many": lambda: subjects_df}).select(
            "subject", "verdict"
        ),
        [("a", "OK"), ("b", "INVESTIGATE"), ("c", "UNVERIFIABLE"), ("d", "OK")],
    )


def test_csv_columns_are_matched_by_header_despite_schema_drift(
    spark, tmp_path, caplog
):
    files = {
        "a+b 5%/x_2026-01-05.csv": "customer_id,seats,fee\n1,2,0.10\n,,0.20\n",
        "a+b 5%/x_2026-01-12.csv": 'customer_id,"new, ""odd""",fee,Seats,seats\r\n1,7,0.30,8,4\r\n',
        "a+b 5%/final copy.csv": "customer_id,seats\n1,999\n",
        "a+b 5%/notes.txt": 'Not a report, "at all\n',
        "stray.txt": "Nor this\n",
        "[x]/z_2026-01-05.csv": '"customer_id","two\nlines, a,b",fee\n"1",5,"0.5",,\n\n',
        "parts/y_2026-01-05.csv/0.csv": "customer_id,seats,fee\n1,1,\n",
        "parts/y_2026-01-05.csv/1.csv": "customer_id,fee,seats\n2,,2\n",
    }
    first_week = day("2026-01-05")
    second_week = day("2026-01-12")
    assert_rows_equal(
        verification.report_folder_totals(
            spark, write_files(tmp_path / "weekly reports", files)
        ),
        [
            ("a+b 5%", first_week, "seats", 2, 1, 2),
            ("a+b 5%", first_week, "fee", 2, 0, Decimal("0.3")),
            ("a+b 5%", second_week, 'new, "odd"', 1, 0, 7),
            ("a+b 5%", second_week, "fee", 1, 0, Decimal("0.3")),
            ("a+b 5%", second_week, "Seats", 1, 0, 8),
            ("a+b 5%", second_week, "seats", 1, 0, 4),
            ("[x]", first_week, "two\nlines, a,b", 1, 0, 5),
            ("[x]", first_week, "fee", 1, 0, Decimal("0.5")),
            ("parts", first_week, "seats", 2, 0, 3),
            ("parts", first_week, "fee", 2, 2, None),
        ],
    )
    assert all(
        name in caplog.text for name in ("final copy.csv", "notes.txt", "stray.txt")
    )


def test_raises_on_dated_file_that_spark_treats_as_hidden(spark, tmp_path):
    with pytest.raises(ValueError, match="r/_2026-01-12.csv"):
        verification.report_folder_totals(
            spark, write_files(tmp_path, {"r/_2026-01-12.csv": "customer_id,a\n1,2\n"})
        )


# Synthetic files, deliberately malformed for this test.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("customer_id,seats\n1,many\n", "'many' is no decimal"),
        ("customer_id,seats\n1,2,3\n", "More cells than headers"),
        ("customer_id,seats\n1,2,,,,99\n", "More cells than headers"),
        ('customer_id,"se\nats"\n1,2,,,,99\n', "More cells than headers"),
        ("customer_id,seats\n1,2\ncustomer_id,fee\n1,2\n", "Two headers"),
        ("1,2\n", "No header line"),
    ],
)
def test_raises_on_malformed_csv(spark, tmp_path, content, complaint):
    reports_dir = write_files(
        tmp_path,
        {
            "r/r_2026-01-05.csv": content,
            "r/r_2026-01-12.csv": "customer_id,seats\n1,2\n",
        },
    )
    with pytest.raises(Exception, match=complaint):
        ReportFolder(spark, reports_dir).lines().collect()
    with pytest.raises(Exception, match=complaint):
        verification.report_folder_totals(spark, reports_dir).collect()
