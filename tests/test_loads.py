import pytest

from custometry.execution import VerificationError
from custometry.operators import loads as load_operators
from custometry.plans import loads
from custometry.sources.extract import read_table
from custometry.sources.partitioned import PartitionedTable
from custometry.sources.schemas import SchemaError
from tests.compare import assert_rows_equal
from tests.rows import day, read_all_files


def activity(activity_id, account_id, activity_ts="2024-01-01", payload=None):
    return {
        "activity_id": activity_id,
        "account_id": account_id,
        "activity_ts": activity_ts,
        "payload": payload,
    }


def event(event_ts, received_at, units):
    return {
        "customer_id": 1,
        "event_ts": f"2026-{event_ts}",
        "received_at": f"2026-{received_at}",
        "billable_units": units,
    }


ACTIVITIES = [
    *(
        activity(1, 10, payload="x" * 30_000),
        activity(2, 10, "2025-06-30"),
        activity(2, 10, "2025-06-30"),
    ),
    *(activity(3, 11), activity(3, 11), activity(4, None)),
    *(activity(5, 10, "2023-12-31 23:59:59"), activity(6, 10, None)),
]
EVENTS = [
    event("04-27", "04-27", 1),
    *(event("05-10 23:59", "05-11 05:59", 2), event("05-10 23:59", "05-11 06:00", 40)),
    event("05-11", "05-11", 3),
    event("04-13", "05-12", 4),
]
FIRST_RUN = day("2026-05-11")
SECOND_RUN = day("2026-05-18")


def test_activity_load_is_idempotent_and_skips_orphans(
    spark, extract, tmp_path, caplog
):
    def run_load(*account_ids):
        data_dir = extract(
            crm_activities=ACTIVITIES,
            crm_accounts=[{"account_id": i} for i in account_ids],
        )
        return loads.guarded_activity_load(spark, data_dir, out_dir=str(tmp_path))

    def read_loaded_rows():
        return (
            loads.get_activity_fact_table(f"{tmp_path}/activities")
            .read(spark)
            .selectExpr("activity_id", "length(payload)")
        )

    for _ in range(2):
        assert_rows_equal(run_load(10), [(11, 2), (None, 1)])
        assert_rows_equal(read_loaded_rows(), [(1, 30_000), (2, None)])
    assert caplog.text.count("Skipped 3 rows") == 2

    assert_rows_equal(run_load(10, 11), [(None, 1)])
    assert_rows_equal(read_loaded_rows(), [(1, 30_000), (2, None), (3, None)])


def test_rejects_source_that_does_not_match_fact_table_schema(spark, extract, tmp_path):
    source_df = read_table(spark, extract(crm_activities=ACTIVITIES), "crm_activities")
    fact_table = loads.get_activity_fact_table(str(tmp_path))
    with pytest.raises(SchemaError, match="payload is missing"):
        load_operators.append_valid_rows(
            source_df.drop("payload"),
            source_df.select("account_id"),
            fact_table,
            day("2024-01-01"),
        )


def test_unfiltered_orphan_aborts_load_before_write(
    spark, extract, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        load_operators, "loadable_rows", lambda candidates, parents, key: candidates
    )
    data_dir = extract(crm_activities=ACTIVITIES, crm_accounts=[{"account_id": 10}])
    with pytest.raises(VerificationError, match="no parent"):
        loads.guarded_activity_load(spark, data_dir, out_dir=str(tmp_path))
    assert loads.get_activity_fact_table(f"{tmp_path}/activities").read(spark).isEmpty()


def test_weekly_history_is_append_only_and_idempotent(spark, extract, tmp_path):
    data_dir = extract(usage_events=EVENTS)
    out_dir = tmp_path / "out"
    loads.weekly_history_append(
        spark, data_dir, run_dates=[FIRST_RUN], out_dir=str(out_dir)
    )
    first_run_files = read_all_files(out_dir)
    run_dates = [FIRST_RUN, SECOND_RUN, SECOND_RUN]
    history_df = loads.weekly_history_append(
        spark, data_dir, run_dates=run_dates, out_dir=str(out_dir)
    )
    assert_rows_equal(
        history_df.select("week_start", "billable_units", "appended_on"),
        [
            (day("2026-04-27"), 1, FIRST_RUN),
            (day("2026-05-04"), 2, FIRST_RUN),
            (day("2026-05-11"), 3, SECOND_RUN),
            (day("2026-04-13"), 4, SECOND_RUN),
        ],
    )
    assert first_run_files.items() <= read_all_files(out_dir).items()
    backups_df = spark.read.parquet(
        f"{out_dir}/weekly_history/backups", recursiveFileLookup=True
    )
    assert_rows_equal(backups_df.select("billable_units"), [(1,), (2,)])


@pytest.mark.parametrize("fault", ["unwritable", "different"])
def test_append_aborts_without_verified_backup(
    spark, extract, tmp_path, monkeypatch, fault
):
    history_dir = tmp_path / "weekly_history"
    if fault == "unwritable":
        history_dir.mkdir()
        (history_dir / "backups").write_text("a file where the folder should be")
    else:
        monkeypatch.setattr(load_operators, "fingerprint", lambda df: {"rows": -1})
    with pytest.raises(VerificationError, match="backup"):
        loads.weekly_history_append(
            spark, extract(usage_events=EVENTS), out_dir=str(tmp_path)
        )
    assert loads.weekly_history(spark, str(history_dir)).partitions == []


def test_append_that_modifies_earlier_week_is_not_committed(
    spark, extract, tmp_path, monkeypatch
):
    data_dir = extract(usage_events=EVENTS)
    original_replace = PartitionedTable.replace
    rows_before = loads.weekly_history_append(
        spark, data_dir, run_dates=[FIRST_RUN], out_dir=str(tmp_path)
    ).collect()

    def overwrite_existing_partitions(table, df, partitions, **options):
        original_replace(table, df, table.partitions, **options)

    monkeypatch.setattr(PartitionedTable, "replace", overwrite_existing_partitions)
    with pytest.raises(VerificationError, match="Earlier periods"):
        loads.weekly_history_append(
            spark, data_dir, run_dates=[SECOND_RUN], out_dir=str(tmp_path)
        )
    assert (
        rows_before
        and loads.weekly_history(spark, f"{tmp_path}/weekly_history").read().collect()
        == rows_before
    )


def test_parallel_run_reconciles_both_metrics_with_stored_history(
    spark, extract, tmp_path
):
    event_rows = [
        (1, "04-28", "05-11 05:59", 5),
        (1, "05-05", "05-05", 7),
        (1, "05-06", "05-11 06:00", 0),
        (None, "05-06", "05-12", 2),
        (1, "05-12", "05-30", 9),
    ]
    events = [
        {
            "customer_id": customer_id,
            "event_ts": f"2026-{event_ts}",
            "received_at": f"2026-{received_at}",
            "billable_units": units,
        }
        for customer_id, event_ts, received_at, units in event_rows
    ]
    data_dir = extract(usage_events=events)
    history_dir = str(tmp_path / "history")
    week = day("2026-05-04")
    with pytest.raises(FileNotFoundError):
        loads.weekly_report_parallel_run(spark, data_dir, history_dir=history_dir)
    loads.weekly_history_append(
        spark, data_dir, run_dates=[day("2026-05-11")], out_dir=history_dir
    )
    assert_rows_equal(
        loads.weekly_report_parallel_run(spark, data_dir, history_dir=history_dir).drop(
            "product_key"
        ),
        [
            (week, 1, "request_count", 2, 1, 1),
            (week, None, "request_count", 1, None, None),
            (week, None, "billable_units", 2, None, None),
        ],
    )


def test_payload_is_not_checkpointed_or_read_on_rerun(
    spark, tiny, tmp_path, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    loads.guarded_activity_load(spark, tiny, out_dir=str(tmp_path))
    monkeypatch.setattr(load_operators, "partitioned_writer", None)
    loads.guarded_activity_load(spark, tiny, out_dir=str(tmp_path))
    assert plans and not any("payload#" in plan for plan in plans)
