"""Tests for streaming jobs with late data, duplicates across micro-batches and injected mid-batch failures."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from custometry.plans import streams
from custometry.sources.layered import LayeredTable
from custometry.sources.partitioned import PartitionedTable
from custometry.sources.publishing import get_latest_publication
from tests.compare import assert_rows_equal
from tests.rows import at, charges, day, order, write_rows


@pytest.fixture
def arrivals(spark, tmp_path):
    return tmp_path / "arrivals"


def write_batch_file(input_dir, table_name, rows):
    write_rows(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
    )


def fail_after(func):
    def run_and_fail(*args, **kwargs):
        func(*args, **kwargs)
        raise RuntimeError("made-up stop")

    return run_and_fail


@contextmanager
def stopped(moment: str):
    """Inject a stream failure after a micro-batch's first table write, or after its batch function completes."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        if moment == "after_first_table":
            patch.setattr(
                PartitionedTable, "replace", fail_after(PartitionedTable.replace)
            )
            patch.setattr(LayeredTable, "add", fail_after(LayeredTable.add))
        else:
            patch.setattr(
                DataStreamWriter,
                "foreachBatch",
                lambda writer, func: original_foreach_batch(writer, fail_after(func)),
            )
        yield


def test_activities_are_loaded_exactly_once(spark, extract, arrivals, tmp_path):
    data_dir = extract(crm_accounts=[{"account_id": 10}])

    def make_activity(activity_id, account_id, moment):
        return {
            "activity_id": activity_id,
            "account_id": account_id,
            "activity_ts": moment,
        }

    def run_stream():
        return streams.stream_guarded_activity_load(
            spark, str(arrivals), data_dir, str(tmp_path), files_per_batch=1
        )

    write_batch_file(
        arrivals,
        "crm_activities",
        [make_activity(1, 10, "2026-01-01")] * 2 + [make_activity(2, 11, "2026-01-01")],
    )
    with stopped("after_all_work"):
        run_stream()
    second_batch = [
        make_activity(1, 10, "2026-01-01"),
        make_activity(3, 10, "2024-01-01"),
        make_activity(4, 10, None),
    ]
    write_batch_file(arrivals, "crm_activities", second_batch)
    assert_rows_equal(
        run_stream(), [(1, 10, at("2026-01-01"), None), (3, 10, at("2024-01-01"), None)]
    )
    skip_reports = [
        get_latest_publication(spark, f"{tmp_path}/activities/skips/batch-{i}").read(
            "skipped"
        )
        for i in (0, 1)
    ]
    assert [report.collect() for report in skip_reports] == [[(11, 1)], []]


@pytest.mark.parametrize("moment", ["after_first_table", "after_all_work"])
def test_late_and_duplicate_events_are_counted_exactly_once(
    spark, arrivals, tmp_path, moment
):
    def make_event(event_id, event_ts, units, customer_id=1):
        return {
            "event_id": event_id,
            "event_ts": event_ts,
            "billable_units": units,
            "customer_id": customer_id,
        }

    def run_stream():
        return streams.stream_weekly_consumption(
            spark, str(arrivals), str(tmp_path), files_per_batch=1
        )

    write_batch_file(
        arrivals,
        "usage_events",
        [make_event(1, "2026-05-31", 5)] * 2
        + [make_event(2, "2026-05-25", None, None)],
    )
    with stopped(moment):
        run_stream()
    second_batch = [
        make_event(1, "2026-05-31", 5),
        make_event(3, "2026-05-26", 7),
        make_event(4, "2020-01-01", 1),
        make_event(5, None, 9),
    ]
    write_batch_file(arrivals, "usage_events", second_batch)
    expected = [
        (day("2026-05-25"), 1, 2, 12),
        (day("2026-05-25"), None, 1, None),
        (day("2019-12-30"), 1, 1, 1),
    ]
    assert_rows_equal(run_stream().drop("product_key"), expected)
    assert_rows_equal(run_stream().drop("product_key"), expected)


def test_late_charges_raise_and_retract_alerts(spark, arrivals, tmp_path):
    def run_stream():
        return streams.stream_price_step_alerts(spark, str(arrivals), str(tmp_path))

    write_batch_file(
        arrivals,
        "usage_events",
        [
            *charges(1, "1", 10),
            *charges(2, "1.08", 10, count=4),
            *charges(3, "1.16", 10),
        ],
    )
    with stopped("after_first_table"):
        run_stream()
    assert_rows_equal(
        run_stream(), [("s", at("2026-01-05 03:00"), 5, 1.16, 1.16, 1.0, "PRICE_STEP")]
    )

    write_batch_file(arrivals, "usage_events", charges(2, "1.08", 10, count=1))
    assert_rows_equal(run_stream(), [])
    write_batch_file(arrivals, "usage_events", charges(0, "2", 5))
    assert_rows_equal(
        run_stream(),
        [("s", at("2026-01-05 01:00"), 5, 1.0, 0.5, 2.0, "CONFOUNDED_BOTH_MOVED")],
    )


def test_late_arriving_order_upserts_earlier_conversion_date(spark, arrivals, tmp_path):
    def make_activated_order(entity_id, activation_date, family="flagship"):
        return order(
            entity_id,
            None,
            family,
            source_channel="partner",
            activation_date=activation_date,
        )

    def run_stream():
        return streams.stream_conversion_date_upsert(
            spark, str(arrivals), str(tmp_path), files_per_batch=1
        )

    write_batch_file(
        arrivals,
        "order_lines",
        [make_activated_order(1, "2022-01-01"), make_activated_order(2, "2021-01-01")],
    )
    with stopped("after_all_work"):
        run_stream()
    earlier_order = order(
        1, None, source_channel="renewals", first_order_date="2020-01-01"
    )
    write_batch_file(
        arrivals,
        "order_lines",
        [
            earlier_order,
            make_activated_order(1, "1900-01-01"),
            make_activated_order(3, "2023-01-01", None),
        ],
    )
    assert_rows_equal(
        run_stream(),
        [
            (1, "flagship", day("2020-01-01"), day("2022-01-01"), "partner,renewals"),
            (2, "flagship", day("2021-01-01"), day("2021-01-01"), "partner"),
        ],
    )


def test_small_batches_write_incrementally_and_compact_without_rewriting_large_layer(
    spark, tmp_path
):
    def open_table() -> LayeredTable:
        total = F.sum("n").alias("n")
        return LayeredTable(
            spark,
            str(tmp_path),
            "id bigint, n bigint",
            lambda df: df.groupBy("id").agg(total),
        )

    layer_sizes = []
    for batch_id, key_count in [(0, 1_000), (1, 2), (1, 2), (2, 0), (3, 3), (4, 1)]:
        open_table().add(
            spark.range(key_count).withColumn("n", F.lit(1).cast("bigint")),
            batch_id,
            max_layers=3,
        )
        layer_sizes.append([layer["rows"] for layer in open_table().layers])
    assert layer_sizes == [
        [1_000],
        [1_000, 2],
        [1_000, 2],
        [1_000, 2],
        [1_000, 2, 3],
        [1_000, 3],
    ]
    assert_rows_equal(
        open_table().read().filter("id < 4"), [(0, 4), (1, 3), (2, 2), (3, 1)]
    )
    with pytest.raises(RuntimeError, match="back at 0"):
        open_table().add(open_table().read(), 0)
