"""Streaming jobs that incrementally process the Parquet files added to a directory since the last run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from custometry.plans.defaults import AS_OF, LOAD_FROM
from custometry.sources.extract import read_table
from custometry.streaming.activity_load import load_activities
from custometry.streaming.batches import read_file_stream
from custometry.streaming.consumption import track_weekly_consumption
from custometry.streaming.conversion_dates import upsert_conversion_dates
from custometry.streaming.price_alerts import track_price_alerts


def stream_guarded_activity_load(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    out_dir: str,
    *,
    load_from: date = LOAD_FROM,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load activities incrementally, skipping and reporting those whose account is not in `data_dir`."""
    activity_stream = read_file_stream(
        spark, arrivals_dir, "crm_activities", files_per_batch
    )
    return load_activities(
        activity_stream,
        read_table(spark, data_dir, "crm_accounts"),
        f"{out_dir}/activities",
        load_from,
    )


def stream_weekly_consumption(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update weekly consumption from incoming usage events, deduplicating redelivered events."""
    event_stream = read_file_stream(
        spark, arrivals_dir, "usage_events", files_per_batch
    )
    return track_weekly_consumption(event_stream, f"{out_dir}/weekly_consumption")


def stream_price_step_alerts(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor incoming charges and record the hours with a step change in unit price."""
    event_stream = read_file_stream(
        spark, arrivals_dir, "usage_events", files_per_batch
    )
    return track_price_alerts(event_stream, f"{out_dir}/price_alerts")


def stream_conversion_date_upsert(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    *,
    as_of: date = AS_OF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert conversion dates from incoming order lines. Late-arriving data can move a date earlier."""
    order_line_stream = read_file_stream(
        spark, arrivals_dir, "order_lines", files_per_batch
    )
    return upsert_conversion_dates(
        order_line_stream, f"{out_dir}/conversion_dates", as_of
    )
