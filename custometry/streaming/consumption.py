"""Incremental aggregation of usage events into weekly consumption totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import materialize, measure
from custometry.functions.dates import truncate_to_week
from custometry.operators.usage import WEEKLY_KEYS, WEEKLY_SCHEMA
from custometry.sources.partitioned import PartitionedTable, partitioned_writer
from custometry.sources.storage import list_names
from custometry.streaming.batches import process_available


def weekly_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of consumption totals, partitioned by week."""
    return PartitionedTable(spark, f"{folder}/totals", WEEKLY_SCHEMA, "week_start")


def _deduplicate_batch(
    batch_df: DataFrame, processed_ids_path: str
) -> tuple[DataFrame, list[date]]:
    """Return the batch's distinct, unprocessed events with a timestamp, and the weeks the batch affects.

    The scan of processed IDs is pruned to those weeks and to the batch's ID range.
    """
    spark = batch_df.sparkSession
    timestamped_df = batch_df.filter(F.col("event_ts").isNotNull()).withColumn(
        "week_start", truncate_to_week("event_ts")
    )
    events_df, stats = measure(
        timestamped_df.select("event_id", *WEEKLY_KEYS, "billable_units").distinct(),
        weeks=F.collect_set("week_start"),
        low=F.min("event_id"),
        high=F.max("event_id"),
    )
    if list_names(spark, processed_ids_path):
        processed_ids_df = spark.read.schema(
            "event_id bigint, week_start date"
        ).parquet(processed_ids_path)
        in_batch_range = F.col("week_start").isin(stats["weeks"]) & F.col(
            "event_id"
        ).between(stats["low"], stats["high"])
        events_df = materialize(
            events_df.join(
                processed_ids_df.filter(in_batch_range), "event_id", "left_anti"
            )
        )
    return events_df, stats["weeks"]


def track_weekly_consumption(stream_df: DataFrame, folder: str) -> DataFrame:
    """Update the totals per week, customer and product in `folder` and return them.

    Redelivered events are deduplicated however late they arrive: processed IDs are partitioned
    by week, and a duplicate falls in the same week as its original. IDs are written after the
    totals, so that replaying the batch recovers from a failure between the two writes.
    """
    processed_ids_path = f"{folder}/counted_ids"

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df, weeks = _deduplicate_batch(batch_df, processed_ids_path)
        table = weekly_table(batch_df.sparkSession, folder)
        if not table.has_batch(batch_id):
            increments_df = new_events_df.drop("event_id").withColumn(
                "request_count", F.lit(1)
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in ("request_count", "billable_units")
            )
            table.replace(
                table.read(weeks)
                .unionByName(increments_df)
                .groupBy(*WEEKLY_KEYS)
                .agg(*sum_exprs),
                weeks,
                batch_id,
            )
        new_ids_df = new_events_df.select("event_id", "week_start")
        partitioned_writer(new_ids_df, "week_start", len(weeks)).mode("append").parquet(
            processed_ids_path
        )

    process_available(stream_df, folder, update_totals)
    return weekly_table(stream_df.sparkSession, folder).read()
