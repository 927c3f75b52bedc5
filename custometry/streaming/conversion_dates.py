"""Streaming upserts of conversion dates derived from order evidence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators.conversion import (
    ORDER_CHANNELS,
    filter_valid_evidence,
    aggregate_evidence_dates,
    build_conversion_evidence,
)
from custometry.plans.defaults import AS_OF
from custometry.sources.layered import LayeredTable
from custometry.streaming.batches import process_available

KEYS = ["entity_id", "product_family"]
SCHEMA = "entity_id bigint, product_family string, converted_on date, last_evidence date, channel_names array<string>"


def _merge_conversion_spans(spans: DataFrame) -> DataFrame:
    """Aggregate each key to its earliest conversion date, latest evidence date and distinct channels."""
    channel_names = sorted(channel.name for channel in ORDER_CHANNELS)
    channel_exprs = (
        F.when(F.max(F.array_contains("channel_names", name)), name)
        for name in channel_names
    )
    return spans.groupBy(*KEYS).agg(
        F.min("converted_on").alias("converted_on"),
        F.max("last_evidence").alias("last_evidence"),
        F.array_compact(F.array(*channel_exprs)).alias("channel_names"),
    )


def conversion_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table of conversion dates."""
    return LayeredTable(spark, f"{folder}/conversions", SCHEMA, _merge_conversion_spans)


def upsert_conversion_dates(
    stream_df: DataFrame, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert the first and last evidence dates per entity and product family in `folder` and return the table.

    Order lines arrive late, so new evidence may move an existing conversion to an earlier date.
    Each batch writes only the keys that it has evidence for.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        evidence_df = filter_valid_evidence(
            build_conversion_evidence(
                batch_df.filter(F.col("product_family").isNotNull())
            ),
            as_of,
        )
        conversion_table(batch_df.sparkSession, folder).add(
            aggregate_evidence_dates(evidence_df, KEYS), batch_id
        )

    process_available(stream_df, folder, upsert_batch)
    conversions_df = conversion_table(stream_df.sparkSession, folder).read()
    return conversions_df.select(
        *KEYS,
        "converted_on",
        "last_evidence",
        F.array_join("channel_names", ",").alias("channels"),
    )
