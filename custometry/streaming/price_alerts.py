"""Alerts on step changes in a service's unit price, recomputed as charges arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import pricing
from custometry.operators.pricing import SERVICE_KEY_COL
from custometry.sources.partitioned import PartitionedTable
from custometry.sources.schemas import to_ddl
from custometry.streaming.batches import merge_batch, process_available

ALERT_COLUMNS = {
    SERVICE_KEY_COL: "string",
    "hour_start": "timestamp_ntz",
    "tx_count": "bigint",
    "unit_price": "double",
    "price_ratio": "double",
    "units_ratio": "double",
    "verdict": "string",
}


def level_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of hourly totals per service, including low-volume hours, partitioned by month."""
    return PartitionedTable(
        spark,
        f"{folder}/levels",
        pricing.HOURLY_TOTALS_SCHEMA,
        "trunc(date(hour_start), 'month')",
    )


def alert_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of current alerts."""
    return PartitionedTable(spark, f"{folder}/alerts", to_ddl(ALERT_COLUMNS))


def _sum_hourly_levels(levels: DataFrame) -> DataFrame:
    keys = [SERVICE_KEY_COL, "hour_start"]
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in levels.dtypes
        if name not in keys
    )
    return levels.groupBy(*keys).agg(*sum_exprs)


def track_price_alerts(
    stream_df: DataFrame,
    folder: str,
    min_transactions: int = pricing.MIN_TRANSACTIONS,
    threshold: float = pricing.STEP_THRESHOLD,
) -> DataFrame:
    """Update the table in `folder` of hours with a step change in unit price and return it.

    A late row changes its own hour's totals, which may trigger or retract the next hour's alert.
    Alerts are therefore recomputed after each batch from the stored hourly totals, whose size is
    independent of transaction volume.
    """

    def refresh_alerts(batch_df: DataFrame, batch_id: int) -> None:
        totals_table = level_table(batch_df.sparkSession, folder)
        alerts_table = alert_table(batch_df.sparkSession, folder)
        transactions_df = pricing.add_implied_unit_price(
            batch_df.filter(F.col(SERVICE_KEY_COL).isNotNull())
        )
        merge_batch(
            totals_table,
            pricing.aggregate_hourly_totals(transactions_df),
            batch_id,
            _sum_hourly_levels,
        )
        step_changes_df = pricing.detect_price_volume_steps(
            totals_table.read(), min_transactions, threshold
        )
        alerts_table.replace(
            step_changes_df.filter("price_moved").select(*ALERT_COLUMNS),
            alerts_table.partitions,
        )

    process_available(stream_df, folder, refresh_alerts)
    return alert_table(stream_df.sparkSession, folder).read()
