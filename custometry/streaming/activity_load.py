"""Streaming activity load with a referential integrity check on each micro-batch."""

from datetime import date

from pyspark.sql import DataFrame

from custometry.operators.loads import append_valid_rows, report_skipped_rows
from custometry.plans.defaults import LOAD_FROM
from custometry.plans.loads import get_activity_fact_table
from custometry.streaming.batches import process_available


def load_activities(
    stream_df: DataFrame,
    accounts_df: DataFrame,
    folder: str,
    load_from: date = LOAD_FROM,
) -> DataFrame:
    """Append incoming activities to the fact table in `folder` and return that table.

    Rows with no matching account are skipped and counted by account in a per-batch report.
    The load is idempotent: late duplicates and replayed batches are not loaded again.
    """
    fact_table = get_activity_fact_table(folder)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_valid_rows(batch_df, accounts_df, fact_table, load_from)
        report_skipped_rows(
            fact_table.candidates(batch_df, load_from),
            accounts_df,
            fact_table.parent_key,
            f"{folder}/skips/batch-{batch_id}",
        )

    process_available(stream_df, folder, load_batch)
    return fact_table.read(stream_df.sparkSession)
