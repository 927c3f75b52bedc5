"""Shared streaming helpers for reading file sources, processing available data and merging micro-batches.

No job uses a watermark, because late data must always be counted. State is stored in
partitioned tables instead of the state store, and each batch reads only the partitions
that it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import measure
from custometry.sources.partitioned import PartitionedTable
from custometry.sources.schemas import TABLES, to_ddl


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream, using the input table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table_name])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def process_available(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `process_batch` on each micro-batch of data that has arrived since the last run, then stop.

    The checkpoint is stored under `folder`. On restart, Spark replays the unfinished batch
    with the same rows and batch ID, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def merge_batch(
    table: PartitionedTable,
    changes_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's pre-aggregated changes into the affected partitions, exactly once.

    `merge_fn` reduces existing and new rows to one row per key. The batch ID is committed
    atomically with the rows, so a replayed batch is detected and skipped.
    """
    if table.has_batch(batch_id):
        return
    changes_df, stats = measure(changes_df, partitions=F.collect_set(table.partition))
    merged_df = merge_fn(table.read(stats["partitions"]).unionByName(changes_df))
    table.replace(merged_df, stats["partitions"], batch_id)
