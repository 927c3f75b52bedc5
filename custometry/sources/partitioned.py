"""A copy-on-write Parquet table with atomic replacement of multiple partitions."""

from collections.abc import Callable, Collection, Iterable
from copy import copy

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custometry.execution import create_local_df
from custometry.sources.storage import (
    read_latest_pointer,
    list_names,
    new_run_id,
    write_pointer,
)

SMALL_PARTITION_COUNT = 6
_PARTITION_COLUMN = "part"


def partitioned_writer(
    rows: DataFrame, partition_col: str, num_partitions: int
) -> DataFrameWriter:
    """Return a writer partitioned by `partition_col`, which has `num_partitions` distinct values.

    Each task writes one file per partition it has rows for. Beyond a few partitions, rebalance
    first to avoid small files while still splitting large partitions across tasks.
    """
    return (
        rows.hint("rebalance", partition_col)
        if num_partitions > SMALL_PARTITION_COUNT
        else rows
    ).write.partitionBy(partition_col)


class PartitionedTable:
    """A table partitioned by `partition_expr`, a non-null SQL expression such as a date or bucket.

    Each write goes to a new directory and is committed by a pointer file that maps partitions to
    directories. Writes are therefore atomic, and a job can safely read the partitions it is
    replacing. Cleanup of superseded directories is left to the storage retention policy.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_expr: str = "0",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = partition_expr
        self._version, pointer = read_latest_pointer(spark, path)
        if pointer.get("kept_by", partition_expr) != partition_expr:
            raise ValueError(
                f"{path} is kept by {pointer['kept_by']}, not by {partition_expr}."
            )
        self._folders: dict[str, str | None] = pointer.get("partitions", {})
        self.last_batch: int = pointer.get("last_batch", -1)

    @property
    def partition(self) -> Column:
        """The partition value of each row, as a string column."""
        return F.expr(self._partition).cast("string")

    @property
    def partitions(self) -> list[str]:
        """The names of the stored partitions, including empty ones."""
        return sorted(self._folders)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. Only the latest batch can be replayed."""
        if batch_id < self.last_batch:
            raise RuntimeError(
                f"{self.path} holds batch {self.last_batch}, but the stream is back at {batch_id}."
            )
        return batch_id == self.last_batch

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given partitions."""
        names = self.partitions if partitions is None else map(str, partitions)
        paths = [
            f"{self.path}/{self._folders[name]}"
            for name in names
            if self._folders.get(name)
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection = (),
        batch_id: int | None = None,
        verify: Callable[["PartitionedTable"], None] | None = None,
    ) -> None:
        """Overwrite every partition present in `rows`, and truncate any other listed in `partitions`.

        `batch_id` is recorded in the same commit, so that a stream can detect a replayed batch.
        `verify` is called with the staged table; if it raises, nothing is committed.
        """
        run_id = new_run_id()
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self.partition)
        partitioned_writer(partitioned_df, _PARTITION_COLUMN, len(partitions)).parquet(
            f"{self.path}/{run_id}"
        )
        written_dirs = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{run_id}/{name}"
            for name in list_names(self.spark, f"{self.path}/{run_id}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }
        partition_dirs = {
            **self._folders,
            **dict.fromkeys(map(str, partitions)),
            **written_dirs,
        }
        if verify:
            staged_table = copy(self)
            staged_table._folders = partition_dirs
            verify(staged_table)
        last_batch = self.last_batch if batch_id is None else batch_id
        pointer = {
            "kept_by": self._partition,
            "partitions": partition_dirs,
            "last_batch": last_batch,
        }
        write_pointer(self.spark, self.path, self._version + 1, pointer)
        self._version, self._folders, self.last_batch = (
            self._version + 1,
            partition_dirs,
            last_batch,
        )
