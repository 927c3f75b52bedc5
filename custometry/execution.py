"""Spark execution helpers: checkpointing, bounded collects, and broadcast and skew-safe joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import count
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custometry.sources.storage import scratch_folder, ensure_checkpoint_dir

T = TypeVar("T")
R = TypeVar("R")

BROADCAST_ROWS_CONF_KEY = "spark.custometry.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
_MAX_CONCURRENT_JOBS = 6
_LOOKUP_KEY_COL = "_lookup_key"


class VerificationError(RuntimeError):
    """Raised when a job's output violates one of its invariants."""


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` replacement for loops, backed by Parquet tables that last until the block exits.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. After a dozen
    iterations the estimate has millions of digits and query planning stalls. A Parquet table
    reports its actual size.
    """
    with scratch_folder(spark) as scratch_dir:
        table_ids = count()

        def materialize_to_parquet(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize_to_parquet


def measure(
    df: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize_fn(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = measure(df, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF_KEY, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the broadcast limit. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= _get_broadcast_limit(df.sparkSession) else df


def broadcast_aggregate_if_small(agg_df: DataFrame) -> DataFrame:
    """Broadcast a small aggregate for joining back to its source rows; return a large one unchanged.

    Spark estimates an aggregate to be as large as its input, and would shuffle the source rows
    before learning its actual size. Nothing is written, and the collect is capped by the row limit.
    """
    spark = agg_df.sparkSession
    limit = _get_broadcast_limit(spark)
    arrow_table = agg_df.limit(limit + 1).toArrow()
    if len(arrow_table) > limit or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return agg_df
    return F.broadcast(spark.createDataFrame(arrow_table, agg_df.schema))


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not the case if `lookup_df` was just grouped by the join key. Wrapping the
    key in a struct forces a separate shuffle on each side.
    """
    join_key = F.struct(*on)
    return (
        df.withColumn(_LOOKUP_KEY_COL, join_key)
        .join(
            lookup_df.withColumn(_LOOKUP_KEY_COL, join_key).drop(*on),
            _LOOKUP_KEY_COL,
            how,
        )
        .drop(_LOOKUP_KEY_COL)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `df` to the driver. Raises ValueError instead of truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"More than {max_rows:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
