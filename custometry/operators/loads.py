"""Idempotent loads for a fact table with referential integrity checks and an append-only history table.

Both assume a single writer.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custometry.execution import (
    VerificationError,
    broadcast_if_small,
    create_local_df,
    skew_safe_join,
    measure,
)
from custometry.functions.dates import truncate_to_month
from custometry.functions.numeric import coalesce_zero
from custometry.operators.periods import filter_by_time_ranges
from custometry.sources.partitioned import PartitionedTable, partitioned_writer
from custometry.sources.publishing import publish_tables
from custometry.sources.schemas import to_ddl, require_columns
from custometry.sources.storage import list_names, new_run_id

log = logging.getLogger(__name__)

_MONTH = "month"


@dataclass(frozen=True)
class FactTable:
    """A Parquet table, partitioned by month, with a foreign key to a parent table.

    Rows with the same `row_id` are assumed to be exact duplicates, and so share a month partition.
    """

    path: str
    columns: Mapping[str, str]
    row_id: str
    parent_key: str
    time: str

    def read(self, spark: SparkSession, months: list[date] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given month partitions."""
        schema = f"{to_ddl(self.columns)}, {_MONTH} date"
        if not list_names(spark, self.path):
            return create_local_df(spark, [], to_ddl(self.columns))
        df = spark.read.schema(schema).parquet(self.path)
        return (df if months is None else df.filter(F.col(_MONTH).isin(months))).drop(
            _MONTH
        )

    def candidates(self, source: DataFrame, load_from: date) -> DataFrame:
        """Return source rows from `load_from` onward, validated against and cast to this table's schema."""
        validated = require_columns(source, self.columns, f"source of {self.path}")
        columns = (
            F.col(name).cast(data_type) for name, data_type in self.columns.items()
        )
        return filter_by_time_ranges(validated, self.time, (load_from, None)).select(
            *columns
        )


def loadable_rows(candidates: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the candidates whose foreign key exists in `parents`."""
    parent_keys = parents.select(
        F.col(key).cast(candidates.schema[key].dataType)
    ).dropna()
    return skew_safe_join(candidates, parent_keys, [key], "left_semi")


def build_orphan_report(
    candidates: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Count `skipped_rows` per foreign key missing from `parents`. Null counts as one missing key."""
    return (
        candidates.groupBy(key)
        .agg(F.count("*").alias("skipped_rows"))
        .join(parents, key, "left_anti")
    )


def report_skipped_rows(
    candidates: DataFrame, parents: DataFrame, key: str, folder: str
) -> DataFrame:
    """Publish the orphan report and log its totals, even when zero, so that increases are noticed."""
    report = build_orphan_report(candidates, parents, key)
    skipped, totals = measure(
        report, keys=F.count("*"), rows=coalesce_zero(F.sum("skipped_rows"))
    )
    publish_tables({"skipped": skipped}, folder, skipped_rows=totals["rows"])
    level = logging.WARNING if totals["rows"] else logging.INFO
    log.log(
        level,
        "Skipped %d rows of %d missing %s values; see %s.",
        totals["rows"],
        totals["keys"],
        key,
        folder,
    )
    return skipped


def append_valid_rows(
    source: DataFrame, parents: DataFrame, target: FactTable, load_from: date
) -> int:
    """Append the candidates that have a parent and are not yet loaded, and return the row count.

    Orphan rows whose parent was deleted stay in the source; no placeholder parent is created.
    New rows are found by an anti join against the target, so a rerun or a restart after a partial
    write adds exactly the missing rows. The join uses only ids and the affected month partitions,
    so full rows are moved only when new, and a rerun reads no payload columns. Parquet does not
    enforce foreign keys, so the new rows are revalidated just before the write.
    """
    spark = source.sparkSession
    key = target.parent_key
    month = truncate_to_month(target.time).alias(_MONTH)
    candidates = target.candidates(source, load_from)
    ids = candidates.select(target.row_id, key, month)
    if list_names(spark, target.path):
        (months,) = ids.agg(F.collect_set(_MONTH)).first()
        ids = ids.distinct().join(
            target.read(spark, months), target.row_id, "left_anti"
        )
    new_ids, metrics = measure(
        loadable_rows(ids, parents, key).distinct(),
        rows=F.count("*"),
        months=F.collect_set(_MONTH),
    )
    if n_new := metrics["rows"]:
        if not build_orphan_report(new_ids, parents, key).isEmpty():
            raise VerificationError(
                f"Rows about to be loaded into {target.path} have no parent."
            )
        new_rows = skew_safe_join(
            candidates, broadcast_if_small(new_ids, n_new), [target.row_id], "left_semi"
        )
        deduplicated = new_rows.dropDuplicates([target.row_id]).withColumn(
            _MONTH, month
        )
        partitioned_writer(deduplicated, _MONTH, len(metrics["months"])).mode(
            "append"
        ).parquet(target.path)
    log.info("Loaded %d rows into %s.", n_new, target.path)
    return n_new


def _fingerprint_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and an order-independent checksum."""
    row_hash = F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))
    return [
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).cast("string").alias("checksum"),
    ]


def fingerprint(df: DataFrame) -> dict:
    """Return a row count and checksum for verifying that two copies of a table match."""
    return df.agg(*_fingerprint_aggregates(df)).first().asDict()


def write_verified_backup(rows: DataFrame, folder: str) -> dict:
    """Back up `rows` to a new subfolder of `folder`, verify it by reading it back, and return its fingerprint."""
    path = f"{folder}/{new_run_id()}"
    observation = Observation()
    try:
        rows.observe(observation, *_fingerprint_aggregates(rows)).write.parquet(path)
        backup_fingerprint = fingerprint(
            rows.sparkSession.read.schema(rows.schema).parquet(path)
        )
    except Exception as error:
        raise VerificationError(
            f"No readable backup could be made in {path}."
        ) from error
    if backup_fingerprint != observation.get:
        raise VerificationError(f"The backup in {path} differs from what was copied.")
    return backup_fingerprint


def append_periods(
    report: DataFrame, history: PartitionedTable, backup_folder: str
) -> list[str]:
    """Append the periods of `report` missing from `history`, and return them. Existing periods are immutable.

    The history is backed up first, and nothing is appended without a readable backup. The new
    version is committed only after its existing periods are verified against the backup.
    """
    existing_periods = history.partitions
    new_rows, metrics = measure(
        report.filter(~history.partition.isin(existing_periods)),
        periods=F.collect_set(history.partition),
    )
    if not metrics["periods"]:
        return []
    backup_fingerprint = write_verified_backup(history.read(), backup_folder)

    def verify_existing_periods(staged: PartitionedTable) -> None:
        if fingerprint(staged.read(existing_periods)) != backup_fingerprint:
            raise VerificationError(
                f"Earlier periods of {history.path} would change, so nothing was appended."
            )

    history.replace(new_rows, metrics["periods"], verify=verify_existing_periods)
    log.info(
        "Appended %d periods to %s, after %d earlier rows.",
        len(metrics["periods"]),
        history.path,
        backup_fingerprint["rows"],
    )
    return sorted(metrics["periods"])
