"""Atomic publishing of reports that consist of multiple tables (sheets)."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custometry.execution import run_concurrently
from custometry.sources.storage import read_latest_pointer, new_run_id, write_pointer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """The tables written by one run, as listed in its manifest."""

    spark: SparkSession
    folder: str
    manifest: dict

    def rows(self, table_name: str) -> int:
        """Return the number of rows written to a table."""
        return self.manifest["sheets"][table_name]["rows"]

    def read(self, table_name: str) -> DataFrame:
        """Read a table using the schema recorded in the manifest."""
        entry = self.manifest["sheets"][table_name]
        return self.spark.read.schema(entry["schema"]).parquet(
            f"{self.folder}/{entry['path']}"
        )


def publish_tables(
    sheets: Mapping[str, DataFrame],
    folder: str,
    verify: Callable[[Publication], None] | None = None,
    **notes,
) -> Publication:
    """Write each table in `sheets` as a Parquet dataset, then commit a pointer file that lists them.

    Each run writes to its own directory, so earlier runs are never modified. The pointer file
    is the manifest: it records each table's path, schema and row count along with `notes`. It is
    written only after all tables exist and `verify`, which may read them, has returned without raising.
    """
    spark = next(iter(sheets.values())).sparkSession
    run_id = new_run_id()

    def write_table(name: str) -> dict:
        observation = Observation()
        path = f"{run_id}/{name}"
        df = sheets[name].coalesce(1) if sheets[name].isLocal() else sheets[name]
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{folder}/{path}"
        )
        return {
            "path": path,
            "rows": observation.get["rows"],
            "schema": df.schema.toDDL(),
        }

    manifest = {
        "run_id": run_id,
        "notes": notes,
        "sheets": dict(zip(sheets, run_concurrently(spark, write_table, sheets))),
    }
    if verify:
        verify(Publication(spark, folder, manifest))
    write_pointer(spark, folder, read_latest_pointer(spark, folder)[0] + 1, manifest)
    log.info("Published %s to %s/%s", ", ".join(sheets), folder, run_id)
    return Publication(spark, folder, manifest)


def get_latest_publication(spark: SparkSession, folder: str) -> Publication:
    """Return the latest committed publication in `folder`."""
    version, manifest = read_latest_pointer(spark, folder)
    if not version:
        raise FileNotFoundError(f"Nothing has been published to {folder}.")
    return Publication(spark, folder, manifest)
