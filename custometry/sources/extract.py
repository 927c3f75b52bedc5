"""Read a directory of Parquet tables exported from the register, CRM, metering and finance systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custometry.sources.schemas import TABLES, require_columns
from custometry.sources.storage import get_mtime_and_size

# Schema inference triggers a Spark job, so cache each schema until the table changes.
_validated_schema_cache: dict[str, tuple[tuple[int, int], StructType]] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` and validate its columns and types.

    This makes a job fail fast on schema drift instead of silently reading nulls.
    """
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    version = get_mtime_and_size(spark, path)
    cached_version, schema = _validated_schema_cache.get(path, (None, None))
    if version and version == cached_version:
        return spark.read.schema(schema).parquet(path)
    df = require_columns(spark.read.parquet(path), TABLES[name], name)
    if version:
        _validated_schema_cache[path] = version, df.schema
    return df


class Extract:
    """Lazy access to the tables in `data_dir`. `extract["order_lines"]` calls `read_table` on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.data_dir, name)
        return self._opened[name]

    def book(
        self,
        book_name: str,
        code_alias: str,
        value_alias: str,
        value_col: str = "code_value",
    ) -> DataFrame:
        """Return a two-column lookup table from `codebooks`, with one row per code."""
        entries = self["codebooks"].filter(F.col("book") == book_name)
        return entries.select(
            F.col("code").alias(code_alias), F.col(value_col).alias(value_alias)
        )
