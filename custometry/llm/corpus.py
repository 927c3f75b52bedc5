"""Corpus table schemas, readers and column expressions shared by the operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import broadcast_if_small, materialize_and_count
from custometry.sources.schemas import require_columns

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "3m"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the file or directory `<table_name>.parquet` and validate its schema."""
    return require_columns(
        spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet"),
        TABLE_SCHEMAS[table_name],
        table_name,
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless a size is already configured.

    A task holds several off-heap copies of a batch, and by default a batch can reach 64 MB.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def resolve_vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir` (default: `$TOKENIZER_DIR`). Executors do not need access to it."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def index_sequence(count: Column) -> Column:
    """Return the array [0, ..., `count` - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def window_hashes(tokens: Column, width: int) -> Column:
    """Return the 64-bit hash of each sliding window (n-gram) of `width` array elements, in order."""
    return F.transform(
        index_sequence(F.size(tokens) - (width - 1)),
        lambda start: F.xxhash64(F.slice(tokens, start + 1, width)),
    )


def covered_length(starts: Column, width: Column | int) -> Column:
    """Count the distinct positions covered by windows of `width` that begin at `starts`."""
    ends = F.transform(
        F.sort_array(starts), lambda start: (start + width).cast("bigint")
    )
    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("covered"), F.lit(0).cast("bigint").alias("end")
    )
    return F.aggregate(
        ends,
        initial_state,
        lambda acc, end: F.struct(
            (acc["covered"] + F.least(F.lit(width), end - acc["end"])).alias("covered"),
            end.alias("end"),
        ),
        lambda acc: acc["covered"],
    )


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash `values` to a uniform number in [0, 1), so that task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def document_key() -> Column:
    """Return the composite key that identifies a row, aliased as `key`. It is never null and sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    fields = {
        "no_id": doc_id.isNull(),
        "doc_id": doc_id,
        "text_hash": F.xxhash64(text_or_empty()),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items())).alias("key")


def pack_columns(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` alongside a `row` struct of all input columns, which avoids column name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def filter_documents_by_keys(
    docs: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose `document_key` is (`left_semi`) or is not (`left_anti`) in `keys_df`.

    The keys are counted first, so the documents are shuffled only if there are too many keys to broadcast.
    """
    distinct_keys_df = broadcast_if_small(
        *materialize_and_count(keys_df.select("key").distinct())
    )
    return (
        pack_columns(docs, document_key())
        .join(distinct_keys_df, "key", how)
        .select("row.*")
    )
