"""Synthetic documents and shared helpers for the tests."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.llm.corpus import TABLE_SCHEMAS
from tests.compare import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de fi go ku la me ni po ru sa ti".split(), repeat=3)
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    key row size draw copies target threshold epochs budget count fingerprint first root node mask text_hash views
    kept quality toxic tokens template window start item_id words lines votes spans term removed shard data language
    rate _lookup_key section block col scores
""".split()


def prose(seed: int, sentences: int = 6, words: int = 12) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_pool = VOCABULARY + ["the", "of", "and", "to", "in", "is", "for"] * 100
    return " ".join(
        " ".join(rng.choices(word_pool, k=words)).capitalize() + "."
        for _ in range(sentences)
    )


EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web"),
    (1, prose(1), "en", "web"),
    (2, prose(2), "en", "web"),
    (2, prose(3), "de", "books"),
    (3, prose(1), None, None),
    (4, None, "en", "web"),
    (5, "", "en", None),
    (6, " \t\n\x0b\x0c\r", "en", "blank"),
    (7, prose(4, sentences=6_000), "en", "books"),
    (8, "x" * 30_000 + " " + "7" * 30_000, "en", "web"),
    (9, "😀 Ünï cödé İß \x00 日本語。 end", "de", "é"),
    (-(2**63), prose(5), "en", "web"),
    (2**63 - 1, prose(6), "en", "web"),
    (None, prose(2), "en", "web"),
    (None, prose(7), "en", "web"),
    (None, None, None, None),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(
        spark, [(i, text, "en", "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*COLLIDING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent, null-safe comparison."""
    return sorted(map(tuple, rows), key=repr)


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect a DataFrame into a dict of rows keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}


def assert_agrees_with_sql(actual: DataFrame, sql: str, **tables: DataFrame) -> None:
    """Assert that `actual` matches a DuckDB query over `tables`, comparing only the query's columns."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.select(*TABLE_SCHEMAS[name]).toArrow())
    result = connection.execute(sql)
    assert_rows_equal(
        actual.select(*(column[0] for column in result.description)), result.fetchall()
    )
