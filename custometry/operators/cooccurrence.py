"""Co-occurrence counts for items from a fixed vocabulary, such as a product catalogue."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of cells in a task's indicator or product matrix (32 MB of doubles).
MAX_BLOCK_CELLS = 4_000_000


def count_co_occurrences(
    df: DataFrame,
    items_col: str,
    weight_col: str,
    others: str | None = None,
    by: str | None = None,
    max_block_cells: int = MAX_BLOCK_CELLS,
) -> DataFrame:
    """Return item pairs `a` and `b` with `n`, the total weight of the rows that contain both.

    `items_col` must be an array of distinct strings. Each pair appears once, with `a <= b`; when
    `a == b`, `n` is the count of that item. If `others` names a second array column, `a` comes from
    `items_col` and `b` from `others` instead. Counts are grouped by the non-null column `by`, if given.

    The counts are the matrix product X'WX, where X is the binary indicator matrix of the rows. Each
    task multiplies its own rows and emits only the non-zero cells, so large arrays are never exploded
    into a row per pair, and shuffle size scales with the number of items rather than input rows.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def build_indicator_matrix(
        item_lists: pa.Array, vocabulary: pa.Array
    ) -> np.ndarray:
        matrix = np.zeros((len(item_lists), len(vocabulary)))
        row_indices = np.repeat(
            np.arange(len(item_lists)), pc.list_value_length(item_lists).to_numpy()
        )
        matrix[
            row_indices, pc.index_in(item_lists.flatten(), vocabulary).to_numpy()
        ] = 1.0
        return matrix

    def count_batch_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        left_items, right_items = (
            batch[side].flatten().unique().sort() for side in ("left", "right")
        )
        max_width = max(len(left_items), len(right_items))
        if len(batch) > 1 and max_width * max(max_width, len(batch)) > max_block_cells:
            yield from count_batch_pairs(batch.slice(0, len(batch) // 2))
            yield from count_batch_pairs(batch.slice(len(batch) // 2))
            return
        counts = (
            build_indicator_matrix(batch["left"], left_items).T * batch["n"].to_numpy()
        ) @ build_indicator_matrix(batch["right"], right_items)
        a, b = np.nonzero(counts if others else np.triu(counts))
        pairs = {
            "a": left_items.take(a),
            "b": right_items.take(b),
            "n": counts[a, b].astype(np.int64),
        }
        yield pa.record_batch({"part": pa.repeat(batch["part"][0], len(a)), **pairs})

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_key in batch["part"].unique():
                yield from count_batch_pairs(
                    batch.filter(pc.equal(batch["part"], group_key))
                )

    projected = df.select(
        by or F.lit(0), items_col, others or items_col, weight_col
    ).toDF("part", "left", "right", "n")
    non_empty = projected.filter((F.size("left") > 0) & (F.size("right") > 0))
    partial_counts = non_empty.mapInArrow(
        count_partition_pairs,
        f"part {projected.dtypes[0][1]}, a string, b string, n bigint",
    )
    return partial_counts.groupBy(
        *([F.col("part").alias(by)] if by else []), "a", "b"
    ).agg(F.sum("n").alias("n"))
