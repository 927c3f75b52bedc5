"""A merge-on-read Parquet table whose write cost is proportional to the batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.sources.storage import read_latest_pointer, new_run_id, write_pointer

MAX_LAYERS = 8


class LayeredTable:
    """A table stored as layers and merged on read by `merge_fn`, which must be order-independent.

    Suited to changes spread across all keys, where a partition overwrite would rewrite the whole
    table. Each batch appends a layer, and a pointer file lists the active layers. Reads return one
    row per key. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._combine = merge_fn
        self._version, pointer = read_latest_pointer(spark, path)
        if pointer and "layers" not in pointer:
            raise ValueError(f"{path} holds a table of another kind.")
        self.layers: list[dict] = pointer.get("layers", [])
        self.last_batch: int = pointer.get("last_batch", -1)

    def _rows_of(self, layers: Sequence[dict]) -> DataFrame:
        if not layers:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{layer['folder']}" for layer in layers)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self._rows_of(self.layers)
        return self._combine(df) if len(self.layers) > 1 else df

    def add(
        self, changes_df: DataFrame, batch_id: int, max_layers: int = MAX_LAYERS
    ) -> None:
        """Append a micro-batch with one row per key, skipping it if it is already committed.

        At `max_layers`, the newest layers are compacted into the new one, stopping at the first layer
        over twice their combined size. A large layer is therefore rewritten only after substantial growth.
        """
        if batch_id < self.last_batch:
            raise RuntimeError(
                f"{self.path} holds batch {self.last_batch}, but the stream is back at {batch_id}."
            )
        if batch_id == self.last_batch:
            return
        retained, to_compact = list(self.layers), []
        if len(retained) >= max_layers:
            while retained and (
                not to_compact
                or retained[-1]["rows"]
                <= 2 * sum(layer["rows"] for layer in to_compact)
            ):
                to_compact.append(retained.pop())
            changes_df = self._combine(
                self._rows_of(to_compact).unionByName(changes_df)
            )
        layer_dir = new_run_id()
        observation = Observation()
        changes_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self.path}/{layer_dir}"
        )
        layers = [
            layer
            for layer in [*retained, {"folder": layer_dir, **observation.get}]
            if layer["rows"]
        ]
        write_pointer(
            self.spark,
            self.path,
            self._version + 1,
            {"layers": layers, "last_batch": batch_id},
        )
        self._version, self.layers, self.last_batch = (
            self._version + 1,
            layers,
            batch_id,
        )
