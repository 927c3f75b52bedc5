"""Deterministic k-means clustering with no empty clusters."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from custometry.execution import (
    broadcast_if_small,
    run_concurrently,
    materialize_and_count,
    skew_safe_join,
)
from custometry.operators.ordering import add_rank

log = logging.getLogger(__name__)

POINTS_PER_TASK = 50_000
MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 10


def build_sparse_vectors(entries: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build a sparse `features` vector per key from materialized rows of feature `name` and `value`.

    Feature names are indexed in sorted order without being collected to the driver, so there can
    be any number of them.
    """
    feature_index, n_features = materialize_and_count(
        add_rank(entries.select("name").distinct(), [], ["name"], "rank")
    )
    indexed = skew_safe_join(
        entries, broadcast_if_small(feature_index, n_features), ["name"], "inner"
    )
    entry = F.struct((F.col("rank") - 1).alias("index"), "value")
    grouped = indexed.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(entry)).alias("_entries")
    )
    # Spark SQL has no sparse vector constructor, but it can deserialize one from its VectorUDT fields.
    udt_fields = {
        "type": 0,
        "size": n_features,
        "indices": F.col("_entries.index"),
        "values": F.col("_entries.value"),
    }
    vector_json = F.to_json(
        F.array(
            F.struct(*(F.lit(value).alias(name) for name, value in udt_fields.items()))
        )
    )
    return grouped.select(
        *key_cols, F.from_json(vector_json, ArrayType(VectorUDT()))[0].alias("features")
    )


def cluster_points(
    points: DataFrame,
    key_cols: Sequence[str],
    k: int,
    seed: int,
    restarts: int = 1,
    cluster: str = "cluster_id",
) -> DataFrame:
    """Run k-means on distinct `features` vectors with a `weight`, adding a `cluster` column from 0 to k - 1.

    Deduplicate vectors into `weight` beforehand: this keeps identical vectors in one cluster and
    makes each iteration cheaper. MLlib's initialization depends on partitioning and row order, so
    rows are repartitioned and sorted by the unique `key_cols` for reproducibility. Of `restarts`
    runs, each trained to convergence, the one with the lowest training cost is kept.
    """
    points, n_points = materialize_and_count(points)
    if n_points <= k:
        return points.withColumn(
            cluster, F.row_number().over(Window.orderBy(*key_cols)) - 1
        )

    partitioned = points.repartition(
        math.ceil(n_points / POINTS_PER_TASK), *key_cols
    ).sortWithinPartitions(*key_cols)

    def fit(attempt: int) -> KMeansModel | None:
        init_mode = "k-means||" if attempt < restarts else "random"
        estimator = KMeans(
            k=k,
            weightCol="weight",
            initMode=init_mode,
            maxIter=MAX_ITERATIONS,
            tol=1e-12,
        )
        model = estimator.setSeed(seed + attempt).fit(partitioned)
        return (
            model if sum(size > 0 for size in model.summary.clusterSizes) == k else None
        )

    for first_attempt in range(0, _MAX_ATTEMPTS * restarts, restarts):
        models = [
            model
            for model in run_concurrently(
                points.sparkSession, fit, range(first_attempt, first_attempt + restarts)
            )
            if model
        ]
        if models:
            best_model = min(
                models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
            )
            if best_model.summary.numIter >= MAX_ITERATIONS:
                log.warning(
                    "k-means did not converge in %d iterations.", MAX_ITERATIONS
                )
            return best_model.transform(points).withColumnRenamed("prediction", cluster)
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS * restarts} runs."
    )
