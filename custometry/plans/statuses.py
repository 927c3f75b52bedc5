"""Jobs that profile account status usage and redesign the status codebook."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custometry.execution import run_concurrently, materialize, measure
from custometry.functions.numeric import coalesce_zero
from custometry.operators import codebook
from custometry.operators.codebook import STATUS_TYPE_COL
from custometry.operators.concentration import compute_gini_concentration
from custometry.operators.contingency import (
    compute_cluster_stability,
    compute_pairwise_chi_square,
)
from custometry.plans.defaults import AS_OF, CLUSTER_SEED
from custometry.sources.extract import Extract, read_table
from custometry.sources.publishing import publish_tables
from custometry.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)

BEHAVIOUR_DIMENSIONS = ("applied_by_role", "account_type", "sales_stage", "outcome")
DORMANT_SINCE = date(2024, 6, 1)
WINDOW_SPLIT_DATE = date(2023, 1, 1)


def _load_status_types(extract: Extract) -> DataFrame:
    return extract.book("status_type", STATUS_TYPE_COL, "status_type_name")


def _load_status_durations(extract: Extract, as_of: date) -> DataFrame:
    return codebook.add_status_durations(extract["account_statuses"], as_of)


def status_type_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: date = date(2018, 1, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Profile each status type by record count, dominant role, duration and cumulative share of records."""
    extract = Extract(spark, data_dir)
    records = _load_status_durations(extract, as_of).filter(
        F.col("valid_from") >= window_start
    )
    return codebook.profile_codebook(records, _load_status_types(extract)).select(
        STATUS_TYPE_COL,
        "status_type_name",
        "record_count",
        "dominant_role",
        "median_days",
        "p90_days",
        "pct_of_all",
        "cumulative_pct",
        "duration_tier",
    )


def status_usage_concentration(
    spark: SparkSession, data_dir: str, *, dormant_since: date = DORMANT_SINCE
) -> DataFrame:
    """Return a single row with the Gini concentration of status usage and counts of never-used and dormant types."""
    extract = Extract(spark, data_dir)
    type_usage, metrics = measure(
        codebook.summarize_type_usage(
            extract["account_statuses"], _load_status_types(extract), dormant_since
        ),
        never_used=F.count_if(F.col("n_uses") == 0),
        dormant_types=F.count_if((F.col("n_uses") > 0) & F.col("is_idle")),
    )
    return compute_gini_concentration(type_usage, "n_uses", target_share=0.8).select(
        F.col("n_holders").alias("n_types"),
        F.col("total").alias("n_records"),
        *(
            F.lit(metrics[name]).cast("bigint").alias(name)
            for name in ("never_used", "dormant_types")
        ),
        "gini",
        F.col("holders_for_target").alias("types_for_80_pct"),
    )


def dormant_status_types(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    dormant_since: date = DORMANT_SINCE,
) -> DataFrame:
    """List status types that were never used or not used since `dormant_since`, as candidates for deprecation.

    These are the types that `status_usage_concentration` counts as never used or dormant.
    """
    extract = Extract(spark, data_dir)
    idle_types = codebook.summarize_type_usage(
        extract["account_statuses"], _load_status_types(extract), dormant_since
    ).filter("is_idle")
    return idle_types.drop("is_idle").withColumn(
        "days_idle", F.datediff(F.lit(as_of), "last_used")
    )


def status_duration_tertiles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Bucket status durations into tertiles, using the observed distribution instead of fixed thresholds."""
    return codebook.compute_duration_tiers(
        _load_status_durations(Extract(spark, data_dir), as_of), tiers=3
    )


def status_dimension_independence(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = (*BEHAVIOUR_DIMENSIONS, "team"),
) -> DataFrame:
    """Run pairwise chi-square independence tests to detect redundant status classification dimensions."""
    return compute_pairwise_chi_square(
        read_table(spark, data_dir, "account_statuses"), dimensions
    )


def status_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 7,
    seed: int = CLUSTER_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster status types by applying role, account type, sales stage and outcome.

    Type names are ignored because name similarity does not reflect how types are used. Publishes
    each cluster's behaviour profile and returns each type's cluster assignment.
    """
    extract = Extract(spark, data_dir)
    assignments, profiles = codebook.cluster_codes(
        extract["account_statuses"],
        _load_status_types(extract),
        BEHAVIOUR_DIMENSIONS,
        k,
        seed,
    )
    output_dir = resolve_output_dir(spark, out_dir, "status_clusters")
    return publish_tables(
        {"types": assignments, "profiles": profiles}, output_dir
    ).read("types")


def codebook_redesign(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Map each legacy status type to one new class defined by role, team and duration.

    Publishes the mapping and all records with their new class. Types that cannot be classified
    are reported as unmapped. Returns the mapping.
    """
    extract = Extract(spark, data_dir)
    is_unmapped = F.col("new_class") == codebook.UNMAPPED
    mapping, metrics = measure(
        codebook.build_class_mapping(
            _load_status_durations(extract, as_of), _load_status_types(extract)
        ),
        unmapped_types=F.count_if(is_unmapped),
        unmapped_records=coalesce_zero(
            F.sum(F.when(is_unmapped, F.col("record_count")))
        ),
    )
    log.info(
        "Unmapped: %(unmapped_types)d types with %(unmapped_records)d records.", metrics
    )
    tables = {
        "mapping": mapping,
        "records": codebook.remap_codes(extract["account_statuses"], mapping),
    }
    return publish_tables(
        tables, resolve_output_dir(spark, out_dir, "codebook_redesign"), **metrics
    ).read("mapping")


def status_class_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    split_at: date = WINDOW_SPLIT_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Check whether status types are assigned the same classes before and after `split_at`.

    Classes that change between windows reflect the time period rather than the status types.
    """
    extract = Extract(spark, data_dir)
    is_late = F.col("is_late")
    records = _load_status_durations(extract, as_of).join(
        _load_status_types(extract), STATUS_TYPE_COL, "left_semi"
    )
    dated_records = records.withColumn(
        "is_late", F.col("valid_from") >= split_at
    ).filter(is_late.isNotNull())
    class_key = F.struct("dominant_role", "dominant_team", "duration_tier")
    classes = (
        codebook.profile_status_types(dated_records, [STATUS_TYPE_COL, "is_late"])
        .groupBy(STATUS_TYPE_COL)
        .agg(
            F.max(F.when(~is_late, class_key)).alias("early"),
            F.max(F.when(is_late, class_key)).alias("late"),
        )
        .dropna()
    )
    return compute_cluster_stability(classes, "early", "late").withColumnsRenamed(
        {
            "n_items": "n_types",
            "classes_before": "classes_early",
            "classes_after": "classes_late",
            "changed": "changed_types",
        }
    )


def status_cluster_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    split_at: date = WINDOW_SPLIT_DATE,
    k: int = 7,
    seed: int = CLUSTER_SEED,
) -> DataFrame:
    """Cluster status types by behaviour before and after `split_at`, and compare cluster membership.

    Only types with records in both windows are clustered. `cluster_overlap` is the Jaccard similarity of a
    type's early and late clusters, and `adjusted_rand` is the adjusted Rand index of the two clusterings.
    """
    extract = Extract(spark, data_dir)
    is_late = F.col("valid_from") >= split_at
    records = extract["account_statuses"]
    window_filters = {"early": ~is_late, "late": is_late}
    common_types = (
        records.groupBy(STATUS_TYPE_COL)
        .agg((F.min(is_late) < F.max(is_late)).alias("in_both"))
        .filter("in_both")
    )
    status_types = materialize(
        _load_status_types(extract).join(common_types, STATUS_TYPE_COL, "left_semi")
    )

    def assign_clusters(window: str) -> DataFrame:
        assignments, _ = codebook.cluster_codes(
            records.filter(window_filters[window]),
            status_types,
            BEHAVIOUR_DIMENSIONS,
            k,
            seed,
        )
        return assignments.select(STATUS_TYPE_COL, "record_count", "cluster_id").toDF(
            STATUS_TYPE_COL, f"{window}_records", f"{window}_cluster"
        )

    def count_over(*partition_cols: str) -> Column:
        return F.count("*").over(Window.partitionBy(*partition_cols))

    early, late = run_concurrently(spark, assign_clusters, window_filters)
    joined = materialize(early.join(late, STATUS_TYPE_COL))
    cluster_cols = ["early_cluster", "late_cluster"]
    jaccard = count_over(*cluster_cols) / (
        count_over(cluster_cols[0])
        + count_over(cluster_cols[1])
        - count_over(*cluster_cols)
    )
    adjusted_rand = (
        compute_cluster_stability(joined, *cluster_cols)
        .select("adjusted_rand")
        .scalar()
    )
    metric_cols = jaccard.alias("cluster_overlap"), adjusted_rand.alias("adjusted_rand")
    return joined.select(
        STATUS_TYPE_COL, "early_records", "late_records", *cluster_cols, *metric_cols
    )
