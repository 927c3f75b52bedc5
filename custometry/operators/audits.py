"""Data quality audits for model and report inputs."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import create_local_df, skew_safe_join, materialize, union_all
from custometry.functions.numeric import as_column, coalesce_zero, ratio


def is_mismatch(stored: Column | str, derived: Column | str) -> Column:
    """Return whether two values differ, using null-safe comparison."""
    return ~as_column(stored).eqNullSafe(as_column(derived))


def audit_field_agreement(
    df: DataFrame,
    stored: Column | str,
    derived: Column | str,
    group_by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Count mismatches between a stored field and its derived reference value, per group.

    Returns `n_rows`, `mismatches`, `mismatch_rate` and any aggregates in `extra_aggs`.
    """
    counts = df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_mismatch(stored, derived)).alias("mismatches"),
        *extra_aggs
    )
    return counts.withColumn("mismatch_rate", ratio("mismatches", "n_rows"))


def collapse_rare_levels(
    df: DataFrame,
    column: str,
    label: str,
    min_events: int,
    parent: Column | None = None,
) -> DataFrame:
    """Map each level of `column` to the `model_level` used for fitting, with its `n_entities` and `positives`.

    A level with fewer than `min_events` positives is merged into its `parent`, an expression derived
    from the level, if that parent's rare levels have at least `min_events` positives combined.
    Any remaining rare levels, and null, map to 'OTHER'.
    """
    level = F.col(column)
    level_counts = df.groupBy(column).agg(
        F.count("*").alias("n_entities"), F.sum(label).alias("positives")
    )
    frequent_level = F.when(F.col("positives") >= min_events, level)
    if parent is None:
        return level_counts.withColumn(
            "model_level", F.coalesce(frequent_level, F.lit("OTHER"))
        )

    level_counts = materialize(level_counts.withColumn("parent", parent))
    parent_counts = (
        level_counts.filter(F.col("positives") < min_events)
        .groupBy("parent")
        .agg(F.sum("positives").alias("pooled"))
    )
    parent_level = F.when(F.col("pooled") >= min_events, F.col("parent"))
    return skew_safe_join(level_counts, parent_counts, ["parent"]).select(
        column,
        "n_entities",
        "positives",
        F.coalesce(frequent_level, parent_level, F.lit("OTHER")).alias("model_level"),
    )


def audit_leakage(
    sources: Mapping[str, DataFrame], conversions: DataFrame, freeze_date: date
) -> DataFrame:
    """Audit each named source of (`entity_id`, `observed_on`) rows for target leakage.

    Rows on or after `freeze_date` are never used in features. `leaking_rows` counts rows dated
    before `freeze_date` but on or after the entity's `converted_on`. These leak the target because
    they result from the purchase that the model is meant to predict.
    """
    events = union_all(
        source_df.select(
            F.lit(name).alias("feature_source"), "entity_id", "observed_on"
        )
        for name, source_df in sources.items()
    )
    daily_counts = (
        events.filter(F.col("entity_id").isNotNull())
        .groupBy(*events.columns)
        .agg(F.count("*").alias("n"))
    )
    observed_on = F.col("observed_on")
    is_after_conversion = observed_on >= F.col("converted_on")
    conditions = {
        "source_rows": F.lit(True),
        "undated_rows": observed_on.isNull(),
        "after_freeze_rows": observed_on >= freeze_date,
        "after_conversion_rows": is_after_conversion,
        "leaking_rows": is_after_conversion & (observed_on < freeze_date),
    }
    entity_counts = (
        daily_counts.join(conversions, "entity_id", "left")
        .groupBy("feature_source", "entity_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("n"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    source_totals = entity_counts.groupBy("feature_source").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.count("leaking_rows").alias("leaking_entities")
    )
    source_names = create_local_df(
        conversions.sparkSession, [(name,) for name in sources], "feature_source string"
    )
    return source_names.join(source_totals, "feature_source", "left").fillna(0)


def audit_assignment_coverage(
    population: DataFrame, assignments: DataFrame, key: str, class_column: str
) -> DataFrame:
    """Return the keys in `population` that are not assigned to exactly one class.

    The result includes `issue` ('UNASSIGNED' or 'MULTIPLE'), `n_classes`, the comma-separated class
    names in `classes`, and `n_rows`, the key's row count in `assignments`.
    """
    class_counts = (
        assignments.filter(F.col(key).isNotNull())
        .groupBy(key, class_column)
        .agg(F.count("*").alias("n_rows"))
    )
    key_summary = class_counts.groupBy(key).agg(
        F.count(class_column).cast("int").alias("n_classes"),
        F.array_join(F.sort_array(F.collect_list(class_column)), ",").alias("classes"),
        F.sum("n_rows").alias("n_rows"),
    )
    n_classes = coalesce_zero("n_classes")
    return (
        population.join(key_summary, key, "left")
        .filter(n_classes != 1)
        .select(
            key,
            n_classes.alias("n_classes"),
            F.when(n_classes > 0, F.col("classes")).alias("classes"),
            coalesce_zero("n_rows").alias("n_rows"),
            F.when(n_classes == 0, "UNASSIGNED").otherwise("MULTIPLE").alias("issue"),
        )
    )
