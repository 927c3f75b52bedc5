"""Runner for read-only data quality checks, isolated so that one failure cannot mask other results."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import run_concurrently, create_local_df, union_all

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = "check_name string, subject string, findings bigint"


def refresh_cache(df: DataFrame) -> DataFrame:
    """Persist `df`, first evicting any stale cache entry for the same plan from an earlier run over older files."""
    return df.unpersist().persist()


def run_checks(
    spark: SparkSession, checks: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run named checks that each return `findings` per `subject`, and add a `verdict` to every row.

    A subject with null findings is reported as 'UNVERIFIABLE' rather than passing. Each check is
    evaluated eagerly and in isolation: one that raises produces an 'UNVERIFIABLE' row with the
    exception type in its subject, and the remaining checks still run. No data is written.
    """

    def run_check(name: str) -> DataFrame:
        try:
            result = checks[name]().select(
                F.lit(name).alias("check_name"),
                "subject",
                F.col("findings").cast("bigint"),
            )
            (n_unverified,) = (
                refresh_cache(result)
                .agg(F.count_if(F.col("findings").isNull()))
                .first()
            )
        except Exception as error:
            log.exception("Check %s failed.", name)
            result = create_local_df(
                spark,
                [(name, f"check failed: {type(error).__name__}", None)],
                FINDINGS_SCHEMA,
            )
            n_unverified = 1
        if n_unverified:
            log.warning(
                "Could not verify %s for %d subjects; the result lists them.",
                name,
                n_unverified,
            )
        return result

    n_findings = F.col("findings")
    verdict = (
        F.when(n_findings.isNull(), "UNVERIFIABLE")
        .when(n_findings == 0, "OK")
        .otherwise("INVESTIGATE")
    )
    return union_all(run_concurrently(spark, run_check, checks)).withColumn(
        "verdict", verdict
    )
