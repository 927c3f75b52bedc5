"""Tests for the physical plan properties that let jobs scale to large and skewed input."""

import inspect
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from custometry import execution
from custometry.cli import find_jobs
from custometry.operators.linking import link_entities
from custometry.operators.loads import loadable_rows
from custometry.operators.ordering import add_rank
from custometry.plans import revenue, usage
from custometry.sources.extract import read_table
from custometry.sources.storage import ensure_checkpoint_dir
from tests.compare import assert_rows_equal


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_job_plans_have_no_cross_join_or_row_at_a_time_udf(spark, empty, monkeypatch):
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )

    jobs = [
        job
        for job in find_jobs().values()
        if list(inspect.signature(job).parameters)[1] == "data_dir"
    ]
    execution.run_concurrently(spark, lambda job: job(spark, empty).collect(), jobs)
    assert len(plans) > len(jobs)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert [plan for plan in plans if operator in plan] == []


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed on key 0, in a session with AQE thresholds low enough to detect the skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 20 == 1, F.col("id")).otherwise(0)
    )


def test_skew_safe_join_lets_aqe_split_hot_key(skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    joined_df = execution.skew_safe_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("id"), F.max("count"), F.count("*")
    )
    assert joined_df.collect() == [(59_999, 57_000, 60_000)]
    assert "skew=true" in explain_plan(joined_df)


def test_loadable_rows_uses_skew_join_even_when_followed_by_deduplication(skewed):
    count_df = (
        loadable_rows(skewed, skewed.sparkSession.range(100).toDF("key"), "key")
        .distinct()
        .groupBy()
        .count()
    )
    assert count_df.collect() == [(57_005,)]
    assert "skew=true" in explain_plan(count_df)


def test_link_entities_uses_skew_join_for_placeholder_registration_number(skewed):
    registration_no = (F.col("key") + 1).cast("string")
    account_name = F.md5(F.col("id").cast("string"))
    accounts_df = skewed.select("id", registration_no, account_name).toDF(
        "account_id", "registration_no", "account_name"
    )
    register_df = skewed.sparkSession.range(1, 4).selectExpr(
        "id", "string(id)", "'name'"
    )
    links_df = link_entities(
        register_df.toDF("entity_id", "registration_no", "entity_name"), accounts_df
    )
    counts_df = links_df.agg(F.count("*"), F.count("account_id"), F.max("name_matches"))
    assert counts_df.collect() == [(57_002, 57_001, False)]
    assert "skew=true" in explain_plan(counts_df)


def test_ranks_are_stable_after_losing_all_shuffle_output(strained):
    df = strained.range(0, 5000, 1, 4).withColumn("value", F.col("id") % 3)
    checksums_df = (
        add_rank(df, [], ["value", "id"], "rank")
        .groupBy("value")
        .agg(F.sum(F.col("rank") * F.col("id")))
    )
    expected = checksums_df.collect()
    spark_env = strained._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(checksums_df, expected)


def test_join_side_is_broadcast_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(execution.BROADCAST_ROWS_CONF_KEY, "10")
    for row_count, is_broadcast in ((10, True), (11, False)):
        keys_df = session.range(row_count)
        for right_df in (
            execution.broadcast_aggregate_if_small(keys_df),
            execution.broadcast_if_small(keys_df, row_count),
        ):
            joined_df = session.range(100).join(right_df, "id")
            assert ("BroadcastHashJoin" in explain_plan(joined_df)) == is_broadcast
            assert joined_df.count() == row_count


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(execution.collect_bounded(spark.range(3), 3, "levels")) == 3
    with pytest.raises(ValueError, match="More than 3 levels"):
        execution.collect_bounded(spark.range(4), 3, "levels")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny):
    assert "In(document_id, [3,4])" in explain_plan(
        revenue.document_trace(spark, tiny, document_ids=[3, 4])
    )
    read_schema = "ReadSchema: struct<event_ts:timestamp_ntz,customer_id:bigint,metered_units:bigint>"
    assert read_schema in explain_plan(usage.observed_usage_window(spark, tiny))


def test_weekly_report_prunes_date_partitions(spark, tiny, tmp_path):
    events_df = read_table(spark, tiny, "usage_events").filter(
        "event_ts >= '2026-05-11'"
    )
    table_path = tmp_path / "usage_events.parquet"
    events_df.withColumn("event_date", F.to_date("event_ts")).write.partitionBy(
        "event_date"
    ).parquet(str(table_path))
    # Put a deliberately corrupt file in the first partition that should be pruned, so reading it fails the test.
    (table_path / "event_date=2026-06-01").mkdir()
    (table_path / "event_date=2026-06-01" / "unread.parquet").write_text("not Parquet")
    expected = usage.weekly_consumption_report(spark, tiny).collect()
    assert_rows_equal(usage.weekly_consumption_report(spark, str(tmp_path)), expected)


def make_stub_session(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [ensure_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    session, checkpoint_dirs = make_stub_session("yarn", {})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
    assert checkpoint_dirs == []
