import runpy
import sys

import pytest

from custometry.llm import queries
from custometry.llm.corpus import (
    BATCH_SETTING,
    BATCH_SIZE,
    read_corpus,
    configure_arrow_batch_size,
)


def test_cli_saves_operator_output(spark, tiny, tmp_path, monkeypatch):
    output_path = str(tmp_path / "windows")
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "custometry.llm",
            "--save",
            output_path,
            "chat_windows",
            tiny,
            "--tokens",
            "300",
        ],
    )
    runpy.run_module("custometry.llm", run_name="__main__")
    windows = spark.read.parquet(output_path).collect()
    turns = read_corpus(spark, tiny, "conversations").collect()
    assert {window.conv_id for window in windows} == {turn.conv_id for turn in turns}
    assert all(window.over_budget == (window.n_tokens > 300) for window in windows)


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "quality_rule_verdicts", "chat_windows"]
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, tiny, monkeypatch, name
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    record_plan(getattr(queries, name)(spark, tiny))
    assert len(plans) > 1
    for operator in (
        "EvalPython",
        "MapIn",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert [plan for plan in plans if operator in plan] == []


def test_arrow_batch_size_is_set_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_SETTING, "20m")
    for session, expected_size in (
        (default_session, BATCH_SIZE),
        (tuned_session, "20m"),
    ):
        configure_arrow_batch_size(session)
        assert session.conf.get(BATCH_SETTING) == expected_size
