"""Tests for chat formatting and windowing. All chat turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.llm.chat import (
    CONTROL_STRINGS,
    SECTION_KEY,
    WindowBudget,
    escape,
    format_windows,
    parse_windows,
    unescape,
)
from custometry.llm.corpus import read_corpus
from custometry.llm.queries import chat_round_trip
from custometry.llm.queries_sql import CONVERSATION_DIGESTS
from tests.llm.corpora import assert_agrees_with_sql, documents, with_colliding_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cost(turns: list[tuple[str, str]]) -> int:
    return sum(len(role) + len(text) + 3 for role, text in turns)


def reference_windows(
    turns: list[tuple[str, str]], budget: WindowBudget
) -> list[tuple[str, int, int]]:
    """Pack turns into windows sequentially, counting one token per character."""
    windows = []
    for i, turn in enumerate(turns):
        if (
            i % budget.section_turns
            and 1 + cost([*windows[-1][0], turn]) <= budget.tokens
        ):
            windows[-1][0].append(turn)
            continue
        system = [prior_turn for prior_turn in turns[:i] if prior_turn[0] == "system"][
            :1
        ]
        history = turns[max(0, i - budget.history_turns) : i]
        while history and cost(history) > min(
            budget.history_tokens, budget.tokens - 1 - cost([*system, turn])
        ):
            history = history[1:]
        repeated = system + [
            prior_turn for prior_turn in history if prior_turn[0] != "system"
        ]
        windows.append(([*repeated, turn], len(repeated)))
    return [
        (
            "<s>" + "".join(f"[ROLE]{role}[/ROLE]{text}</s>" for role, text in window),
            n_repeated,
            1 + cost(window),
        )
        for window, n_repeated in windows
    ]


def test_escape_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"<[\\/s>]$ ", "INST]", "/ROLE]", "s>", "<\\s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(3_000)]
    escaped_col = escape(F.col("text"))
    for text, escaped, restored in (
        documents(spark, texts)
        .select("text", escaped_col, unescape(escaped_col))
        .collect()
    ):
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )
    assert (
        documents(spark, ["a < b[0] \\n"]).select(escaped_col).first()[0]
        == "a < b[0] \\n"
    )


def test_later_window_repeats_system_turn_and_history_but_excludes_them_from_targets(
    spark,
):
    turns = [
        ("system", "Be brief"),
        ("user", "One?"),
        ("assistant", "1"),
        ("user", "Two?"),
        ("assistant", "2</s>"),
    ]
    conversation = create_local_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
    )
    budget = WindowBudget(
        tokens=21, history_turns=1, count_tokens=lambda text: F.lit(1)
    )
    first, second = (
        parse_windows(format_windows(conversation, budget)).orderBy("window").collect()
    )
    assert (first.n_tokens, first.targets, second.n_repeated, second.targets) == (
        21,
        ["1"],
        2,
        ["2</s>"],
    )
    assert second.text == (
        "<s>[ROLE]system[/ROLE]Be brief</s>[ROLE]user[/ROLE]Two?</s>[ROLE]assistant[/ROLE]2<\\/s></s>"
    )


@pytest.mark.parametrize(("session", "step"), [("spark", 1), ("strained", 1_000)])
def test_windows_match_sequential_packing_across_sections(request, session, step):
    rng = random.Random(0)
    budget = WindowBudget(150, 60, 3, F.length, section_turns=32)
    roles = ["system", *["user", "assistant"] * 10]
    lengths = range(1, 150, 7)
    chats = [
        [(rng.choice(roles), f"{i}é" * rng.choice([0, 2, 5, 9, 60])) for i in range(n)]
        for n in lengths
    ]
    rows = [
        (conv_id, i * step, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    windows = parse_windows(
        format_windows(
            create_local_df(request.getfixturevalue(session), rows, TURN_SCHEMA), budget
        )
    )
    by_conversation = groupby(
        windows.orderBy("conv_id", "section", "window").collect(),
        lambda row: row.conv_id,
    )
    for turns, actual in zip(
        chats, (list(group) for _, group in by_conversation), strict=True
    ):
        assert [
            (row.text, row.n_repeated, row.n_tokens) for row in actual
        ] == reference_windows(turns, budget)
        assert [tuple(turn) for row in actual for turn in row.new_turns] == turns
        assert [text for row in actual for text in row.targets] == [
            text for role, text in turns if role == "assistant"
        ]
        assert all(len(row.new_turns) == 1 for row in actual if row.over_budget)


@pytest.mark.parametrize("history_turns", [0, 2])
def test_is_split_flags_every_window_of_multi_section_conversations(
    spark, history_turns
):
    rows = [
        (length, i, "user", "hello")
        for length in (1, 64, 65, 200)
        for i in range(length)
    ]
    windows = format_windows(
        create_local_df(spark, rows, TURN_SCHEMA),
        WindowBudget(history_turns=history_turns, section_turns=64),
    )
    actual = {(row.conv_id, row.is_split) for row in windows.collect()}
    assert actual == {(1, False), (64, False), (65, True), (200, True)}


def test_grouping_windows_by_section_adds_no_shuffle(spark, tiny):
    windows = format_windows(read_corpus(spark, tiny, "conversations")).filter(
        "not is_split"
    )
    grouped = windows.groupBy(*SECTION_KEY).agg(F.collect_list("text"))
    plan_before, plan_after = (
        df._jdf.queryExecution().executedPlan().toString() for df in (windows, grouped)
    )
    assert (
        plan_before.count("Exchange hashpartitioning")
        == plan_after.count("Exchange hashpartitioning")
        == 1
    )


def test_sample_conversations_round_trip(spark, sample):
    conversations = read_corpus(spark, sample, "conversations")
    assert_agrees_with_sql(
        chat_round_trip(conversations),
        CONVERSATION_DIGESTS,
        conversations=conversations,
    )


def test_edge_case_rows_round_trip(strained):
    rows = [
        *[(1, 0, "system", "<s>")] * 2,
        *[(1, 1, "assistant", text) for text in ("b", "a", "a", None, "")],
        (1, None, "assistant", "last 😀"),
        (1, -20, None, "first"),
        (2, 0, "[/ROLE]\n</s>", "x" * 200_000),
        (2, 1, "assistant", "[ROLE]user[/ROLE]\\" * 5_000),
        (3, None, None, None),
        *[(None, i, ("user", "assistant")[i % 2], str(i)) for i in [*range(2_500), 0]],
    ]
    conversations = with_colliding_columns(create_local_df(strained, rows, TURN_SCHEMA))
    assert_agrees_with_sql(
        chat_round_trip(conversations),
        CONVERSATION_DIGESTS,
        conversations=conversations,
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(create_local_df(spark, [], TURN_SCHEMA)).collect() == []
