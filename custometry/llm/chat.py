"""Format conversations as training windows within a token budget, using only built-in Spark functions.

A window is `<s>` followed by its turns, each formatted as `[ROLE]role[/ROLE]text</s>`. A control string
inside a role or text is escaped with a backslash after its first character, which `unescape` removes.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import (
    broadcast_if_small,
    materialize_and_count,
    skew_safe_join,
)
from custometry.functions.numeric import coalesce_zero, integer_divide
from custometry.llm.corpus import index_sequence, text_or_empty

BEGIN = "<s>"
ROLE = "[ROLE]"
TEXT = "[/ROLE]"
END = "</s>"
# The template's special tokens, plus the instruction tokens commonly reserved by tokenizers that use <s> and </s>.
CONTROL_STRINGS = (BEGIN, END, ROLE, TEXT, "[INST]", "[/INST]")
SYSTEM, ASSISTANT = "system", "assistant"
SPECIAL_TOKENS_PER_TURN = 3
SECTION_KEY = ("conv_id", "is_split", "section")

_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})" for token in CONTROL_STRINGS
)
_TURNS_PER_BLOCK = 16


def escape(text: Column) -> Column:
    """Escape all control strings in `text`. Sequences that already look escaped are escaped again."""
    return F.regexp_replace(text, _CONTROL_PREFIX_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return F.regexp_replace(text, rf"({_CONTROL_PREFIX_PATTERN})\\", "$1")


def rough_tokens(text: Column) -> Column:
    """Estimate the token count without a tokenizer, assuming four bytes per token."""
    return F.ceil(F.octet_length(text) / 4)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's size and on its overlap with earlier turns."""

    tokens: int = 1_024
    history_tokens: int = 256
    history_turns: int = 2
    count_tokens: Callable[[Column], Column] = rough_tokens
    section_turns: int = 1_024
    """Longer conversations are split into sections of about this many turns. Each section starts a new window."""


def _assign_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a `section`, and copy potential overlap turns into later sections with `is_new` false.

    Sections are derived from row counts per block of turn numbers, so no task sorts a long conversation's text.
    """
    turns_df = turns_df.withColumn("block", integer_divide("turn", _TURNS_PER_BLOCK))
    block_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("block"))
    turns_before = F.sum("count").over(block_window) - F.col("count")
    target_sections = F.collect_set("home").over(
        block_window.rowsBetween(0, budget.history_turns)
    )
    blocks_df, n_blocks = materialize_and_count(
        turns_df.groupBy("conv_id", "block")
        .count()
        .withColumn("home", integer_divide(turns_before, budget.section_turns))
        .withColumns(
            {
                "sections": target_sections,
                "last": F.max("home").over(Window.partitionBy("conv_id")),
            }
        )
        .filter(F.col("last") > 0)
        .select("conv_id", "block", "home", "sections")
    )
    assigned_df = skew_safe_join(
        turns_df, broadcast_if_small(blocks_df, n_blocks), ["conv_id", "block"]
    )
    assigned_df = assigned_df.withColumn(
        "section", F.explode_outer("sections")
    ).withColumns(
        {
            "is_split": F.col("home").isNotNull(),
            "is_new": F.col("section").eqNullSafe(F.col("home")),
            "section": coalesce_zero("section"),
        }
    )

    first_system_turn = F.min(
        F.struct(F.col("turn").isNull(), "turn", "role", "text", "block")
    ).alias("first")
    system_turns_df = (
        turns_df.filter(F.col("role") == SYSTEM)
        .groupBy("conv_id")
        .agg(first_system_turn)
        .select("conv_id", "first.*")
    )
    section_starts = blocks_df.withColumn("section", F.explode("sections")).groupBy(
        "conv_id", "section"
    )
    section_starts = broadcast_if_small(
        section_starts.agg(F.min("block").alias("opening")), n_blocks
    )
    flags = {"is_split": F.lit(True), "is_new": F.lit(False)}
    system_copies_df = skew_safe_join(
        section_starts, system_turns_df, ["conv_id"], "inner"
    ).withColumns(flags)
    columns = [*SECTION_KEY, "turn", "role", "text", "is_new"]
    return assigned_df[columns].union(
        system_copies_df.filter(
            (F.col("section") > 0) & (F.col("block") < F.col("opening"))
        )[columns]
    )


def _build_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per section with its ordered `turns`.

    Each turn has cumulative token counts that exclude (`before`) and include (`through`) the turn itself.
    """
    turn_tokens = (
        budget.count_tokens(F.col("role"))
        + budget.count_tokens(F.col("text"))
        + SPECIAL_TOKENS_PER_TURN
    ).cast("bigint")
    turn_window = Window.partitionBy(*SECTION_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_tokens = F.sum("tokens").over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    tokens_before = (F.col("through") - F.col("tokens")).alias("before")
    return (
        _assign_sections(turns_df, budget)
        .withColumn("tokens", turn_tokens)
        .withColumns(
            {
                "through": cumulative_tokens,
                "place": F.row_number().over(turn_window) - 1,
            }
        )
        .groupBy(*SECTION_KEY)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(tokens_before, "through", "tokens", "role", "text")
                )
            ).alias("turns"),
            F.min(F.when(F.col("role") == SYSTEM, F.col("place"))).alias("system"),
            F.min(F.when(F.col("is_new"), F.col("place"))).alias("first_new"),
        )
    )


def _index_range(start: Column, stop: Column) -> Column:
    return F.transform(index_sequence(stop - start), lambda i: start + i)


def _overlap_indexes(first_index: Column, budget: WindowBudget) -> Column:
    """Return the indexes of turns repeated before a window's first new turn: the system turn and any history that fits."""
    turns = F.col("turns")
    system_index = F.col("system")
    system_prefix = F.array_compact(
        F.array(F.when(system_index < first_index, system_index))
    )
    remaining_tokens = budget.tokens - _count_window_tokens(
        F.array_append(system_prefix, first_index)
    )
    min_offset = turns[first_index]["before"] - F.least(
        F.lit(budget.history_tokens), remaining_tokens
    )
    history_indexes = _index_range(
        F.greatest(first_index - budget.history_turns, F.lit(0)), first_index
    )
    return F.concat(
        system_prefix,
        F.filter(
            history_indexes,
            lambda i: (turns[i]["before"] >= min_offset) & (turns[i]["role"] != SYSTEM),
        ),
    )


def _count_window_tokens(turn_indexes: Column) -> Column:
    """Count the tokens in a window with the given turns, including one for the BOS token."""
    return F.aggregate(
        turn_indexes,
        F.lit(1).cast("bigint"),
        lambda acc, i: acc + F.col("turns")[i]["tokens"],
    )


def _window_starts(budget: WindowBudget) -> Column:
    """Find where each window starts by greedily packing new turns until the next would exceed its `limit`."""
    turns = F.col("turns")

    def start_window(first_index: Column) -> Column:
        overlap = _overlap_indexes(first_index, budget)
        limit = (
            turns[first_index]["before"] + budget.tokens - _count_window_tokens(overlap)
        )
        return F.struct(
            first_index.alias("first"), overlap.alias("repeated"), limit.alias("limit")
        )

    def pack_turn(starts: Column, i: Column) -> Column:
        fits = turns[i]["through"] <= F.try_element_at(starts, F.lit(-1))["limit"]
        return F.when(fits, starts).otherwise(F.array_append(starts, start_window(i)))

    empty_starts = F.array().cast(
        "array<struct<first int, repeated array<int>, limit bigint>>"
    )
    return F.aggregate(
        _index_range(F.col("first_new"), F.size(turns)), empty_starts, pack_turn
    )


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    """Return the text spans of a window's new assistant turns, as end-exclusive code point offsets."""

    def accumulate_spans(acc: Column, i: Column) -> Column:
        start = acc["at"] + len(ROLE) + F.length(turns[i]["role"]) + len(TEXT)
        end = start + F.length(turns[i]["text"])
        is_target = (i >= n_repeated) & (turns[i]["role"] == ASSISTANT)
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(is_target, appended_spans).otherwise(acc["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start int, end int>>")
    initial_state = F.struct(F.lit(len(BEGIN)).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(
        index_sequence(F.size(turns)),
        initial_state,
        accumulate_spans,
        lambda acc: acc["spans"],
    )


def format_windows(
    conversations_df: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into formatted windows, ordered by `section` and `window`.

    Windows contain whole turns, and every turn is new in exactly one window. Later windows start with
    `n_repeated` overlap turns: the conversation's first system turn and recent history. `loss_spans`
    covers only new assistant text, so nothing is a training target twice. A turn that does not fit
    alongside the system turn is not truncated; it gets a window flagged `over_budget`. Conversations
    with multiple sections are flagged `is_split`. The result is partitioned by `SECTION_KEY`, so
    grouping by that key needs no shuffle.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns
    are sorted by number (nulls last), then by role and text. Every row counts as a turn, including
    duplicates, and rows with the same turn number are processed in one task. Other columns are ignored.
    Empty input produces an empty result.
    """
    role = F.coalesce("role", F.lit(""))
    turns_df = conversations_df.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    starts = F.col("starts")
    section_turns = F.col("turns")

    def build_window(start: Column, window_index: Column) -> Column:
        stop = F.coalesce(
            F.get(starts, window_index + 1)["first"], F.size(section_turns)
        )
        escaped_turns = F.transform(
            F.concat(start["repeated"], _index_range(start["first"], stop)),
            lambda i: F.struct(
                *(
                    escape(section_turns[i][field]).alias(field)
                    for field in ("role", "text")
                )
            ),
        )
        new_tokens = (
            section_turns[stop - 1]["through"] - section_turns[start["first"]]["before"]
        )
        counts = {
            "n_repeated": F.size(start["repeated"]),
            "n_tokens": _count_window_tokens(start["repeated"]) + new_tokens,
        }
        return F.struct(
            window_index.alias("window"),
            escaped_turns.alias("shown"),
            *(v.alias(k) for k, v in counts.items()),
        )

    windows_df = (
        _build_sections(turns_df, budget)
        .withColumn("starts", _window_starts(budget))
        .select(*SECTION_KEY, F.inline(F.transform(starts, build_window)))
    )
    formatted_turns = F.transform(
        "shown",
        lambda turn: F.concat(
            F.lit(ROLE), turn["role"], F.lit(TEXT), turn["text"], F.lit(END)
        ),
    )
    return windows_df.withColumns(
        {
            "over_budget": F.col("n_tokens") > budget.tokens,
            "text": F.concat(F.lit(BEGIN), F.array_join(formatted_turns, "")),
            "loss_spans": _loss_spans(F.col("shown"), F.col("n_repeated")),
        }
    ).drop("shown")


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Add `new_turns` and `targets` columns, parsed back from each window's formatted text and loss mask."""
    text = F.col("text")
    n_repeated = F.col("n_repeated")
    formatted_turns = F.split(F.substr(text, F.lit(len(BEGIN) + 1)), re.escape(END))

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, TEXT, 1), F.lit(len(ROLE) + 1))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT, -1)).alias("text"),
        )

    def extract_target(span: Column) -> Column:
        return unescape(F.substr(text, span["start"] + 1, span["end"] - span["start"]))

    new_turns = F.transform(
        F.slice(
            formatted_turns, n_repeated + 1, F.size(formatted_turns) - 1 - n_repeated
        ),
        parse_turn,
    )
    return windows_df.withColumns(
        {"new_turns": new_turns, "targets": F.transform("loss_spans", extract_target)}
    )
