"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Texts are normalized into templates in which those tokens become typed slots. Template windows are joined
on their hash, and the windows that align between a document and an item are validated together: the
document must fill the item's slots consistently. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import (
    broadcast_if_small,
    materialize_and_count,
    skew_safe_join,
    measure,
)
from custometry.llm.corpus import (
    covered_length,
    pack_columns,
    text_or_empty,
    window_hashes,
)

TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[\p{Sc}%°]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Units of currency, length, mass, volume, time and rate, as symbols and singular English words.
UNITS = """
    $ € £ ¥ % ° percent cent dollar euro pound yen
    mm cm km millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard mile
    mg kg lb oz gram kilogram ounce ton tonne ml liter litre gallon cup
    second minute hour day week month year mph degree
""".split()

# English words that often start a sentence, so their capitalisation does not indicate a name.
SENTENCE_OPENERS = """
    after all an and as at before but by calculate each every find for from given he her his how if in it its
    let no of on one she since so suppose that the their then there these they this to we what when where which
    while who why with you
""".split()


def _normalize_token(token: Column) -> Column:
    """Return the token's typed placeholder, or else the uppercased token, which also folds ß to SS."""
    upper_token = F.upper(token)
    units = [unit.upper() + suffix for unit in UNITS for suffix in ("", "S")]
    # Nearly all tokens start with a-z, so a cheap range check skips the regex for them.
    is_name = ~token.between("a", "{") & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
    return (
        F.when(token.between("0", ":"), NUMBER)
        .when(upper_token.isin(units), UNIT)
        .when(
            is_name & ~upper_token.isin([word.upper() for word in SENTENCE_OPENERS]),
            NAME,
        )
        .otherwise(upper_token)
    )


def with_template(texts: DataFrame) -> DataFrame:
    """Replace `text` with `tokens` and `template` columns, ignoring punctuation and whitespace."""
    tokenized_df = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    ).drop("text")
    return tokenized_df.withColumn("template", F.transform("tokens", _normalize_token))


def _build_text_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per window of each width, with its offset (`start`), hash (`window`) and raw tokens (`shown`)."""
    hashes_by_width = (window_hashes(F.col("template"), width) for width in widths)
    # With a plain explode, Spark infers a filter that would recompute the template for every window.
    by_width_df = with_template(texts).withColumn(
        "windows", F.explode_outer(F.array(*hashes_by_width))
    )
    windows = by_width_df.select(
        "text_hash", "tokens", F.posexplode_outer("windows").alias("start", "window")
    )
    window_tokens = F.slice("tokens", F.col("start") + 1, max(widths)).alias("shown")
    return windows.select("text_hash", "start", "window", window_tokens)


def _build_benchmark_windows(
    benchmark: DataFrame, width: int, min_fixed: int
) -> DataFrame:
    """Return the benchmark item windows that have at least `min_fixed` tokens outside their `slots`.

    Each item also gets an uppercase variant, which has no name slots, to match copies with different casing.
    """
    variants = benchmark.select(
        "item_id", F.explode(F.array("text", F.upper("text"))).alias("text")
    )
    items = (
        with_template(variants.filter(F.col("text").isNotNull()))
        .groupBy(
            "template",
            F.transform("tokens", lambda token: F.upper(token)).alias("tokens"),
        )
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {
                "form": F.xxhash64("template", "tokens"),
                "item_tokens": F.size("template"),
            }
        )
        .withColumn("width", F.least("item_tokens", F.lit(width)))
        .withColumn(
            "item_start",
            F.explode(F.sequence(F.lit(0), F.col("item_tokens") - F.col("width"))),
        )
    )
    window = F.slice("template", F.col("item_start") + 1, "width")
    token_structs = F.transform(
        window,
        lambda kind, pos: F.struct(
            pos.alias("at"),
            kind.alias("kind"),
            F.xxhash64(F.col("tokens")[F.col("item_start") + pos]).alias("original"),
        ),
    )
    slots = F.filter(
        token_structs, lambda token: token["kind"].isin(NUMBER, NAME, UNIT)
    )
    windows = items.withColumns({"window": F.xxhash64(window), "slots": slots}).drop(
        "template", "tokens"
    )
    return windows.filter(F.col("width") - F.size("slots") >= min_fixed)


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that each original value maps to a single replacement and that distinct names remain distinct."""
    names = F.filter(substitutions, lambda substitution: substitution["kind"] == NAME)
    is_single_valued = F.size(F.array_distinct(substitutions["original"])) == F.size(
        substitutions
    )
    return is_single_valued & (
        F.size(F.array_distinct(names["value"])) == F.size(names)
    )


def _find_alignments(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return one row per alignment between a text and a benchmark item, with the number of matched tokens.

    The texts are scanned once and never shuffled. Hits from duplicate texts are merged before the hits are shuffled.
    """

    def build_substitution(slot: Column) -> Column:
        value = F.xxhash64(F.upper(F.col("shown")[slot["at"]]))
        return F.struct(
            slot["kind"].alias("kind"),
            slot["original"].alias("original"),
            value.alias("value"),
        )

    has_changed_slot = F.exists(
        "fillings",
        lambda substitution: substitution["value"] != substitution["original"],
    )
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    alignments = (
        _build_text_windows(texts, widths)
        .join(windows, "window")
        .withColumn("fillings", F.transform("slots", build_substitution))
        .groupBy("text_hash", "item_id", "form", "item_tokens", "width", shift)
        .agg(
            F.collect_set("item_start").alias("starts"),
            F.collect_set(F.when(has_changed_slot, F.col("item_start"))).alias(
                "refilled"
            ),
            F.array_distinct(F.flatten(F.collect_set("fillings"))).alias("fillings"),
        )
    )
    is_consistent = _is_consistent_substitution(F.col("fillings"))
    valid_starts = F.when(is_consistent, F.col("starts")).otherwise(
        F.array_except("starts", "refilled")
    )
    return alignments.select(
        "text_hash",
        "item_id",
        "item_tokens",
        covered_length(valid_starts, F.col("width")).alias("matched_tokens"),
        (is_consistent & (F.size("refilled") > 0)).alias("reparameterised"),
    )


def find_contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_fixed: int = 4,
    min_tokens: int = 13,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return one row per contaminated `text_hash`, with the benchmark item that has the most matched tokens.

    A text matches an item if aligned windows of `width` tokens cover at least `min_tokens` of the item's
    tokens, or at least a `min_coverage` fraction of them. If the slots are filled inconsistently, only
    unchanged windows count. An item shorter than `width` forms a single window. Windows with fewer than
    `min_fixed` non-slot tokens are ignored because they would match any list of numbers.

    The benchmark windows are counted and broadcast if small enough; otherwise the join shuffles the windows.
    """
    item_windows = _build_benchmark_windows(
        benchmark.select("item_id", "text"), width, min_fixed
    )
    windows, stats = measure(
        item_windows, rows=F.count("*"), widths=F.collect_set("width")
    )
    texts = docs.select(_text_hash(), text_or_empty().alias("text"))
    alignments = _find_alignments(
        texts,
        broadcast_if_small(windows, stats["rows"]),
        sorted(stats["widths"]) or [width],
    )
    matched_tokens = F.col("matched_tokens")
    coverage = (F.col("matched_tokens") / F.col("item_tokens")).alias("coverage")
    match = F.struct("item_id", matched_tokens, coverage, "reparameterised")
    contaminated_df = (
        alignments.filter((matched_tokens >= min_tokens) | (coverage >= min_coverage))
        .groupBy("text_hash")
        .agg(
            F.min_by(
                match,
                F.struct(-matched_tokens, "reparameterised", "item_id", "item_tokens"),
            ).alias("match")
        )
    )
    return broadcast_if_small(
        *materialize_and_count(contaminated_df.select("text_hash", "match.*"))
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return each document's `contaminated` flag and matching `item_id`, as defined by `find_contaminated_texts`.

    Ties are broken by preferring unchanged items over `reparameterised` ones, then by lowest id. Null and
    empty texts never match, on either side. Matching depends only on the text, so null and duplicate ids
    are safe. If the benchmark is empty, no document is flagged.
    """
    joined_df = skew_safe_join(
        docs.select("doc_id", _text_hash()),
        find_contaminated_texts(docs, benchmark, **match_options),
        ["text_hash"],
    )
    match_cols = ["item_id", "matched_tokens", "coverage", "reparameterised"]
    flagged_df = joined_df.select(
        "doc_id", F.col("coverage").isNotNull().alias("contaminated"), *match_cols
    )
    return flagged_df.fillna(
        {"matched_tokens": 0, "coverage": 0.0, "reparameterised": False}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the rows that `flag_contamination` marks as contaminated."""
    contaminated_df = find_contaminated_texts(docs, benchmark, **match_options)
    return (
        pack_columns(docs, _text_hash())
        .join(contaminated_df, "text_hash", "left_anti")
        .select("row.*")
    )
