"""Query entry points that run each operator on a full table with production parameters, given a session and data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.llm.chat import SECTION_KEY, WindowBudget, format_windows, parse_windows
from custometry.llm.corpus import read_corpus, resolve_vocabulary_path
from custometry.llm.cotraining import cotrain
from custometry.llm.decontamination import flag_contamination
from custometry.llm.identifiers import IDENTIFIER_KINDS
from custometry.llm.language import fit_language_model
from custometry.llm.lattice import read_pieces
from custometry.llm.mixing import cyclic_weights, plan_mix
from custometry.llm.privacy import REVEALING_TERM_KIND, sanitise
from custometry.llm.quality_rules import evaluate_quality
from custometry.llm.simhash import find_near_duplicate_groups
from custometry.llm.span_dedup import remove_repeated_spans
from custometry.llm.token_files import verify_token_files, write_token_files
from custometry.sources.storage import resolve_output_dir

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling counts for a corpus-sized mix, with source weights cycling through 1, 2 and 3."""
    return plan_mix(
        read_corpus(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).by_document()


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that duplicate earlier text in the corpus from each document."""
    return remove_repeated_spans(read_corpus(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    docs = read_corpus(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(
        docs.filter(~is_held_out),
        read_pieces(resolve_vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir)),
    )
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.identify(F.col("text")).alias("prediction"),
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality and toxicity scores, and whether it passes the filter."""
    docs = read_corpus(spark, data_dir)
    return cotrain(docs, read_corpus(spark, data_dir, "labels")).score(docs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts and the result of the weighted quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = evaluate_quality(read_corpus(spark, data_dir))
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def summarize_spans(sanitised_docs: DataFrame) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of the identifier spans, and all spans as `kind:start:end`."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    identifier_spans = F.concat(*map(format_spans, IDENTIFIER_KINDS))
    return sanitised_docs.select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(F.array_join(identifier_spans, ","), 256).alias("base_sha256"),
        F.array_join(
            F.concat(identifier_spans, format_spans(REVEALING_TERM_KIND)), ","
        ).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of identifiers and revealing terms in each document."""
    return summarize_spans(sanitise(read_corpus(spark, data_dir)))


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with identifiers masked and revealing terms generalised or removed."""
    return sanitise(read_corpus(spark, data_dir))


def chat_windows(
    spark: SparkSession, data_dir: str, tokens: int = WindowBudget.tokens
) -> DataFrame:
    """Format all conversations as training windows within a token budget, with loss masks."""
    return format_windows(
        read_corpus(spark, data_dir, "conversations"), WindowBudget(tokens)
    )


def _compute_conversation_digests(windows: DataFrame, *keys: str) -> DataFrame:
    """Parse windows and compute digests grouped by `keys`, which must put each conversation in a single group."""
    turn_texts = F.transform(
        "new_turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = {"turns": F.array_join(turn_texts, ""), "loss": F.array_join("targets", "")}
    part = F.struct(
        "section", "window", *(text.alias(name) for name, text in texts.items())
    )
    aggregated = (
        parse_windows(windows)
        .select(
            *keys,
            F.size("new_turns").alias("turns"),
            F.length("text").alias("chars"),
            part.alias("part"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("turns").alias("n_turns"),
            F.sum("chars").alias("formatted_chars"),
            F.sort_array(F.collect_list("part")).alias("parts"),
        )
    )
    loss_text = F.array_join("parts.loss", "")
    return aggregated.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("bigint").alias("n_windows"),
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations as windows, parse them back, and hash each conversation's turns and loss targets.

    Unlike windowing, hashing needs the whole conversation in one row. Digests are computed in the task
    that built the windows, so only conversations with multiple sections need another shuffle.
    """
    windows = format_windows(conversations)
    is_split = F.col("is_split")
    unsplit_digests = _compute_conversation_digests(
        windows.filter(~is_split), *SECTION_KEY
    )
    return unsplit_digests.union(
        _compute_conversation_digests(windows.filter(is_split), "conv_id")
    )


def token_round_trip(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token files to `<out_dir>/tokens`, and read back each document's location, length and CRC-32."""
    tokens_dir = resolve_output_dir(docs.sparkSession, out_dir, "tokens")
    write_token_files(
        docs, tokens_dir, resolve_vocabulary_path(TOKENIZER, tokenizer_dir), END_ID
    )
    return verify_token_files(docs.sparkSession, tokens_dir)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the full corpus as token files and return the per-document index read back from them."""
    return token_round_trip(read_corpus(spark, data_dir), out_dir, tokenizer_dir)
