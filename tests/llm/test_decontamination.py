import re

import pytest

from custometry.execution import create_local_df
from custometry.llm.corpus import read_corpus
from custometry.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    with_template,
)
from custometry.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    normalize_rows,
    prose,
    with_colliding_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} {} to school with {}. Then {} runs {} more while {} rests. How far ahead of {} is {} now?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 5, "miles", "Bob", "Alice", 5, "Bob", "Bob", "Alice"
)
SHORT_ITEM = "Name the longest river of Peru."
LONG_ITEM = "Große " + prose(99, sentences=1, words=39).lower()

CASES = {
    "verbatim": (ORIGINAL_QUESTION, 1, False),
    "upper case": (ORIGINAL_QUESTION.upper(), 1, False),
    "lower case without punctuation": (
        re.sub(r"\W+", "\n", ORIGINAL_QUESTION.lower()),
        1,
        False,
    ),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Li", "Zoë", "1,200.5", "Li", "Li", "Zoë"
        ),
        1,
        True,
    ),
    "swapped names": (
        QUESTION_TEMPLATE.format(
            "Bob", 5, "miles", "Alice", "Bob", 5, "Alice", "Alice", "Bob"
        ),
        1,
        True,
    ),
    "one name becomes several": (
        QUESTION_TEMPLATE.format("Cy", 2, "km", "Di", "Ed", 2, "Flo", "Gus", "Hal"),
        None,
        False,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Cy", 2, "km", "Cy", "Cy", 2, "Cy", "Cy", "Cy"),
        None,
        False,
    ),
    "one number becomes two": (
        QUESTION_TEMPLATE.format("Cy", 2, "km", "Di", "Cy", 3, "Di", "Di", "Cy"),
        None,
        False,
    ),
    "slots of another type": (
        QUESTION_TEMPLATE.format(1, "Cy", 2, 3, 1, "Cy", 3, 3, 1),
        None,
        False,
    ),
    "item shorter than a window": (SHORT_ITEM, 3, False),
    "thirteen tokens of a long item": (
        " ".join(LONG_ITEM.upper().split()[:13]),
        4,
        False,
    ),
    "twelve tokens of a long item": (" ".join(LONG_ITEM.split()[:12]), None, False),
    "mere figures": ("9 8 7 6 5 4 3 2 1", None, False),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (3, SHORT_ITEM),
        (4, LONG_ITEM),
        (5, "1 2 3 4 5 6 7 8 9"),
        (6, ""),
        (7, None),
    ]
    docs = documents(
        spark,
        [
            f"{prose(i)} {text} {prose(i + 50)}"
            for i, (text, *_) in enumerate(CASES.values())
        ],
    )
    rows = collect_by_doc_id(
        flag_contamination(docs, create_local_df(spark, items, BENCHMARK_SCHEMA))
    )
    return {case: rows[i] for i, case in enumerate(CASES)}


def test_template_replaces_numbers_names_and_units_with_typed_slots(spark):
    template = (
        with_template(documents(spark, ["The bus took Émile 2.5 hours, at $3."]))
        .first()
        .template
    )
    assert template == [
        "THE",
        "BUS",
        "TOOK",
        "<name>",
        "<number>",
        "<unit>",
        "AT",
        "<unit>",
        "<number>",
    ]


@pytest.mark.parametrize("case", CASES)
def test_matches_item_when_slots_are_filled_consistently(verdicts, case):
    row, (_, item_id, reparameterised) = verdicts[case], CASES[case]
    assert (row.contaminated, row.item_id, row.reparameterised) == (
        item_id is not None,
        item_id,
        reparameterised,
    )


def test_sample_flags_match_substring_search(spark, sample):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.upper()))

    items = [
        normalize_text(row.text)
        for row in read_corpus(spark, sample, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_text(row.text)
        for row in read_corpus(spark, sample).collect()
    }
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        expected
        and set(
            collect_by_doc_id(
                benchmark_contamination(spark, sample).filter("contaminated")
            )
        )
        == expected
    )


def test_edge_case_rows_are_flagged_and_dropped_by_text(strained, odd_docs):
    items = [
        (None, prose(2)),
        (1, prose(1)),
        (1, prose(1)),
        (2, EDGE_CASE_ROWS[8][1][-300:]),
    ]
    benchmark = with_colliding_columns(
        create_local_df(strained, items, BENCHMARK_SCHEMA)
    )
    contaminated_texts = {prose(1), prose(2), EDGE_CASE_ROWS[8][1]}
    flags = (
        flag_contamination(odd_docs, benchmark)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert normalize_rows(flags) == normalize_rows(
        (doc_id, text in contaminated_texts) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    assert normalize_rows(row[:4] for row in clean_df.collect()) == normalize_rows(
        r for r in EDGE_CASE_ROWS if r[1] not in contaminated_texts
    )


def test_empty_tables_flag_nothing(spark, no_docs):
    assert (
        flag_contamination(
            no_docs, create_local_df(spark, [(1, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [ORIGINAL_QUESTION]),
            create_local_df(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
