import random
from collections import Counter, defaultdict

import pytest

from custometry.execution import create_local_df
from custometry.llm.corpus import read_corpus
from custometry.llm.mixing import cyclic_weights, fixed_weights, plan_mix
from custometry.llm.queries import source_mix
from custometry.llm.queries_sql import MIX_TARGETS
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    collect_by_doc_id,
)

BUDGETS = (0.1, 0.5, 1.0, 9.0)


@pytest.fixture(scope="module")
def uneven_mix(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 3_000
        + ["warm"] * 700
        + ["tiny"] * 5
        + [None] * 300
        + ["unnamed"] * 50
    )
    rows = [
        (i, "w " * rng.randint(1, 40), "en", source) for i, source in enumerate(sources)
    ]
    weights = fixed_weights(
        {"hot": 1.0, "warm": 2.0, "tiny": 3.0, None: 0.5, "absent": 4.0}
    )
    return plan_mix(create_local_df(spark, rows, DOCUMENT_SCHEMA), weights, BUDGETS)


def test_targets_match_iterative_redistribution_under_source_caps(spark, sample):
    assert_agrees_with_sql(
        source_mix(spark, sample), MIX_TARGETS, documents=read_corpus(spark, sample)
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_threshold_sampling_matches_sorting_by_random_draw(uneven_mix, budget):
    rows = collect_by_doc_id(uneven_mix.by_document(budget))
    draws = collect_by_doc_id(uneven_mix.sizes)
    by_source = defaultdict(list)
    for row in sorted(rows.values(), key=lambda row: draws[row.doc_id].draw):
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        epochs, remainder = divmod(
            int(source_rows[0].target + 0.5), source_rows[0].source_size
        )
        for row in source_rows:
            assert row.copies == epochs + (2 * remainder > row.size) <= 3
            remainder -= row.size
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 20.5
        )
    assert by_source["tiny"][0].target == 3 * by_source["tiny"][0].source_size
    assert by_source["unnamed"][0].target == 0


def test_smaller_budget_samples_subset_of_larger_budget(uneven_mix):
    mixes = [collect_by_doc_id(uneven_mix.by_document(budget)) for budget in BUDGETS]
    assert all(a[i].copies <= b[i].copies for a, b in zip(mixes, mixes[1:]) for i in a)
    with pytest.raises(ValueError, match="not for 0.7"):
        uneven_mix.by_document(0.7)


def test_edge_case_rows_are_all_counted_and_sampled_unchanged(odd_docs):
    mix = plan_mix(odd_docs, cyclic_weights([1, 2, 3]))
    assert_agrees_with_sql(mix.by_document(), MIX_TARGETS, documents=odd_docs)
    mixed_df = mix.apply(odd_docs)
    rows = mixed_df.collect()
    assert mixed_df.columns == odd_docs.columns and {row[:4] for row in rows} <= set(
        EDGE_CASE_ROWS
    )
    planned_copies = Counter(
        row.doc_id for row in mix.by_document().collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in rows) == planned_copies


def test_empty_input_returns_empty_mix(no_docs):
    mix = plan_mix(no_docs, cyclic_weights([1]))
    assert mix.by_document().count() == mix.apply(no_docs).count() == 0
