from collections import Counter

import pytest

import corpus_pipeline
from custometry.llm.corpus import read_corpus
from custometry.llm.decontamination import flag_contamination
from custometry.llm.simhash import find_near_duplicate_groups
from tests.llm.corpora import collect_by_doc_id


def test_each_stage_consumes_previous_stage_output(spark, sample, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.OUTPUT_DIR_CONF_KEY, str(tmp_path))
    index = corpus_pipeline.run(session, sample).collect()
    docs = read_corpus(spark, sample)
    benchmark = read_corpus(spark, sample, "benchmark")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == docs.dtypes and df.subtract(docs).isEmpty() for df in stage_dfs
    )
    filtered_df, deduped_df, clean_df, mixed_df = stage_dfs

    labels = read_corpus(spark, sample, "labels").collect()
    filtered_rows = collect_by_doc_id(filtered_df)
    assert sum(row.doc_id in filtered_rows for row in labels if not row.quality) <= 2
    assert (
        sum(
            row.doc_id not in filtered_rows
            for row in labels
            if row.quality and not row.toxic
        )
        <= 3
    )
    assert (
        set(collect_by_doc_id(deduped_df))
        == {
            row.component_id
            for row in find_near_duplicate_groups(filtered_df).collect()
        }
        != set(filtered_rows)
    )
    contaminated_ids = set(
        collect_by_doc_id(
            flag_contamination(deduped_df, benchmark).filter("contaminated")
        )
    )
    assert (
        contaminated_ids
        and set(collect_by_doc_id(clean_df))
        == set(collect_by_doc_id(deduped_df)) - contaminated_ids
    )
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        set(copies) < set(collect_by_doc_id(clean_df)) and 1 < max(copies.values()) <= 3
    )
    assert Counter(row.doc_id for row in index) == copies and list(
        (tmp_path / "tokens").glob("*.zst")
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_inputs(
    request, spark, tiny, tmp_path, table
):
    docs = request.getfixturevalue(table)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_corpus(spark, tiny, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    written_ids = set(collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path))))
    assert (
        written_ids <= set(collect_by_doc_id(docs)) - {3, 5, 6}
        and bool(written_ids) != docs.isEmpty()
    )
