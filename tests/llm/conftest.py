import pytest

from custometry.execution import create_local_df
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_colliding_columns


@pytest.fixture(scope="session")
def odd_docs(strained, tmp_path_factory):
    """Documents with nulls, ties, duplicates, very long texts and column name collisions, with broadcast joins disabled."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_colliding_columns(
        create_local_df(strained, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    ).repartition(3).write.parquet(path)
    return strained.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_df(spark, [], DOCUMENT_SCHEMA)
