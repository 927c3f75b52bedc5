from pathlib import Path

import pytest
from pyspark.sql import functions as F

from custometry.execution import VerificationError, create_local_df
from custometry.sources.extract import read_table
from custometry.sources.partitioned import PartitionedTable
from custometry.sources.publishing import get_latest_publication, publish_tables
from custometry.sources.schemas import SchemaError
from tests.compare import assert_rows_equal
from tests.rows import read_all_files, write_rows

SCHEMA = "key int, value string"


def with_failing_column(df):
    return df.withColumn(
        "value", F.raise_error(F.lit("made-up failure")).cast("string")
    )


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = create_local_df(
        spark, [(1, 2, "core")], "item_id int, product_name int, product_layer string"
    )
    invalid_df.write.parquet(f"{tmp_path}/catalogue_items.parquet")
    with pytest.raises(
        SchemaError,
        match="items: product_name is int, expected string; product_class is missing",
    ):
        read_table(spark, tmp_path, "catalogue_items")


def test_schema_is_revalidated_when_table_changes(spark, extract):
    data_dir = extract()
    read_table(spark, data_dir, "catalogue_items")
    write_rows(Path(data_dir, "catalogue_items.parquet"), "crm_accounts", [])
    with pytest.raises(SchemaError, match="item_id is missing"):
        read_table(spark, data_dir, "catalogue_items")


def test_publication_is_committed_only_when_complete_and_verified(spark, tmp_path):
    out_dir = str(tmp_path)
    df = create_local_df(spark, [(1, "a"), (2, None)], SCHEMA)
    with pytest.raises(FileNotFoundError):
        get_latest_publication(spark, out_dir)
    first_publication = publish_tables(
        {"all": df, "none": df.limit(0)}, out_dir, week="1"
    )

    def fail_verification(_):
        raise VerificationError("made-up objection")

    with pytest.raises(Exception, match="made-up failure"):
        publish_tables({"all": df, "none": with_failing_column(df)}, out_dir)
    with pytest.raises(VerificationError):
        publish_tables({"all": df}, out_dir, fail_verification)

    latest = get_latest_publication(spark, out_dir)
    assert latest.manifest == first_publication.manifest
    assert (latest.rows("all"), latest.rows("none"), latest.read("none").count()) == (
        2,
        0,
        0,
    )
    assert_rows_equal(latest.read("all"), [(1, "a"), (2, None)])


def test_replacing_partitions_does_not_modify_existing_files(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.replace(create_local_df(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    original_files = read_all_files(tmp_path)
    table.replace(
        table.read([1]).withColumn("value", F.upper("value")), [1, 2], batch_id=4
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(with_failing_column(table.read()), batch_id=5)

    reopened = PartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    assert_rows_equal(reopened.read(), [(1, "A"), (3, "c")])
    assert (reopened.partitions, reopened.has_batch(4), reopened.has_batch(5)) == (
        ["1", "2", "3"],
        True,
        False,
    )
    with pytest.raises(RuntimeError, match="back at 0"):
        reopened.has_batch(0)
    assert original_files.items() <= read_all_files(tmp_path).items()


def test_concurrent_write_conflict_rejects_second_writer(spark, tmp_path):
    first_writer, second_writer = (
        PartitionedTable(spark, str(tmp_path), SCHEMA, "key") for _ in range(2)
    )
    first_writer.replace(create_local_df(spark, [(1, "first")], SCHEMA))
    with pytest.raises(RuntimeError, match="Another run"):
        second_writer.replace(create_local_df(spark, [(1, "second")], SCHEMA))
    assert_rows_equal(
        PartitionedTable(spark, str(tmp_path), SCHEMA, "key").read(), [(1, "first")]
    )


def test_reopening_table_with_different_partitioning_raises(spark, tmp_path):
    PartitionedTable(spark, str(tmp_path), SCHEMA, "key % 2").replace(
        create_local_df(spark, [(3, "a")], SCHEMA)
    )
    with pytest.raises(ValueError, match="key % 2"):
        PartitionedTable(spark, str(tmp_path), SCHEMA, "key % 4")
