"""Test that a feed file yields the same orders regardless of block size or input source."""

import pytest
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    repeat,
    spark_partition_id,
)

from cupel.operators import feeds, schema_drift
from cupel.queries import feeds_sql
from cupel.sources.feed_blocks import read_folder_blocks, split_uploads_into_blocks
from tests.support import assert_same_rows, create_session_with_config, write_files


def cleaned(blocks_df):
    parsed_df = feeds.parse_json(blocks_df)
    return feeds.clean_csv(blocks_df).unionByName(
        feeds.clean_json(parsed_df, feeds.aggregate_file_layouts(parsed_df))
    )


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (feeds.scan_csv, feeds_sql.CSV_LINES),
        (feeds.scan_json, feeds_sql.JSON_LINES),
        (feeds.preflight, feeds_sql.FILE_LAYOUTS),
        (schema_drift.csv_column_types, feeds_sql.CSV_COLUMN_TYPES),
        (schema_drift.json_field_types, feeds_sql.JSON_FIELD_TYPES),
    ],
    ids=["csv", "json", "preflight", "csv types", "json types"],
)
def test_reports_are_independent_of_block_size(odd, operator, sql):
    odd.assert_matches(
        operator(split_uploads_into_blocks(odd.table("feed_files"), block_size=60)), sql
    )


def test_orders_are_independent_of_block_size_and_file_splits(odd, tmp_path):
    uploads_df = odd.table("feed_files")
    expected = cleaned(split_uploads_into_blocks(uploads_df)).collect()
    assert_same_rows(
        cleaned(split_uploads_into_blocks(uploads_df, block_size=1)), expected
    )

    write_files(tmp_path, {row.object_key: row.body for row in uploads_df.collect()})
    small_split_config = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "0",
    }
    blocks_df = read_folder_blocks(
        create_session_with_config(odd.spark, small_split_config), f"{tmp_path}/raw"
    )
    file_id = regexp_extract("file_id", r"(\d+)\.\w+$", 1).cast("bigint")
    assert_same_rows(cleaned(blocks_df).withColumn("file_id", file_id), expected)


def test_large_file_is_parsed_in_parallel_when_table_has_many_splits(spark):
    session = create_session_with_config(
        spark, {"spark.sql.files.maxPartitionBytes": "1"}
    )
    body = concat(lit("id,product\n"), repeat(lit("1,Pen\n"), 5000)).alias("body")
    upload_df = (
        session.range(1)
        .toDF("file_id")
        .select("*", lit("a.csv").alias("object_key"), body)
    )
    lines_df = feeds.scan_csv(split_uploads_into_blocks(upload_df, block_size=600))
    partition_sizes = [
        row["count"] for row in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000 and max(partition_sizes) < 1000
