"""Tests that compaction, clustering and conversion change the file layout but preserve rows."""

import pytest
from pyspark.sql.functions import lit

from cupel.errors import (
    ForeignTableError,
    OverlappingPathsError,
    UnavailableFormatError,
)
from cupel.operators.listing import plan_compaction_groups
from cupel.plans import maintenance
from cupel.queries import maintenance as queries
from cupel.queries.maintenance_sql import (
    ARCHIVE_BY_STATUS,
    REPAIRED_ARCHIVE,
    STORED_ARCHIVE,
)
from cupel.sinks import merge
from cupel.sinks.layout import compute_file_statistics
from cupel.sinks.tables import overwrite_parquet, overwrite_silver
from cupel.sources.tables import read_silver
from tests.support import (
    Stopped,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    stop,
)


@pytest.fixture
def silver_path(odd, tmp_path):
    path = str(tmp_path / "silver")
    overwrite_parquet(odd.table("silver_archive").repartition(6), path, "status")
    return path


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def file_range_contains(file_stats, label: str, value: str) -> bool:
    low = file_stats[f"min_{label}"]
    high = file_stats[f"max_{label}"]
    return low is not None and low <= value <= high


def assert_disjoint_ranges(files):
    ranges = [file for file in files if file.min_name is not None]
    assert all(prev.max_name < curr.min_name for prev, curr in zip(ranges, ranges[1:]))


def test_compaction_writes_one_file_per_small_partition(lake, tmp_path, target):
    source = str(tmp_path / "fragmented")
    overwrite_parquet(lake.table("silver_archive").repartition(6), source, "status")
    report = maintenance.compact_silver(lake.session(), source, target)
    lake.assert_matches(report.drop("files_before", "files_after"), ARCHIVE_BY_STATUS)
    assert all(1 == row.files_after <= row.files_before for row in report.collect())


def test_compaction_splits_large_partition_across_files(odd, silver_path, target):
    source_mtimes = get_data_file_mtimes(silver_path)
    report = maintenance.compact_silver(
        odd.spark, silver_path, target, target_bytes=12_000
    )
    file_counts = {
        row.status: (row.files_after, row.files_before) for row in report.collect()
    }
    assert 1 < file_counts["COMPLETED"][0] < file_counts["COMPLETED"][1]
    assert sum(after for after, _ in file_counts.values()) == len(
        get_data_file_mtimes(target)
    )
    odd.assert_matches(read_silver(odd.spark, target), STORED_ARCHIVE)
    assert get_data_file_mtimes(silver_path) == source_mtimes


def test_clustering_writes_balanced_files_with_disjoint_customer_ranges(lake):
    files = sorted(lake.run(queries.silver_cluster_by_customer).collect())
    row_counts = dict(
        lake.rows("SELECT customer_name, count(*) FROM silver_archive GROUP BY 1")
    )
    total_rows = sum(row_counts.values())
    max_customer_rows = max(row_counts.values(), default=0)
    null_name_count = row_counts.pop(None, 0)

    assert [file.file_no for file in files] == list(range(1, len(files) + 1))
    assert len(files) <= 16
    assert_disjoint_ranges(files)
    assert sum(file.row_count for file in files) == total_rows
    for file in files:
        names_in_range = (
            name for name in row_counts if file_range_contains(file, "name", name)
        )
        assert file.null_names == (null_name_count if file.file_no == 1 else 0)
        assert file.row_count == file.null_names + sum(
            map(row_counts.get, names_in_range)
        )
        assert file.row_count <= total_rows / 4 + max_customer_rows


def test_z_order_enables_file_skipping_on_either_column(typical):
    files = typical.run(queries.silver_zorder_layout).collect()
    assert (
        sum(file.row_count for file in files) == typical.table("silver_archive").count()
    )
    for column in ("customer_name", "product"):
        values = (
            typical.table("silver_archive").select(column).dropna().distinct().collect()
        )
        reads = sum(
            file_range_contains(file, column, value)
            for (value,) in values
            for file in files
        )
        assert reads / len(values) < len(files) / 3


def test_z_order_preserves_all_rows(odd, silver_path, target):
    maintenance.z_order_silver(odd.spark, silver_path, target, min_files=4)
    odd.assert_matches(read_silver(odd.spark, target), STORED_ARCHIVE)


def test_z_order_of_empty_table_reports_no_files(empty):
    assert empty.run(queries.silver_zorder_layout).isEmpty()


def test_rebuild_gold_overwrites_target_with_disjoint_files(odd, silver_path, target):
    expected = (
        maintenance.rebuild_gold(odd.spark, silver_path, target)
        .drop("last_updated")
        .collect()
    )
    assert len(get_data_file_mtimes(target)) == 1
    gold = maintenance.rebuild_gold(odd.spark, silver_path, target, files=4)
    files = sorted(compute_file_statistics(gold, name="customer_name").collect())
    assert len(files) == 4
    assert_disjoint_ranges(files)
    assert_same_rows(gold.drop("last_updated"), expected)


def test_conversion_overwrites_target_in_requested_format(odd, silver_path, target):
    source_mtimes = get_data_file_mtimes(silver_path)
    odd.spark.range(3).write.orc(target)
    converted = maintenance.convert_silver(odd.spark, silver_path, target, "orc")
    odd.assert_matches(converted, STORED_ARCHIVE)
    assert get_data_file_mtimes(silver_path) == source_mtimes


@pytest.mark.parametrize("job", [maintenance.rebuild_gold, maintenance.convert_silver])
def test_unavailable_format_raises_and_leaves_target_unchanged(
    spark, silver_path, target, job
):
    spark.range(3).write.parquet(target)
    mtimes_before = get_data_file_mtimes(target)
    with pytest.raises(UnavailableFormatError, match="no_such_format"):
        job(spark, silver_path, target, "no_such_format")
    assert get_data_file_mtimes(target) == mtimes_before


def test_compaction_rejects_target_overlapping_source(spark, silver_path, tmp_path):
    for target in (
        silver_path,
        f"{silver_path}/copy",
        str(tmp_path),
        f"file://{silver_path}/",
    ):
        with pytest.raises(OverlappingPathsError):
            maintenance.compact_silver(spark, silver_path, target)


def test_reenrichment_is_idempotent(odd, silver_path):
    diff_sql = (
        f"SELECT count(*) FROM (({STORED_ARCHIVE}) EXCEPT ALL ({REPAIRED_ARCHIVE}))"
    )
    editions = odd.table("catalog_editions")
    assert [
        (maintenance.reenrich_silver(odd.spark, silver_path, editions),)
    ] == odd.rows(diff_sql)
    assert odd.spark.read.parquet(f"{silver_path}/_changes/staged").isEmpty()
    mtimes_before = get_data_file_mtimes(silver_path)
    assert maintenance.reenrich_silver(odd.spark, silver_path, editions) == 0
    assert get_data_file_mtimes(silver_path) == mtimes_before
    odd.assert_matches(read_silver(odd.spark, silver_path), REPAIRED_ARCHIVE)


def test_compaction_plan_groups_small_files_by_target_size(spark):
    sizes = {
        "a/1.csv": 4,
        "a/2.csv": 4,
        "a/3.csv": 50,
        "a/4.csv": 4,
        "a/5.csv": 4,
        "a/6.csv": 1,
    }
    sizes |= dict.fromkeys(["a/7.json", "c/1.csv", "a/_draft.csv", "c/.2.csv"], 1)
    rows = [("b", key, size) for key, size in sizes.items()]
    listing = create_df(
        spark, "bucket string, object_key string, size_bytes bigint", rows
    )
    assert_same_rows(
        plan_compaction_groups(listing, target_bytes=10, small_file_bytes=5).drop(
            "bucket", "format"
        ),
        [("a/", 0, 3, 12, "a/1.csv", "a/4.csv"), ("a/", 1, 2, 5, "a/5.csv", "a/6.csv")],
    )


def test_reenrichment_rejects_streaming_silver_table(odd, target):
    first_batch = odd.table("silver_archive").selectExpr("*", "0 AS batch")
    overwrite_parquet(first_batch, target, "status", "batch")
    with pytest.raises(ForeignTableError):
        maintenance.reenrich_silver(odd.spark, target, odd.table("catalog_editions"))


def test_interrupted_reenrichment_is_not_resumed_after_overwrite(
    odd, silver_path, monkeypatch
):
    editions = odd.table("catalog_editions")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge, "overwrite_partitions", stop)
        maintenance.reenrich_silver(odd.spark, silver_path, editions)
    overwrite_silver(
        odd.table("silver_archive").withColumn("supplier", lit("New")), silver_path
    )
    assert maintenance.reenrich_silver(odd.spark, silver_path, editions) == 0
    assert_same_rows(
        read_silver(odd.spark, silver_path).select("supplier").distinct(), [("New",)]
    )
