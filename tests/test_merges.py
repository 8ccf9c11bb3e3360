"""Tests that table merges are order-independent, idempotent and recover from failure at any step."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cupel.errors import ForeignTableError
from cupel.operators.clean import clean_raw_orders
from cupel.operators.enrich import to_silver
from cupel.plans.incremental import (
    CatalogHistory,
    CurrentOrders,
    IncrementalGold,
    SyncedUploads,
)
from cupel.plans.validation import quarantine_orders
from cupel.queries import incremental_sql
from cupel.sinks import merge
from tests.samples import make_weekly_upload
from tests.support import (
    Stopped,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    measured,
    stop,
)

COUNT_SCHEMA = "key int, total bigint"


def summed(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def add(table, batch_id, rows):
    partitions = [str(row.key) for row in rows.collect()]
    return table.merge(
        batch_id, lambda existing: summed(existing.union(rows)), partitions
    )


def create_unit_counts_df(spark, *keys):
    return create_df(spark, COUNT_SCHEMA, [(key, 1) for key in keys])


@pytest.fixture
def table(spark, tmp_path):
    return merge.CopyOnWriteTable(
        spark, str(tmp_path), COUNT_SCHEMA, "part", col("key")
    )


@pytest.fixture
def batches(odd):
    """Return (batch ID, orders) pairs of whole uploads, out of order and with one batch replayed."""
    orders = odd.table("raw_orders")
    return [
        (batch_id, orders.filter(col("file_id") % 3 == batch_id))
        for batch_id in (2, 0, 2, 1)
    ]


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    add(table, "a", create_unit_counts_df(spark, 1, 2))
    mtimes_before = get_data_file_mtimes(tmp_path / "part=1")
    assert add(table, "b", create_unit_counts_df(spark, 2, 3))
    assert not add(table, "b", create_unit_counts_df(spark, 2, 3))
    assert get_data_file_mtimes(tmp_path / "part=1") == mtimes_before
    assert spark.read.parquet(f"{tmp_path}/_changes/staged").isEmpty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("part"), [(1, 1), (2, 2), (3, 1)]
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (merge.storage, "write_note"),
        (merge, "overwrite_partitions"),
        (merge.CommitLog, "add"),
        (merge.StagingArea, "clear"),
    ],
    ids=["after staging", "before publishing", "after publishing", "after the receipt"],
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, table, monkeypatch, owner, step
):
    add(table, 0, create_unit_counts_df(spark, 1, 2))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, stop)
        add(table, 1, create_unit_counts_df(spark, 2, 3))
    add(table, 1, create_unit_counts_df(spark, 2, 3))
    assert_same_rows(table.read(), [(1, 1), (2, 2), (3, 1)])


def test_interrupted_first_batch_is_applied_exactly_once(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge.CommitLog, "add", stop)
        add(table, 0, create_unit_counts_df(spark, 1))
    assert table.read().isEmpty()
    add(table, 0, create_unit_counts_df(spark, 1))
    assert_same_rows(table.read(), [(1, 1)])


def test_merge_can_delete_all_rows_in_partition(spark, table):
    add(table, 0, create_unit_counts_df(spark, 1, 2))
    table.merge(1, lambda existing: existing.limit(0), ["1"])
    assert_same_rows(table.read(), [(2, 1)])


def test_merge_rejects_foreign_table(spark, table, tmp_path):
    create_unit_counts_df(spark, 9).write.parquet(str(tmp_path), mode="append")
    with pytest.raises(ForeignTableError):
        add(table, 0, create_unit_counts_df(spark, 1))


@pytest.fixture
def folded(spark, tmp_path):
    table = merge.MergeOnReadTable(spark, str(tmp_path), COUNT_SCHEMA, summed)
    table.add(0, create_unit_counts_df(spark, 1, 2))
    return table


def test_appended_batch_is_visible_only_after_commit(spark, folded, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge.CommitLog, "add", stop)
        folded.add(1, create_unit_counts_df(spark, 2))
    assert_same_rows(folded.read(), [(1, 1), (2, 1)])
    folded.add(2, create_unit_counts_df(spark, 3))
    assert_same_rows(folded.read(), [(1, 1), (2, 1), (3, 1)])
    assert folded.add(1, create_unit_counts_df(spark, 2)) and not folded.add(
        1, create_unit_counts_df(spark, 2)
    )
    assert_same_rows(folded.read(), [(1, 1), (2, 2), (3, 1)])


def test_interrupted_compaction_loses_no_data(spark, folded, tmp_path, monkeypatch):
    folded.add(1, create_unit_counts_df(spark, 2))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge.StagingArea, "clear", stop)
        folded.compact()
    assert_same_rows(folded.read(), [(1, 1), (2, 2)])
    assert folded.add(2, create_unit_counts_df(spark, 3)) and not folded.add(
        1, create_unit_counts_df(spark, 2)
    )
    stored = spark.read.parquet(f"{tmp_path}/batches")
    assert_same_rows(stored, [(1, 1, "compacted"), (2, 2, "compacted"), (3, 1, "2")])
    assert spark.read.parquet(f"{tmp_path}/_changes/staged").isEmpty()


def test_incremental_gold_io_is_bounded_by_batch_size(spark, tmp_path):
    silver = spark.range(20_000).selectExpr(
        "id", "string(id) customer_name", "1D total_price"
    )
    gold = IncrementalGold(spark, str(tmp_path))
    gold.start(silver)
    batch = create_df(
        spark, silver.schema.toDDL(), [(key, str(key), 2.0) for key in range(200)]
    )
    with measured(spark) as metrics:
        gold.add(0, batch)
    assert metrics.rows_written == 200 and metrics.rows_read <= 200
    assert_same_rows(
        gold.read().groupBy("total_spent").count(), [(1.0, 19_800), (3.0, 200)]
    )


def test_later_batches_do_not_rescan_earlier_orders(spark, tmp_path):
    current = CurrentOrders(spark, f"{tmp_path}/current", f"{tmp_path}/side")
    synced = SyncedUploads(spark, f"{tmp_path}/synced")
    listing = create_df(
        spark, "object_key string", [(f"raw/{number}.csv",) for number in range(20)]
    )
    rows_read = []
    for batch_id in range(20):
        with measured(spark) as metrics:
            current.upsert(batch_id, make_weekly_upload(spark, batch_id))
            synced.sync(batch_id, make_weekly_upload(spark, batch_id), listing)
        rows_read.append(metrics.rows_read)
    assert rows_read[-1] < 1.1 * rows_read[1]
    assert current.read().count() == synced.read().count() == 20 * 500


def test_incremental_gold_handles_out_of_order_and_replayed_batches(
    odd, batches, tmp_path
):
    gold = IncrementalGold(odd.spark, str(tmp_path))
    gold.start(odd.table("silver_archive"))
    for batch_id, uploads in batches:
        gold.add(
            batch_id,
            to_silver(clean_raw_orders(uploads), odd.table("product_catalog"), ""),
        )
    odd.assert_matches(gold.read().drop("last_updated"), incremental_sql.MERGED_GOLD)


def test_incremental_gold_updates_timestamp_only_for_customers_in_batch(
    spark, tmp_path
):
    schema = "id string, customer_name string, total_price double"
    gold = IncrementalGold(spark, str(tmp_path))
    gold.start(
        create_df(spark, schema, [("1", "Ana", 1.0), ("2", "Bo", 1.0)]),
        datetime(2024, 1, 1),
    )
    gold.add(0, create_df(spark, schema, [("3", "Bo", 1.0)]), datetime(2024, 1, 2))
    assert_same_rows(
        gold.read().select("customer_name", "last_updated"),
        [("Ana", "2024-01-01T00:00:00.000Z"), ("Bo", "2024-01-02T00:00:00.000Z")],
    )


def test_current_orders_handle_out_of_order_and_replayed_batches(
    odd, batches, tmp_path
):
    orders = CurrentOrders(odd.spark, f"{tmp_path}/orders", f"{tmp_path}/side")
    for batch_id, uploads in batches:
        orders.upsert(batch_id, uploads)
    odd.assert_matches(orders.read(), incremental_sql.CURRENT_ORDERS)
    odd.assert_matches(
        odd.spark.read.parquet(f"{tmp_path}/side").select("file_id", "line_no"),
        "SELECT file_id, line_no FROM raw_orders WHERE coalesce(id, '') = ''",
    )


def test_synced_uploads_handle_out_of_order_replayed_and_redelivered_batches(
    odd, batches, tmp_path
):
    listing = odd.table("bucket_listing").filter("bucket = 'orders-ingest'")
    synced = SyncedUploads(odd.spark, str(tmp_path))
    for batch_id, uploads in [*batches, (3, batches[0][1])]:
        synced.sync(batch_id, uploads, listing)
    odd.assert_matches(
        synced.read().drop("uploaded_at"), incremental_sql.LINES_OF_CURRENT_FILES
    )
    synced.compact()
    assert (
        odd.spark.read.parquet(f"{tmp_path}/lines/batches").count()
        == synced.read().count()
        > 0
    )

    synced.sync(4, odd.table("raw_orders").limit(0), listing.limit(0))
    assert synced.read().isEmpty()


def test_catalog_history_applies_each_edition_once_and_in_order(odd, tmp_path):
    editions = odd.table("catalog_editions")
    history = CatalogHistory(odd.spark, str(tmp_path))
    assert history.apply(editions.filter("hour(published_at) <= 3")) == 2
    assert history.apply(editions) == 3
    assert history.apply(editions) == 0
    with pytest.raises(ValueError, match="older than the history"):
        history.apply(
            editions.withColumn("published_at", expr("published_at - INTERVAL 1 DAY"))
        )
    odd.assert_matches(history.read(), incremental_sql.CATALOG_VERSIONS)


def test_every_row_is_either_accepted_or_quarantined(odd, tmp_path):
    orders = odd.table("raw_orders")
    accepted, quarantined = quarantine_orders(orders, str(tmp_path / "checked"))
    assert not accepted.isEmpty()
    assert_same_rows(accepted.unionByName(quarantined.drop("reasons")), orders)
