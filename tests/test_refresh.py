"""Tests for the refresh job on real files: input selection, overwrites and skipped runs."""

import gzip
import json
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cupel import schemas
from cupel.errors import MissingColumnError, OverlappingPathsError
from cupel.plans import refresh as jobs
from cupel.plans.maintenance import summarize_status
from cupel.plans.refresh import RunReport
from cupel.sources import parquet_feeds
from cupel.sources.tables import read_gold, read_silver
from tests.samples import CATALOG_CSV, ORDERS_CSV_HEADER, make_order_csv
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    create_session_with_config,
    stop,
    write_files,
)


@dataclass
class RefreshWorkspace:
    """A test directory containing the input root, the catalog, and the silver and gold tables."""

    spark: SparkSession
    root: Path

    def path(self, name: str) -> str:
        return str(self.root / name)

    def refresh(
        self, files: dict[str, str], source: str = "in", **options
    ) -> RunReport:
        write_files(self.root, files)
        paths = map(self.path, (source, "silver", "gold", "catalog.csv"))
        return jobs.refresh(self.spark, *paths, **options)

    def customers(self) -> set[str]:
        return {
            row.customer_name
            for row in read_gold(self.spark, self.path("gold")).collect()
        }

    def silver(self, *columns: str):
        return read_silver(self.spark, self.path("silver")).select(*columns)

    def outputs(self) -> list[dict]:
        return [get_data_file_mtimes(self.root / name) for name in ("silver", "gold")]


@pytest.fixture
def site(spark, tmp_path):
    write_files(tmp_path, {"catalog.csv": CATALOG_CSV})
    # Stale partitions must be removed even when the session uses dynamic partition overwrite.
    session = create_session_with_config(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    return RefreshWorkspace(session, tmp_path)


def test_raw_directory_takes_precedence_over_root_files(site):
    files = {
        "in/raw/a.csv": make_order_csv("Ana"),
        "in/raw/b.CSV": make_order_csv("Ana"),
    }
    report = site.refresh(
        files
        | {"in/raw/_c.csv": make_order_csv("Bo"), "in/d.csv": make_order_csv("Cy")}
    )
    assert report == RunReport(skipped=False, raw_rows=2, customers=1)
    assert site.customers() == {"Ana"}
    assert all(
        name.endswith(".snappy.parquet") for files in site.outputs() for name in files
    )


def test_skips_raw_subdirectories(site):
    site.refresh(
        {
            "in/raw/a.csv": make_order_csv("Ana"),
            "in/raw/day=1/b.csv": make_order_csv("Bo"),
        }
    )
    assert site.customers() == {"Ana"}


def test_falls_back_to_root_files_when_raw_directory_has_no_data(site):
    site.refresh({"in/raw/notes.txt": "call back", "in/d.csv": make_order_csv("Cy")})
    assert site.customers() == {"Cy"}


def test_selects_reader_by_file_format(site):
    write_files(site.root, {"in/raw/d.txt": make_order_csv("Di")})
    typed_table = create_arrow_table("customer_id bigint, product string", [(7, "Pen")])
    pq.write_table(typed_table, site.path("in/raw/c.parquet"))
    json_line = json.dumps({"customer_name": "Bo", "product": "Pen"})
    site.refresh({"in/raw/a.csv": make_order_csv("007"), "in/raw/b.json": json_line})
    assert site.customers() == {"007", "Bo", "7"}


def test_explicit_json_file_keeps_malformed_line_as_order(site):
    # The second line is intentionally truncated.
    lines = '{"id": 1, "customer_name": "Bo", "product": "Pen", "amount": 1.5}\n{"id": 2, "cus\n'
    assert site.refresh({"a.json": lines}, "a.json").raw_rows == 2
    assert_same_rows(
        site.silver("customer_name", "total_price"), [("Bo", 1.5), (None, None)]
    )


def test_runs_without_orders_preserve_existing_outputs(site):
    site.refresh({"in/raw/a.csv": make_order_csv("Ana")})
    outputs_before = site.outputs()
    empty_inputs = dict.fromkeys(
        ["blank/raw/a.csv", "blank/raw/b.json", "text/a.txt"], ""
    )
    empty_inputs["header/raw/a.csv"] = ORDERS_CSV_HEADER
    for source in ("nowhere", "header", "blank", "text", "header/raw/a.csv"):
        assert site.refresh(empty_inputs, source) == RunReport(skipped=True)
    assert site.outputs() == outputs_before


def test_missing_input_file_or_catalog_raises(site, spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        site.refresh({}, "missing.csv")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        RefreshWorkspace(spark, tmp_path / "bare").refresh(
            {"in/a.csv": make_order_csv("Ana")}
        )


def test_missing_product_column_raises_before_writing(site):
    with pytest.raises(MissingColumnError, match="product"):
        site.refresh({"in/a.csv": "id,article\n1,Pen\n"})
    assert site.outputs() == [{}, {}]


def test_reordered_header_raises_and_preserves_existing_outputs(site):
    site.refresh({"in/raw/a.csv": make_order_csv("Ana")})
    outputs_before = site.outputs()
    reordered_csv = (
        "customer_name,id,product,amount,quantity,status\nBo,2,Pen,1,1,NEW\n"
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        site.refresh({"in/raw/b.csv": reordered_csv})
    assert site.outputs() == outputs_before
    assert_same_rows(site.silver("customer_name"), [("Ana",)])


def test_arbitrary_status_values_round_trip(site):
    statuses = [
        "x" * 300,
        "x" * 301,
        "%" * 80,
        "é" * 200,
        "__HIVE_DEFAULT_PARTITION__",
        "NEW",
    ]
    for _ in range(2):
        site.refresh(
            {
                f"in/{n}.csv": make_order_csv("Ana", status)
                for n, status in enumerate(statuses)
            }
        )
        assert_same_rows(site.silver("status"), zip(statuses))
    assert (
        summarize_status(site.spark, site.path("silver"), "x" * 300)
        .first()
        .total_orders
        == 1
    )


def test_every_file_is_loaded_or_reported_and_corrupt_file_preserves_outputs(site):
    file_names = [
        "a.csv",
        "plain",
        "b.txt",
        "json",
        "c.xjson",
        "_draft.csv",
        ".d/e.csv",
        "2023/f.csv",
    ]
    write_files(
        site.root / "in/raw",
        {"empty": "", **{name: make_order_csv(name) for name in file_names}},
    )
    write_files(site.root, {"in/raw/g.JSON": '{"id": "g", "product": "Pen"}'})
    gzipped_csv = gzip.compress(make_order_csv("packed").encode())
    (site.root / "in/raw/h.csv.gz").write_bytes(gzipped_csv)

    def read_skip_reasons() -> dict[str, str]:
        rows = (
            site.spark.read.parquet(site.path("files"))
            .filter("outcome != 'ready'")
            .collect()
        )
        return {row.file_id.partition("/raw/")[2]: row.outcome for row in rows}

    assert site.refresh({}, report_path=site.path("files")).refused_feeds == 7
    assert read_skip_reasons()["h.csv.gz"] == "unsupported"

    assert (
        site.refresh({}, every_file=True, report_path=site.path("files")).refused_feeds
        == 1
    )
    assert site.customers() == {*file_names[:5], "g", "packed"}
    expected_reasons = dict(
        zip([*file_names[5:], "empty"], ["hidden", "hidden", "in_subfolder", "empty"])
    )
    assert read_skip_reasons() == expected_reasons

    outputs_before = site.outputs()
    (site.root / "in/raw/cut-off.gz").write_bytes(gzipped_csv[:-12])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        site.refresh({}, every_file=True)
    assert site.outputs() == outputs_before


@pytest.mark.parametrize("fetched_whole", [0, 1 << 20])
def test_resolves_schema_per_file_within_same_format(site, monkeypatch, fetched_whole):
    monkeypatch.setattr(parquet_feeds, "_FETCHED_WHOLE_BYTES", fetched_whole)
    standard_order = dict(
        zip(schemas.ORDER_FIELDS, ("1", "Ana", "Pen", "1.5", "2", "NEW"))
    )
    reseller_order = {"customer_id": 77, "product": "Pen", "amount": 5}
    for name, order in {"a": standard_order, "b {1}": reseller_order}.items():
        write_files(site.root, {f"in/raw/{name}.json": json.dumps(order)})
        pq.write_table(
            pa.Table.from_pylist([order]), site.path(f"in/raw/{name}.parquet")
        )
    pq.write_table(pa.table({"article": ["Pen"]}), site.path("in/raw/c.parquet"))

    assert site.refresh({}) == RunReport(
        False, raw_rows=4, customers=2, refused_feeds=1
    )
    assert_same_rows(
        site.silver("customer_name", "total_price"), [("Ana", 3.0), ("77", 5.0)] * 2
    )


def test_reads_status_as_string_and_removes_stale_partitions(site):
    site.refresh({"in/a.csv": make_order_csv("Ana", "PENDING")})
    site.refresh({"in/a.csv": make_order_csv("Ana", "01")})
    assert_same_rows(site.silver("status"), [("01",)])
    assert [
        partition_dir.name for partition_dir in (site.root / "silver").glob("status=*")
    ] == ["status=01"]


def test_even_files_writes_small_partition_as_single_file(site):
    site.refresh(
        {f"in/{name}.csv": make_order_csv(name) for name in "abc"}, even_files=True
    )
    assert len(get_data_file_mtimes(site.root / "silver")) == 1


def test_multi_line_allows_newlines_in_quoted_fields(site):
    site.refresh({"in/a.csv": make_order_csv('"two\n""lines"""')}, multi_line=True)
    assert site.customers() == {'two\n"lines"'}


def test_rerun_recovers_from_failure_between_silver_and_gold(site, monkeypatch):
    site.refresh({"in/a.csv": make_order_csv("Ana")})
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(jobs, "to_exact_gold", stop)
        site.refresh({"in/a.csv": make_order_csv("Bo")})
    assert site.customers() == {"Ana"}
    site.refresh({})
    assert site.customers() == {"Bo"}
    assert_same_rows(site.silver("customer_name"), [("Bo",)])


def test_rejects_input_path_inside_output_path(site):
    with pytest.raises(OverlappingPathsError):
        site.refresh({"silver/in/a.csv": make_order_csv("Ana")}, "silver/in")
    assert (site.root / "silver/in/a.csv").exists()


@pytest.mark.parametrize("gold", ["in", "in/raw", "in/raw/gold", "silver/gold"])
def test_rejects_gold_path_overlapping_raw_or_silver(site, gold):
    with pytest.raises(OverlappingPathsError):
        jobs.refresh(site.spark, *map(site.path, ("in", "silver", gold, "catalog.csv")))


def test_refresh_mixed_resolves_schema_per_file(site):
    input_dir = write_files(
        site.root / "in",
        {
            "a.csv": make_order_csv("Ana"),
            "b.CSV": "\r\nAmount,PRODUCT,customer_id\r\n4,Pen,007\r\n",
            "c.json": '{"id": "x", "product": "Pen"}\n{"id": "y", "amount": 2, "quantity": 3}',
            "d.csv": "id,article\n1,Pen\n",
            "e.txt": make_order_csv("Di"),
            "twice.csv": "id,product\nid,product\n",
        },
    )
    typed_table = create_arrow_table(
        "customer_id bigint, product string, amount double", [(8, "Pen", 0.5)]
    )
    pq.write_table(typed_table, f"{input_dir}/f.parquet")
    paths = map(site.path, ("report", "silver", "gold", "catalog.csv"))
    report = jobs.refresh_mixed(site.spark, input_dir, *paths)

    assert report == RunReport(skipped=False, raw_rows=6, customers=6, refused_feeds=2)
    assert_same_rows(
        site.silver("customer_name", "total_price"),
        [("Ana", 3.0), ("007", 4.0), ("x", None), ("y", 6.0), ("8", 0.5), ("id", 0.0)],
    )
    (rejected_file,) = (
        site.spark.read.parquet(site.path("report")).filter("lacks != ''").collect()
    )
    assert (Path(rejected_file.file_id).name, rejected_file.lacks) == (
        "d.csv",
        "product",
    )


def test_loads_only_accepted_raw_files_into_silver(site):
    keys = ["raw/a.csv", "raw/b.txt", "raw/", "c.csv"]
    listing = create_df(
        site.spark,
        "file_id bigint, bucket string, object_key string",
        [
            *((n, "orders-ingest", key) for n, key in enumerate(keys)),
            (4, "other", "raw/a.csv"),
        ],
    )
    orders = create_df(
        site.spark,
        f"{schemas.ORDER_STRING_SCHEMA}, file_id bigint",
        [
            ("1", f"from {file_id}", "Pen", "1", "1", "NEW", file_id)
            for file_id in range(6)
        ],
    )
    catalog = create_df(site.spark, schemas.CATALOG, [])
    paths = [site.path(name) for name in ("verdicts", "silver", "gold")]

    jobs.refresh_validated(listing, orders, catalog, *paths)
    assert site.customers() == {"from 0"}
    validation_results = site.spark.read.parquet(site.path("verdicts")).select(
        "object_key", "status_code"
    )
    assert_same_rows(validation_results, zip(keys, [200, 400, 200, 200]))

    outputs_before = site.outputs()
    assert jobs.refresh_validated(
        listing, orders.filter("file_id > 0"), catalog, *paths
    ).skipped
    assert site.outputs() == outputs_before


def test_refresh_bucket_validates_all_objects_and_loads_only_raw_prefix(site):
    customer_by_key = {
        "raw/a b%20+.csv": "Ana",
        "raw/day=1/b.CSV": "Bo",
        "raw/c.txt": "Cy",
        "d.csv": "Di",
    }
    files = {key: make_order_csv(customer_by_key[key]) for key in customer_by_key} | {
        "raw/e %.csv": "",
        "raw/_f.csv": ORDERS_CSV_HEADER,
    }
    root = write_files(site.root / "the bucket", files)
    paths = [
        f"{root}/verdicts",
        *map(site.path, ("report", "silver", "gold", "catalog.csv")),
    ]

    assert jobs.refresh_bucket(site.spark, root, *paths).raw_rows == 2
    validation_results = site.spark.read.parquet(f"{root}/verdicts").select(
        "object_key", "status_code"
    )
    assert_same_rows(validation_results, zip(files, [200, 200, 400, 200, 200, 200]))
    jobs.refresh_bucket(site.spark, root, *paths)
    assert site.customers() == {"Ana", "Bo"}


def test_gold_supports_very_large_amounts(site):
    site.refresh(
        {"in/a.csv": f"{ORDERS_CSV_HEADER}1,Ana,Pen,1e30,2,NEW\n2,Bo,Pen,1.005,3,NEW\n"}
    )
    gold = read_gold(site.spark, site.path("gold")).drop("last_updated")
    assert_same_rows(gold, [("Ana", 1, 2e30, 2e30), ("Bo", 1, 3.02, 3.02)])
