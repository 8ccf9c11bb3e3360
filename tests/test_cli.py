"""End-to-end CLI tests, from arguments to output tables."""

import json

import pytest

from cupel import cli
from cupel.plans.incremental import IncrementalGold
from cupel.queries import events_sql
from cupel.sources.tables import read_gold, table_path
from tests.samples import CATALOG_CSV, detail, make_order_csv
from tests.support import assert_same_rows, write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a job with keyword options and returns its stdout."""
    write_files(
        tmp_path, {"catalog.csv": CATALOG_CSV, "in/raw/a.csv": make_order_csv("Ana")}
    )

    def run_job(job, **options):
        cli.main(
            [
                job,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_job


@pytest.fixture
def layers(tmp_path):
    names = {
        "silver_path": "silver",
        "gold_path": "gold",
        "catalog_path": "catalog.csv",
    }
    return {option: str(tmp_path / name) for option, name in names.items()}


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"usage: cupel {job}" in capsys.readouterr().out


def test_refresh_then_rebuild(spark, run, layers, tmp_path):
    report = json.loads(run("refresh", input_path=tmp_path / "in", **layers))
    assert report == {
        "skipped": False,
        "raw_rows": 1,
        "customers": 1,
        "refused_feeds": 0,
    }

    rebuilt_path = str(tmp_path / "rebuilt")
    run(
        "rebuild-gold",
        silver_path=layers["silver_path"],
        gold_path=rebuilt_path,
        run_time="2024-05-06",
    )
    assert_same_rows(
        read_gold(spark, rebuilt_path),
        [("Ana", 1, 3.0, 3.0, "2024-05-06T00:00:00.000Z")],
    )


def test_watch_refreshes_on_an_accepted_file(spark, run, layers, tmp_path):
    write_files(tmp_path, {"events/1.json": detail("raw/2023/b.csv", bucket="shop")})
    write_files(tmp_path, {"in/raw/2023/b.csv": make_order_csv("Bo")})
    paths = {
        f"{name}_path": tmp_path / name for name in ("events", "verdicts", "checkpoint")
    }
    run("watch", input_path=tmp_path / "in", bucket="shop", **paths, **layers)
    assert read_gold(spark, layers["gold_path"]).count() == 2


def test_events_are_validated_from_a_table(odd, run, tmp_path):
    events_path = table_path(odd.path, "file_events")
    results_path = f"{tmp_path}/verdicts"
    paths = {"events_path": events_path, "verdicts_path": results_path}
    assert "REJECTED" in run("validate-events", events_format="parquet", **paths)
    stored_df = odd.spark.read.parquet(results_path).drop(
        "event_time", "sent_at", "body"
    )
    odd.assert_matches(stored_df, events_sql.EVENT_VALIDATION_RESULTS)


def test_ingest_handles_files_with_mixed_schemas(spark, run, layers, tmp_path):
    reseller_csv = "amount,product,customer_id\n4,Pen,007\n"
    invalid_csv = "id,article\n1,Pen\n"
    input_dir = write_files(
        tmp_path / "in/raw", {"b [1].csv": reseller_csv, "c.csv": invalid_csv}
    )
    run("ingest", folder=input_dir, checkpoint_path=tmp_path / "checkpoint", **layers)
    assert "007" in run("compact-gold", gold_path=layers["gold_path"])
    gold_df = IncrementalGold(spark, layers["gold_path"]).read()
    assert_same_rows(
        gold_df.select("customer_name", "total_spent"), [("Ana", 3.0), ("007", 4.0)]
    )
    (rejected_file,) = (
        spark.read.parquet(f"{tmp_path}/silver_files").filter("lacks != ''").collect()
    )
    assert rejected_file.file_id.endswith("/c.csv") and rejected_file.lacks == "product"


def test_ingest_accepts_explicit_schema(spark, run, layers, tmp_path):
    input_dir = write_files(
        tmp_path / "reseller", {"a.csv": "customer_id,product\n007,Pen\n"}
    )
    schema = "customer_id bigint, product string"
    run(
        "ingest",
        folder=input_dir,
        schema=schema,
        checkpoint_path=tmp_path / "checkpoint",
        **layers,
    )
    assert (
        IncrementalGold(spark, layers["gold_path"]).read().first().customer_name == "7"
    )


def test_ingest_rejects_files_with_mismatched_schema(spark, layers, tmp_path):
    def ingest(files):
        input_dir = str(write_files(tmp_path / "shop", files))
        options = {
            "checkpoint_path": f"{tmp_path}/checkpoint",
            "multi_line": True,
            **layers,
        }
        cli.ingest(spark, input_dir, **options).awaitTermination()

    write_files(tmp_path, {"catalog.csv": CATALOG_CSV})
    ingest(
        {
            "swapped.csv": "id,product,customer_name,amount,quantity,status\n1,Pen,Bo,9,1,NEW\n"
        }
    )
    order_csv = (
        'ID,customer_name,product,amount,quantity,status\n2,"Ana\nLee",Pen,2,3,NEW\n'
    )
    ingest({"b [1] 5%+.csv": order_csv, "short.csv": "id,product\n3,Pen\n"})

    gold_df = IncrementalGold(spark, layers["gold_path"]).read()
    assert_same_rows(
        gold_df.select("customer_name", "total_spent"), [("Ana\nLee", 6.0)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/silver_files").filter(
        "outcome = 'other_layout'"
    )
    file_names = sorted(row.file_id.rsplit("/", 1)[1] for row in rejected_df.collect())
    assert file_names == ["short.csv", "swapped.csv"]


def test_query_prints_or_writes_results(odd, run, tmp_path):
    assert "raw_folder" in run("query", name="select_input_files", data_dir=odd.path)
    run(
        "query",
        name="select_input_files",
        data_dir=odd.path,
        output_path=tmp_path / "result",
    )
    odd.assert_matches(
        odd.spark.read.parquet(f"{tmp_path}/result"), events_sql.INPUT_FILES
    )
