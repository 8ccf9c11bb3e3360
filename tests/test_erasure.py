"""Test erasure of dormant customers from all silver and gold files. All names are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel import schemas
from cupel.plans import erasure, maintenance
from cupel.sinks.merge import StagingArea
from cupel.sinks.tables import overwrite_parquet, overwrite_silver
from cupel.sources.tables import read_gold, read_silver
from tests.support import Stopped, assert_same_rows, create_df, stop

ROWS = [
    (" Gone ", "Gone", "NEW", "2023-01-05"),
    ("7", "Gone", "x" * 300, "2023-06-30"),
    ("Gone?", "Recent", "NEW", "2023-01-05"),
    ("8", "Recent", None, "2023-07-01"),
    ("9", "Back", "NEW", "2023-01-05"),
    ("10", None, "NEW", "2023-01-05"),
]


def cleared_then_stopped(rows, path, *columns):
    """Simulate an overwrite that is killed after deleting the old files."""
    stop(overwrite_parquet(rows.limit(0), path, *columns))


@pytest.mark.parametrize(
    "failure",
    [
        None,
        (erasure, "overwrite_parquet", cleared_then_stopped),
        (StagingArea, "clear", stop),
        (erasure, "to_exact_gold", stop),
    ],
    ids=["no stop", "while silver is written", "after silver", "before gold"],
)
def test_erases_dormant_names_from_all_files_without_losing_rows(
    spark, tmp_path, monkeypatch, failure
):
    rows = [
        (key, name, "Pen", "Office", "North", 1.0, 1, 1.0, *rest)
        for key, name, *rest in ROWS
    ]
    silver_path = f"{tmp_path}/silver"
    gold_path = f"{tmp_path}/gold"
    silver_df = overwrite_silver(create_df(spark, schemas.silver(), rows), silver_path)
    silver_df.write.parquet(f"{silver_path}/_temporary")
    maintenance.rebuild_gold(spark, silver_path, gold_path)
    raw_orders_df = create_df(
        spark, schemas.ORDER_STRING_SCHEMA, [("1", " Back ", "Pen", "1", "1", "NEW")]
    )

    def erase() -> int:
        return erasure.erase_dormant_customers(
            spark, silver_path, gold_path, raw_orders_df, "2023-07"
        )

    if failure:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(*failure)
            erase()
    else:
        assert erase() == 1
    assert erase() == 0

    expected = [
        (None, None, "NEW"),
        ("7", None, "x" * 300),
        *(row[:3] for row in ROWS[2:]),
    ]
    assert_same_rows(
        read_silver(spark, silver_path).select("id", "customer_name", "status"),
        expected,
    )
    gold_df = read_gold(spark, gold_path).select(
        "customer_name", "total_orders", "total_spent"
    )
    assert_same_rows(gold_df, [(None, 2, 3.0), ("Recent", 2, 2.0), ("Back", 1, 1.0)])
    for file in Path(tmp_path).rglob("*.parquet"):
        assert "Gone" not in pq.ParquetFile(file).read().to_pydict().get(
            "customer_name", []
        )
