"""Tests that readers return exactly what was written. The edge-case strings are synthetic."""

import itertools
import json
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from cupel.sinks.tables import export_csv, overwrite_silver
from cupel.sources.buckets import list_objects, read_events
from cupel.sources.raw_files import read_files
from cupel.sources.tables import read_silver
from tests.support import (
    assert_same_rows,
    create_df,
    create_session_with_config,
    write_files,
)


@pytest.mark.parametrize("line_breaks", ["", "\r\n"], ids=["one line", "several lines"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    characters = 'a ,"\\\0#\t😀' + line_breaks
    char_sequences = (
        chars
        for length in (1, 2, 3)
        for chars in itertools.product(characters, repeat=length)
    )
    rows = [(text, None, text) for text in map("".join, char_sequences)]
    path = str(tmp_path / "csv")
    multi_line = export_csv(
        create_df(spark, "a string, b string, c string", rows), path
    )
    assert multi_line == bool(line_breaks)
    assert_same_rows(read_files(spark, path, "csv", multi_line), rows)


def test_schema_inference_is_opt_in(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "customer_id,amount\n007,1.5\n"})
    assert_same_rows(read_files(spark, input_dir, "csv"), [("007", "1.5")])
    assert_same_rows(
        read_files(spark, input_dir, "csv", inferSchema="true"), [(7, 1.5)]
    )


def test_silver_preserves_id_type_and_extra_columns(odd, tmp_path):
    silver = odd.table("silver_archive").filter("status = '01'")
    silver = silver.withColumns({"id": lit(7), "format": lit("csv")})
    overwrite_silver(silver, str(tmp_path))
    stored = read_silver(odd.spark, str(tmp_path))
    assert stored.dtypes == silver.dtypes
    assert_same_rows(stored, silver)


def test_listing_and_event_timestamps_are_utc(spark, tmp_path):
    new_york_session = create_session_with_config(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    timestamp = datetime(2023, 11, 5, 6, 30)
    payload = json.dumps({"time": f"{timestamp.isoformat()}Z"})
    text = f"{payload}\n\n{payload}\n"
    root = write_files(tmp_path, {"a.json": text})
    os.utime(tmp_path / "a.json", (0, timestamp.replace(tzinfo=UTC).timestamp()))

    listing = list_objects(new_york_session, root, "shop").drop("file_id")
    assert_same_rows(listing, [("shop", "a.json", len(text), timestamp)])
    event, duplicate_event = read_events(new_york_session, root).collect()
    assert event == duplicate_event and event[1:] == (timestamp, timestamp, payload)
