"""Test event validation and trigger rules. All payloads are synthetic."""

import json

from cupel.operators import events
from cupel.plans.validation import write_event_validation_results
from tests.samples import detail, location, records
from tests.support import assert_same_rows, create_df

ERROR = (500, None, None)


def create_events_df(spark, payloads):
    return create_df(spark, "event_id bigint, payload string", enumerate(payloads))


def test_validation_returns_status_code_bucket_and_key(spark):
    cases = {
        records("raw/q1+sales%282%29.csv"): (200, "b", "raw/q1 sales(2).csv"),
        records("raw/a%2Ecsv"): (200, "b", "raw/a.csv"),
        records("raw/100%.json"): (200, "b", "raw/100%.json"),
        records("a.txt", "b.csv"): (400, "b", "a.txt"),
        records("a.txt", detail=location("b.csv")): (400, "b", "a.txt"),
        records(detail=location("b.csv")): (200, "b", "b.csv"),
        detail("raw/q1+sales.CSV"): (200, "b", "raw/q1+sales.CSV"),
        detail("raw/a%2Ecsv"): (400, "b", "raw/a%2Ecsv"),
        detail("raw/"): (200, "b", "raw/"),
        detail("a.parquet", bucket=None): (200, None, "a.parquet"),
        detail("a.csv.gz"): (400, "b", "a.csv.gz"),
        detail(""): (400, "b", ""),
        detail("5"): (400, "b", "5"),
        detail(5): ERROR,
        detail(None): ERROR,
        json.dumps({"Records": [{"s3": location("a.csv", bucket=None)}]}): ERROR,
        detail("a.csv")[:-1]: ERROR,
        detail("a.csv") + "}": ERROR,
        f"[{detail('a.csv')}]": ERROR,
        "{}": ERROR,
        None: ERROR,
    }
    results = events.validate_events(create_events_df(spark, cases)).collect()
    assert {
        row.payload: (row.status_code, row.bucket, row.object_key) for row in results
    } == cases


def test_stored_validation_results_have_json_body(spark, tmp_path):
    payloads = [detail('"a".csv', bucket=None), detail("a.txt"), "{"]
    stored_df = write_event_validation_results(
        create_events_df(spark, payloads), str(tmp_path / "verdicts")
    )
    assert [
        json.loads(row.body) for row in stored_df.orderBy("event_id").collect()
    ] == [
        {"status": "VALIDATED", "bucket": None, "key": '"a".csv'},
        {"status": "REJECTED", "reason": "Unsupported file extension"},
        {"status": "ERROR"},
    ]


def test_malformed_record_does_not_affect_other_records(spark):
    events_df = create_events_df(
        spark, [records("a.csv", 5, "a.csv", "b.txt"), detail("c.csv")]
    )
    results_df = events.validate_records(events_df.union(events_df)).select(
        "position", "verdict"
    )
    assert_same_rows(
        results_df, enumerate(["VALIDATED", "ERROR", "VALIDATED", "REJECTED"])
    )


def test_rule_requires_exact_match_on_source_type_and_bucket(spark):
    payloads = [
        detail("first", "one"),
        detail("second", "two", "mirror", "Object Restored"),
        detail(None, "two"),
        detail("wrong bucket", "One"),
        detail("wrong source", "one", source="aws.s3 "),
        detail("wrong type", "one", kind="Object Deleted"),
        records("no detail"),
    ]
    event_types = ["Object Created", "Object Restored"]
    rule = events.TriggerRule(["aws.s3", "mirror"], event_types, ["one", "two"])
    matched_df = events.filter_by_rule(create_events_df(spark, payloads), rule)
    assert_same_rows(
        matched_df.select("object_key"), [("first",), ("second",), (None,)]
    )


def test_duplicate_json_keys_use_last_value(spark):
    base_payload = detail('raw/[é"].csv', "orders-ingest")
    payloads = [
        '{"version": "0", "version": "1", ' + base_payload[1:],
        base_payload.replace('"key"', '"key": "first.txt", "key"'),
        '{"Records": [], "detail": 7, ' + records("raw/a+b.csv", None)[1:],
        base_payload[:-1] + ', "source": "other", "detail": {"object": {"key": 5}}}',
        base_payload[:-1] + ', "source": "aws.s3"} tail',
    ]
    events_df = create_events_df(spark, payloads)
    keys = ['raw/[é"].csv', 'raw/[é"].csv', "raw/a b.csv", None, None]
    assert_same_rows(
        events.validate_events(events_df).select("event_id", "object_key"),
        enumerate(keys),
    )
    assert_same_rows(events.filter_by_rule(events_df).select("event_id"), [(0,), (1,)])
