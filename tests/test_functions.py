"""Test the column functions against Python's standard decimal, URL, CSV and JSON libraries.

The malformed numbers, keys and documents are synthetic.
"""

import csv
import io
import itertools
import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, map_values, struct, transform

from cupel.functions import (
    csv_text,
    json_text,
    money,
    numbers,
    object_keys,
    text,
    times,
)
from tests.support import (
    apply_column_function,
    assert_same_rows,
    create_df,
    create_session_with_config,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    return create_session_with_config(spark, {"spark.sql.ansi.enabled": request.param})


def in_cents(amount: float, quantity: int = 1) -> Decimal:
    return (Decimal(repr(amount)) * quantity * 100).quantize(Decimal(1), ROUND_HALF_UP)


def cents_of(amount):
    return money.Money.of(amount).cents


def test_money_rounds_half_away_from_zero(either_mode):
    rng = random.Random(1)
    amounts = [0.125, -0.125, 1.005, 2.675, -0.004, 0.0, 1e-300, 123456789012.345, 9e14]
    amounts += [rng.randrange(-(10**9), 10**9) / 1000 for _ in range(3000)]
    assert apply_column_function(either_mode, cents_of, "double", amounts) == list(
        map(in_cents, amounts)
    )

    lines = [
        (amount, quantity) for amount in amounts for quantity in (1, 3, -7, 2**31 - 1)
    ]
    totals = apply_column_function(
        either_mode,
        lambda line: money.line_total(line["amount"], line["quantity"]),
        "struct<amount double, quantity int>",
        [(1.005, 3), (2.675, 3), (1e30, 2), *lines],
    )
    assert totals == [
        3.02,
        8.03,
        2e30,
        *(float(in_cents(*line) / 100) for line in lines),
    ]


def test_non_finite_amounts_have_null_cents(either_mode):
    values = [None, math.nan, math.inf, -math.inf]
    assert apply_column_function(either_mode, cents_of, "double", values) == [None] * 4


def test_revenue_sums_amounts_of_any_magnitude(either_mode):
    rows = [
        ("huge", 1e30),
        ("huge", 3e30),
        *(("refunded", x) for x in (1e40, 0.1, 0.2, -1e40)),
    ]
    total = money.revenue()
    sums = create_df(either_mode, "name string, total_price double", rows).groupBy(
        "name"
    )
    sums = sums.agg(total.amount(), total.mean(F.count("*")))
    assert_same_rows(
        sums, [("huge", 1e30 + 3e30, (1e30 + 3e30) / 2), ("refunded", 0.3, 0.08)]
    )


def test_mean_is_rounded_once(either_mode):
    cases = [
        (-387, 2),
        (1, 2),
        (-1, 3),
        (0, 5),
        (4_999_999, 10**7),
        (10**24 + 1, 2),
        (7, 1),
    ]
    means = apply_column_function(
        either_mode,
        lambda case: money.Money(case["cents"], lit(0.0)).mean(case["rows"]),
        f"struct<cents {money.CENTS_TYPE}, rows bigint>",
        [{"cents": Decimal(cents), "rows": count} for cents, count in [*cases, (0, 0)]],
    )
    abs_means = [
        math.floor(Fraction(abs(cents), count) + Fraction(1, 2))
        for cents, count in cases
    ]
    expected = [
        math.copysign(mean / 100, cents) for mean, (cents, _) in zip(abs_means, cases)
    ]
    assert means == [*expected, None]


def test_parse_number_accepts_only_decimal_and_scientific_notation(either_mode):
    valid = {
        "9.49": 9.49,
        " +9.49 ": 9.49,
        "9.49E+00": 9.49,
        ".5": 0.5,
        "5.": 5.0,
        "-0": 0.0,
    }
    invalid = [
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "$9",
        "9,49",
        "1d",
        "0x1p3",
        "\t3",
        "7\n",
        "1 2",
    ]
    parsed = apply_column_function(
        either_mode, numbers.parse_number, "string", [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_units_truncate_and_overflow_to_null(either_mode):
    cases = {2.7: 2, -2.7: -2, 2**31 - 0.5: 2**31 - 1}
    cases |= dict.fromkeys([2.0**31, math.inf, math.nan])
    assert apply_column_function(
        either_mode, numbers.whole_units, "double", cases
    ) == list(cases.values())


def test_trim_key_strips_only_ascii_spaces(spark):
    keys = ["  a b ", "\ta\xa0", " "]
    assert apply_column_function(spark, text.trim_key, "string", keys) == [
        "a b",
        "\ta\xa0",
        "",
    ]


def test_decode_key_matches_unquote_plus(either_mode):
    parts = [
        "a",
        "+",
        "%",
        "%2",
        "%25",
        "%2B",
        "%C3",
        "%A9",
        "%ED",
        "%A0",
        "%F0%9F",
        "%ff",
        "é",
    ]
    keys = ["".join(combination) for combination in itertools.product(parts, repeat=3)]
    decoded = apply_column_function(either_mode, object_keys.decode_key, "string", keys)
    assert decoded == [unquote_plus(key) for key in keys]


def test_key_format_matches_only_trailing_extension(spark):
    cases = {"a.CSV": "csv", ".json": "json", "a.Parquet": "parquet"}
    cases |= dict.fromkeys(["a.csv.gz", "a.csv\n", "a.csv ", "csv", "a.csv/", ""])
    assert apply_column_function(
        spark, object_keys.key_format, "string", cases
    ) == list(cases.values())


def test_csv_fields_round_trip(either_mode):
    values = [None, "a", " a ", ",", '"', 'a,"b",', '""', "\\", "é😀", '"x,' * 20_000]
    records = [list(record) for record in itertools.product(values, repeat=2)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records)
    parsed = apply_column_function(
        either_mode,
        lambda line: transform(csv_text.split_csv_fields(line), csv_text.field_value),
        "string",
        buffer.getvalue().splitlines(),
    )
    assert parsed == records * 2


INVALID_JSON_DOCUMENTS = [
    "",
    "{",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1} x',
    '{"a":1}]',
    '{"a":1},{"a":2}',
]


def test_parse_object_accepts_only_a_single_complete_json_object(either_mode):
    documents = [
        ' {"a": "x\\ty", "b": [1], "c": null} ',
        *INVALID_JSON_DOCUMENTS,
        "[]",
        "7",
        "null",
        None,
    ]
    first, *rest = apply_column_function(
        either_mode, json_text.parse_object, "string", documents
    )
    assert first == {"a": "x\ty", "b": "[1]", "c": None}
    assert rest == [None] * len(rest)


def test_parse_object_preserves_numeric_literals(either_mode):
    values = [
        "12345678901234567890.25",
        "1e999",
        "1.50",
        "-0",
        "7",
        '[1.0,{"a":"2.50","b":2E+1}]',
    ]
    documents = [f'{{"a\\" 1.0,": 0.10, "b": {value} }}' for value in values]
    malformed = ['{"a": 01.5}', '{"a": 1.}', "{1.5: 2}", '{"a": 1.5 2.5}']
    parsed = apply_column_function(
        either_mode, json_text.parse_object, "string", documents + malformed
    )
    assert parsed == [
        *({'a" 1.0,': "0.10", "b": value} for value in values),
        *[None] * 4,
    ]


def test_json_type_inference_distinguishes_strings_from_other_types(either_mode):
    cases = {
        '"1"': "string",
        '"{\\"a\\": 1}"': "string",
        "1": "bigint",
        "1.0": "double",
        "1e2": "double",
        str(2**63): "double",
        "true": "boolean",
        "{}": "struct",
        "[]": "array",
        "null": None,
    }
    inferred_types = apply_column_function(
        either_mode,
        lambda line: json_text.infer_tagged_type(
            map_values(json_text.parse_tagged_object(line))[0]
        ),
        "string",
        [f"{{{json.dumps('field')}: {value}}}" for value in cases],
    )
    assert inferred_types == list(cases.values())


def test_run_timestamp_is_in_utc():
    run_time = datetime(2024, 1, 1, 2, 0, 0, 123456, timezone(timedelta(hours=2)))
    assert times.format_run_timestamp(run_time) == "2024-01-01T00:00:00.123Z"


def test_timestamp_functions_ignore_session_time_zone(spark):
    new_york_session = create_session_with_config(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 0, 500_000)
    (row,) = apply_column_function(
        new_york_session,
        lambda ts: struct(
            times.hour_start(ts),
            times.format_timestamp_column(ts),
            times.epoch_micros(ts),
        ),
        "timestamp_ntz",
        [dst_gap_time],
    )
    micros = times.duration_micros(dst_gap_time - datetime(1970, 1, 1))
    assert tuple(row) == (datetime(2023, 3, 12, 2), "2023-03-12T02:30:00.500Z", micros)


def test_parse_date_accepts_only_complete_valid_dates(either_mode):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2023-2-1",
        "2023-02",
        "2023-02-01 ",
        "",
    ]
    dates = apply_column_function(either_mode, times.parse_date, "string", date_strings)
    assert dates == [date(2024, 2, 29), *[None] * 5]
