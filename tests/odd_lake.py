"""Generate a small data lake with many edge-case values, ties and hot keys.

All data, including the malformed CSV and JSON, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cupel.sources.tables import LAKE_TABLES, table_path
from tests.support import create_arrow_table

# Generated timestamps span New York's daylight saving time gap.
START_TIME = datetime(2023, 3, 12, 1, 0)
NAMES = [
    *(
        None,
        "",
        " ",
        "Ana",
        " Ana ",
        "ANA",
        "A na\t",
        "Ana\xa0",
        "Zo\xeb",
        "Zoë",
        "Яна 😀",
    ),
    *('Bo "B" Li', "Cy, Ltd.", "two\nlines", "back\\slash\\", "#hash", "￮", "n" * 1500),
    *["Counter Guest"] * 8,
    *(f"Buyer {i}" for i in range(12)),
]
PRODUCTS = [
    *(
        None,
        "",
        "  ",
        "Lamp",
        " Lamp",
        "lamp",
        "Lamp\t",
        "Lmap",
        "Crème",
        "😀 Mug",
        "￮ Mug",
    ),
    *["Pen"] * 8,
    *(f"Item {i}" for i in range(14)),
]
AMOUNTS = [
    *(
        None,
        "",
        " ",
        "9.49",
        " 9.49 ",
        "+9.49",
        "-9.125",
        "9.125",
        "9.4900000E+00",
        "1e2",
        ".5",
    ),
    *(
        "5.",
        "0",
        "-0.001",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "$9",
        "9,49",
        "1d",
        "0x10",
        "\t3",
    ),
    *("7\n", "٣", "12345.675"),
]
QUANTITIES = [
    *(
        None,
        "",
        "1",
        "1",
        "2",
        "2.0",
        "2.7",
        "-2.7",
        " 4",
        "0",
        "1e1",
        "2 pcs",
        "5900412377051",
    ),
    *("2147483647.5", "2147483648", "-2147483648", "1e999"),
]
STATUSES = [
    *(
        None,
        "",
        " ",
        "PENDING",
        " PENDING",
        "PROCESSING",
        "completed",
        "01",
        "A/B",
        "50%",
        "a=b",
    ),
    *["COMPLETED"] * 6,
]
PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -4.0,
    0.125,
    1.005,
    9.5,
    9.5,
    9.5,
    95.0,
    950.0,
]
LABELS = [None, "", " ", "Home", "Office", "Unknown"]
BUCKETS = ["orders-ingest"] * 4 + ["Orders-Ingest", "branch-1", "branch-2", ""]
KEYS = [
    *(
        "raw/a.csv",
        "raw/a.csv",
        "raw/b.JSON",
        "raw/deep/er/c.parquet",
        "raw/q1+x y.csv",
        "raw/",
    ),
    *(
        "raw/a.txt",
        "raw/a.csv.gz",
        "raw/a.csv\n",
        "RAW/a.csv",
        "raw/_a.csv",
        "raw/.csv",
        "a.csv",
    ),
    *(
        "b.CSV",
        "/x//y.csv",
        "silver/p.parquet",
        "gold/",
        "raw/a%2Ecsv",
        "raw/100%.json",
        "raw/%2",
    ),
    *("raw/caf%E9.csv", "raw/%F0%9F%98%80%ED%A0%80%E2%82.csv", "raw/%252E%-1é.csv", ""),
]
COLUMN_LAYOUTS = [
    ["id", "customer_name", "product", "amount", "quantity", "status"],
    ["Status", "PRODUCT", "Amount", "ID", "note"],
    ["customer_id", "product", "amount", "category"],
    ["customer_name", "product", "product", "", "gift", "day"],
    ["id", "article", "amount"],
    ["product", "quantity"],
]
FIELD_VALUES = {
    "id": [None, "", "7", "A-1", "A-2"],
    "customer_id": ["007", "+12", "99999999999", "99999999999999999999"],
    "customer_name": NAMES,
    "product": PRODUCTS,
    "amount": AMOUNTS,
    "quantity": QUANTITIES,
    "status": STATUSES,
    "category": LABELS,
    "gift": ["true", "FALSE", None],
    "day": ["2023-02-28"] * 6 + ["2023-02-29", "2023-2-1"],
}
MALFORMED_JSON = [
    '{"id": "cut',
    "not json",
    "[1]",
    "7",
    "null",
    '{"id":1} x',
    '{"a":1}]',
    "{'a':1}",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self) -> datetime:
        return START_TIME + timedelta(
            minutes=10 * self.random.randrange(30), microseconds=self.pick([0, 0, 0, 1])
        )

    def order_id(self) -> str | None:
        return self.pick(
            [None, "", " ", "hot", "hot", "hot", f"SO-{self.random.randrange(40)}"]
        )

    def raw_orders(self):
        uploads = []
        for file_id in range(60):
            if uploads and self.random.random() < 0.25:
                lines = self.pick(uploads)[::-1] * self.pick([1, 1, 2])
            else:
                choices = (NAMES, PRODUCTS, AMOUNTS, QUANTITIES, STATUSES)
                lines = [
                    (self.order_id(), *map(self.pick, choices))
                    for _ in range(self.pick([1, 3, 10, 40]))
                ]
                lines.append((f"once-{file_id}", "Ana", "Pen", "1", "1", "PENDING"))
                lines.append((*lines[-1][:5], self.pick(STATUSES)))
            uploads.append(lines)
            key = self.pick(KEYS[:12])
            uploaded_at = self.time()
            for line_no, line in enumerate(lines, 1):
                yield *line, file_id, line_no, key, (
                    uploaded_at if file_id % 10 else self.time()
                )

    def reseller_orders(self):
        choices = ([None, 1, 1, 7, -3], PRODUCTS, PRICES, [*LABELS, "A/B"], LABELS)
        return [tuple(map(self.pick, choices)) for _ in range(150)]

    def product_catalog(self):
        choices = (PRODUCTS[:-5], LABELS, LABELS, PRICES)
        return [tuple(map(self.pick, choices)) for _ in range(25)]

    def catalog_editions(self):
        entries = self.product_catalog()
        for hour in (1, 2, 4, 5):
            published_at = START_TIME + timedelta(hours=hour)
            for entry in self.random.choices(entries, k=30):
                yield published_at, *entry[:3], self.pick([entry[3]] * 5 + [1.0])
        yield START_TIME + timedelta(hours=3), None, "Home", "Office", 1.0

    def silver_archive(self):
        days = [
            f"2023-{month:02}-{day:02}"
            for month in (2, 3)
            for day in (1, 2, 7, 8, 9, 28, 30)
        ]
        for _ in range(700):
            yield (
                self.order_id(),
                *map(self.pick, (NAMES, PRODUCTS, LABELS[1:], LABELS[1:], PRICES)),
                *map(self.pick, ([None, 1, 2, -1, 2**31 - 1], PRICES, STATUSES)),
                self.pick([*days, "2023-3-1  ", ""])
                + self.pick(["", "T10:00:00.000Z"]),
            )

    def bucket_listing(self):
        objects = {(self.pick(BUCKETS), self.pick(KEYS)) for _ in range(45)}
        objects |= {("root-only", "a.csv"), ("root-only", "raw/"), ("hidden", "_a.csv")}
        file_ids = self.random.sample(range(70), len(objects))
        for file_id, (bucket, key) in zip(file_ids, sorted(objects)):
            yield file_id, bucket, key, self.pick(
                [0, 2**20 - 1, 2**20, 2**40]
            ), self.time()

    def field(self, name: str) -> str | None:
        value = self.pick(FIELD_VALUES.get(name.lower(), ["x", None]))
        return value and value.replace("\n", " ")

    def csv_line(self, fields: list) -> str:
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        return buffer.getvalue()

    def json_line(self, field_names: list[str]) -> str:
        if self.random.random() < 0.15:
            return self.pick(MALFORMED_JSON)
        non_strings = [3, 2.5, True, {"amount": 1}, [1, "2"]]
        fields = [
            f"{json.dumps(name)}: {json.dumps(self.pick([self.field(name)] * 9 + non_strings))}"
            for name in field_names
            if self.random.random() < 0.85
        ]
        typed_fields = [
            '"n": 1',
            '"x": 1',
            '"x": 1.0',
            '"b": false',
            '"s": {}',
            '"l": []',
            '"z": null',
        ]
        return (
            "{"
            + ", ".join(
                [*fields, self.pick([*typed_fields, '"big": 9223372036854775808'])]
            )
            + "}"
        )

    def feed_files(self):
        for file_id in range(90):
            suffix = self.pick(["csv", "CSV", "json", "Json", "txt"])
            columns = self.pick(COLUMN_LAYOUTS)
            row_count = self.pick([0, 1, 4, 12])
            if suffix.lower() == "json":
                lines = [self.json_line(columns) for _ in range(row_count)]
            else:
                ragged_rows = (
                    self.pick([columns] * 6 + [columns[:2], [*columns, "x"]])
                    for _ in range(row_count)
                )
                lines = [
                    self.csv_line([self.field(name) for name in row])
                    for row in ragged_rows
                ]
                lines.insert(0, self.csv_line(columns))
            lines.insert(self.random.randint(0, len(lines)), self.pick(["", " \t"]))
            newline = self.pick(["\n", "\r\n"])
            body = (
                ""
                if file_id % 15 == 0
                else newline.join(lines) + self.pick(["", newline])
            )
            yield file_id, f"raw/{file_id}.{suffix}", self.time(), body

    def location(self):
        well_formed = {
            "bucket": {"name": self.pick(BUCKETS)},
            "object": {
                "key": self.pick(KEYS),
                "size": self.pick([0, 5, 7, 2.0, 2.5, "9", None]),
            },
        }
        malformed = [
            {"object": well_formed["object"]},
            {**well_formed, "object": {"key": 5}},
            {},
            "text",
            None,
        ]
        return self.pick([well_formed] * 15 + malformed)

    def payload(self) -> str | None:
        event_names = [
            "ObjectCreated:Put",
            "ObjectCreated:Copy",
            "ObjectRemoved:Delete",
            "Other",
        ]
        records = [
            self.pick(
                [{"eventName": self.pick(event_names), "s3": self.location()}] * 9
                + [None, 4]
            )
            for _ in range(self.pick([1, 1, 3]))
        ]
        eventbridge_event = {
            "source": self.pick(["aws.s3"] * 6 + ["AWS.S3"]),
            "detail-type": self.pick(
                ["Object Created"] * 4 + ["Object Deleted", "Object Moved"]
            ),
            "detail": self.location(),
        }
        mixed_event = {
            **eventbridge_event,
            "Records": self.pick([[], records, "text", {"a": 1}, None]),
        }
        document = self.pick(
            [eventbridge_event] * 5 + [{"Records": records}] * 3 + [mixed_event]
        )
        text = json.dumps(document, indent=self.pick([None, 1]))
        return self.pick(
            [text] * 25 + [None, "", text[:-1], text + "]", f"[{text}]", "{}"]
        )

    def file_events(self):
        for event_id in self.random.sample(range(1000), 400):
            event_time = self.time()
            delay = timedelta(
                minutes=self.pick([0, 10, 3000]), microseconds=self.pick([0, 1])
            )
            yield from [
                (event_id, event_time, event_time + delay, self.payload())
            ] * self.pick([1, 1, 1, 3])


def write_edge_case_lake(lake_dir: Path, seed: int = 0) -> str:
    generator = _EdgeCaseGenerator(seed)
    for name, schema in LAKE_TABLES.items():
        rows = list(getattr(generator, name)())
        generator.random.shuffle(rows)
        table_dir = Path(table_path(str(lake_dir), name))
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                create_arrow_table(schema, rows[part::3]),
                table_dir / f"part-{part}.parquet",
            )
    return str(lake_dir)


def write_empty_lake(lake_dir: Path) -> str:
    for name, schema in LAKE_TABLES.items():
        pq.write_table(create_arrow_table(schema, []), table_path(str(lake_dir), name))
    return str(lake_dir)
