"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

from cupel import schemas
from cupel.operators import (
    analytics,
    catalog_checks,
    editions,
    prices,
    repeats,
    statuses,
)
from cupel.operators.clean import clean_raw_orders
from cupel.operators.quality import reconcile_layers
from cupel.operators.schema_drift import find_header_mismatches
from cupel.operators.summary import to_exact_gold
from cupel.sources.feed_blocks import split_uploads_into_blocks
from tests.samples import ORDERS_CSV_HEADER
from tests.support import assert_same_rows, create_df


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2023, 10, day, hour)


def create_raw_orders_df(spark, uploads: dict[datetime, list[str]]):
    """Create raw orders from semicolon-delimited lines, with file IDs starting at 1."""
    rows = [
        (*line.split(";"), file_id, line_no, f"raw/{file_id}.csv", upload_time)
        for file_id, (upload_time, lines) in enumerate(uploads.items(), 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, schemas.RAW_ORDERS, rows)


def make_status_lines(*status_updates: str) -> list[str]:
    return [update.replace(" ", ";Ana;Pen;1;1;") for update in status_updates]


def test_gold_overstatement(spark):
    orders = create_raw_orders_df(
        spark,
        {
            make_timestamp(1): [
                "1;Ana;Pen;10;1;NEW",
                "2;Bo;Ink;3;1;NEW",
                "3;Cy;Pen;4;1;NEW",
            ],
            make_timestamp(2): ["1;Ana;Pen;7;1;SHIPPED"],
        },
    )
    catalog = create_df(
        spark, schemas.CATALOG, [("Ink", "Office", supplier, 1.0) for supplier in "AB"]
    )
    assert_same_rows(
        repeats.find_overstated_gold(clean_raw_orders(orders), catalog),
        [("Ana", 2, 1, 17.0, 7.0, 10.0, 0.0), ("Bo", 2, 1, 6.0, 3.0, 0.0, 3.0)],
    )


def test_upload_overlap(spark):
    a, b, c, d, no_id = make_status_lines("a NEW", "b NEW", "c NEW", "d NEW", " NEW")
    uploads = {
        make_timestamp(1): [a, no_id],
        make_timestamp(2): [b, c],
        make_timestamp(3): [a, b, c, d, no_id],
        make_timestamp(4): [b, c],
    }
    overlaps = repeats.find_overlapping_files(create_raw_orders_df(spark, uploads))
    assert_same_rows(overlaps, [(3, 5, 3, 2, 2), (4, 2, 2, 2, 2)])


def test_suggests_price_repairs_for_quarantined_rows(spark):
    valid_lines = [f"1;Ana;Pen;{price};1;NEW" for price in (1, 2, 3, 4, 5, 60)]
    malformed_lines = [
        "Ink;$9.49;2",
        "Ink;1,5;2 pcs",
        "Pen;n/a;4",
        "Ink;n/a;1",
        "Pen;2;many",
    ]
    orders = create_raw_orders_df(
        spark,
        {
            make_timestamp(1): valid_lines,
            make_timestamp(2): [f"1;Ana;{line};NEW" for line in malformed_lines],
        },
    )
    assert_same_rows(
        prices.suggest_price_repairs(orders).drop("file_id"),
        [
            (1, 9.49, 2, "notation", 18.98),
            (2, 1.5, 2, "notation", 3),
            (3, 3, 4, "usual_price", 12),
        ],
    )


def test_status_transitions_and_backlog(spark):
    uploads = {
        make_timestamp(1): make_status_lines("a NEW", "b NEW"),
        make_timestamp(1, 6): make_status_lines("a NEW", "b SENT"),
        make_timestamp(3): make_status_lines("a SENT", "b DONE"),
    }
    orders = create_raw_orders_df(spark, uploads)
    expected_transitions = [
        ("NEW", "SENT", 2, 2, (48 + 6) / 2),
        ("SENT", "DONE", 1, 1, 42.0),
    ]
    assert_same_rows(
        statuses.summarize_status_transitions(orders), expected_transitions
    )
    day_1 = make_timestamp(1).date()
    day_3 = make_timestamp(3).date()
    assert_same_rows(
        statuses.compute_status_backlog(orders),
        [
            *(("NEW", day_1, 1, 0, 1), ("SENT", day_1, 1, 0, 1)),
            *(
                ("NEW", day_3, 0, 1, 0),
                ("SENT", day_3, 1, 1, 1),
                ("DONE", day_3, 1, 0, 1),
            ),
        ],
    )


def test_customer_cohort_retention(spark):
    purchases = [
        ("Ana", "01", 1.0),
        ("Bo", "01", 2.0),
        ("Ana", "03", 4.0),
        ("Ana", "03", None),
    ]
    purchases += [("Cy", "03", 8.0), ("Counter Guest", "01", 16.0), (None, "01", 32.0)]
    rows = [
        (name, f"2023-{month}-05T00:00:00.000Z", price)
        for name, month, price in purchases
    ]
    silver = create_df(
        spark, "customer_name string, processed_at string, total_price double", rows
    )
    january = date(2023, 1, 1)
    march = date(2023, 3, 1)
    assert_same_rows(
        analytics.cohort_retention(silver),
        [
            (january, january, 2, 1.0, 3.0),
            (january, march, 1, 0.5, 4.0),
            (march, march, 1, 1, 8.0),
        ],
    )


def test_csv_header_drift(spark):
    bodies = [
        ORDERS_CSV_HEADER.upper() + "1\n",
        ORDERS_CSV_HEADER.replace("amount,quantity", "quantity,amount") + "1\n2",
    ]
    bodies += [
        ORDERS_CSV_HEADER.replace(",status", ""),
        ORDERS_CSV_HEADER.replace("\n", ",note\n1"),
    ]
    uploads = [
        (file_id, "a.csv", make_timestamp(1), body)
        for file_id, body in enumerate(bodies)
    ]
    assert_same_rows(
        find_header_mismatches(
            split_uploads_into_blocks(create_df(spark, schemas.FEED_FILES, uploads))
        ),
        [
            (1, "amount=quantity,quantity=amount", 0, 2),
            (2, "status=", 0, 0),
            (3, "", 1, 1),
        ],
    )


def test_catalog_edition_diff(spark):
    pen = ("Pen", "Office", "North", 1.0)
    ink = ("Ink", "Office", "North", 2.0)
    edition_rows = [
        (make_timestamp(1), " Pen ", *pen[1:]),
        (make_timestamp(1), *ink[:3], 2.5),
        (make_timestamp(1), "Mug", *pen[1:]),
    ]
    edition_rows += [
        (make_timestamp(9), *pen),
        (make_timestamp(9), *pen),
        (make_timestamp(9), *ink[:3], 2.5),
    ]
    changes = editions.diff_editions(
        create_df(spark, schemas.CATALOG, [pen, ink]),
        create_df(spark, schemas.CATALOG_EDITIONS, edition_rows),
    )
    assert_same_rows(
        changes,
        [
            *(
                (make_timestamp(1), "Ink", "changed", 1, 1, False),
                (make_timestamp(1), "Mug", "added", 0, 1, True),
            ),
            *(
                (make_timestamp(9), "Pen", "changed", 1, 2, True),
                (make_timestamp(9), "Mug", "removed", 1, 0, True),
            ),
        ],
    )


def test_as_of_enrichment_scales_to_many_editions(spark):
    published_at_expr = (
        "TIMESTAMP_NTZ '2023-10-02' + make_dt_interval(0, 0, 0, id) AS published_at"
    )
    catalog_exprs = (
        "'Pen' AS product",
        "'Office' AS category",
        "string(id) AS supplier",
        "1D AS unit_cost",
    )
    catalog_editions = spark.range(150_000).selectExpr(
        published_at_expr, *catalog_exprs
    )
    orders = create_raw_orders_df(
        spark,
        {
            upload_time: make_status_lines("a NEW")
            for upload_time in (
                make_timestamp(1),
                make_timestamp(2, 1),
                make_timestamp(9),
            )
        },
    )
    enriched = editions.enrich_as_of(
        orders, create_df(spark, schemas.CATALOG, []), catalog_editions
    )
    suppliers = enriched.select("file_id", "supplier")
    assert_same_rows(suppliers, [(1, "Unknown"), (2, "3600"), (3, "149999")])


def test_product_margin(spark):
    sales = [
        ("Pen", "North", 2, 6.0),
        ("Pen", "North", 1, 2.0),
        ("Ink", "Unknown", 1, 5.0),
    ]
    silver = create_df(
        spark,
        "product string, supplier string, quantity int, total_price double",
        sales,
    )
    catalog = create_df(
        spark,
        schemas.CATALOG,
        [("Pen", "Office", "North", cost) for cost in (2.0, 2.5)],
    )
    assert_same_rows(
        catalog_checks.compute_margins(silver, catalog),
        [
            ("Pen", "North", 3, 8.0, 2.0, 2.0, 0.25),
            ("Ink", "Unknown", 1, 5.0, None, None, None),
        ],
    )


def test_layers_reconcile_when_customer_total_exceeds_double_precision(spark):
    lines = ["1;Ana;Pen;1e16;1;NEW", "2;Ana;Pen;0.01;1;NEW", "3;Bo;Pen;-1e16;1;NEW"]
    orders = clean_raw_orders(create_raw_orders_df(spark, {make_timestamp(1): lines}))
    catalog = create_df(spark, schemas.CATALOG, [])
    totals = reconcile_layers(
        orders, catalog, orders, to_exact_gold(orders, "")
    ).first()
    assert totals.gold_total == totals.silver_total == 0.01
