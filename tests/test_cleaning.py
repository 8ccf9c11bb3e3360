"""Test the raw-to-silver and gold transformations against hand-computed results."""

import pytest

from cupel import schemas
from cupel.errors import MissingColumnError
from cupel.operators.clean import clean_feed, union_orders
from cupel.operators.enrich import fill_missing_catalog_fields, join_catalog, to_silver
from cupel.operators.summary import summarize
from tests.support import assert_same_rows, create_df

ORDERS = [
    ("r1", " c1 ", "Lamp ", "10.00", "2", "COMPLETED"),
    ("r1", "c1", "lamp", "5.00", "2.7", "PENDING"),
    ("r3", "c1", "Desk", "abc", "1", None),
    (None, "c2", "Lamp", "0.125", "1", "COMPLETED"),
    ("r5", "c2", None, "4.00", "-1", "REFUND"),
    ("r6", "c3", "Pen", "1.50", "2", "COMPLETED"),
    ("r7", None, "Lamp", "9.00", None, "COMPLETED"),
]
CATALOG = [
    (" Lamp ", "Home", "Acme", 1.0),
    ("Desk", None, "", 1.0),
    ("Pen", "Office", "North", 1.0),
    ("Pen", "Office", "South", 1.0),
    (None, "Lost", "Nobody", 1.0),
]


@pytest.fixture
def orders(spark):
    return clean_feed(create_df(spark, schemas.ORDER_STRING_SCHEMA, ORDERS))


@pytest.fixture
def catalog(spark):
    return create_df(spark, schemas.CATALOG, CATALOG)


def test_silver_preserves_all_orders_and_applies_fallback_labels(orders, catalog):
    silver_df = to_silver(orders, catalog, "stamp")
    assert silver_df.columns == list(schemas.SILVER_COLUMNS)
    assert_same_rows(
        silver_df.select("id", "total_price", "category", "supplier"),
        [
            ("r1", 20.0, "Home", "Acme"),
            ("r1", 10.0, "PENDING", "Unknown"),
            ("r3", None, "General", "Unknown"),
            (None, 0.13, "Home", "Acme"),
            ("r5", -4.0, "REFUND", "Unknown"),
            ("r6", 3.0, "Office", "North"),
            ("r6", 3.0, "Office", "South"),
            ("r7", None, "Home", "Acme"),
        ],
    )


def test_gold_counts_ids_and_averages_totals(orders, catalog):
    assert_same_rows(
        summarize(to_silver(orders, catalog, "stamp")),
        [
            ("c1", 3, 30.0, 15.0),
            ("c2", 1, -3.87, -1.94),
            ("c3", 2, 6.0, 3.0),
            (None, 1, None, None),
        ],
    )


def test_fill_missing_catalog_fields_uses_defaults_instead_of_status(orders, catalog):
    filled_df = fill_missing_catalog_fields(join_catalog(orders, catalog)).filter(
        "id in ('r3', 'r5')"
    )
    assert_same_rows(
        filled_df.select("id", "category", "supplier", "matched"),
        [
            ("r3", "Uncategorized", "Unknown", True),
            ("r5", "Uncategorized", "Unknown", False),
        ],
    )


def test_catalog_columns_colliding_with_order_columns_are_ignored(orders, catalog):
    extended_catalog_df = catalog.selectExpr("*", "'sku' AS id", "0.0 AS amount")
    assert_same_rows(
        to_silver(orders, extended_catalog_df, "stamp"),
        to_silver(orders, catalog, "stamp"),
    )


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        (
            {"id": "1", "customer_name": None, "customer_id": "7", "product": "P"}
            | {"amount": None, "quantity": None, "status": None, "category": "Toys"},
            ("1", None, "P", None, None, None, None),
        ),
        (
            {
                "customer_id": " 007",
                "product": "P",
                "amount": "2.5",
                "category": "Toys",
            },
            (" 007", "007", "P", 2.5, 1, "Toys", 2.5),
        ),
        (
            {"id": "A ", "product": "P", "status": "NEW"},
            ("A ", "A", "P", 0.0, 1, "NEW", 0.0),
        ),
        (
            {"customer_name": " Bo", "product": "P", "amount": "3"},
            (" Bo", "Bo", "P", 3.0, 1, "COMPLETED", 3.0),
        ),
        (
            {"ID": "A", "Product": "P", "Amount": "3"},
            ("A", "A", "P", 3.0, 1, "COMPLETED", 3.0),
        ),
    ],
)
def test_aliases_and_defaults_depend_on_input_schema(spark, fields, expected):
    feed_df = create_df(
        spark, ", ".join(f"{name} string" for name in fields), [tuple(fields.values())]
    )
    assert_same_rows(clean_feed(feed_df), [expected])


@pytest.mark.parametrize(
    ("schema", "lacking"),
    [
        ("id string", "product"),
        ("product string", "customer_name or customer_id or id"),
    ],
)
def test_error_names_missing_required_column(spark, schema, lacking):
    with pytest.raises(MissingColumnError, match=f"lacks the column {lacking};"):
        clean_feed(create_df(spark, schema, []))


def test_union_preserves_id_type_unless_feed_types_differ(spark, orders):
    numeric_id_df = clean_feed(
        create_df(spark, "customer_id bigint, product string", [(7, "Pen")])
    )
    assert dict(union_orders([numeric_id_df, numeric_id_df]).dtypes)["id"] == "bigint"
    assert union_orders([numeric_id_df, orders]).filter("id = '7'").count() == 1
