"""Test reports, checks and matchers against hand-computed results for a small synthetic shop."""

from datetime import date
from decimal import Decimal

import pytest

from starloom.catalog import QUERIES
from starloom.model.extract import EXTRACT_CSV, EXTRACT_ROWS, REQUIRED_TEXT
from starloom.model.normalized import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starloom.model.star import DIM_CUSTOMER
from tests.support import extract_rows, collect_sorted, write_data_folder

DEC, DEC_30, DEC_31 = (date(2022, 12, day) for day in (1, 30, 31))
JAN, JAN_2 = date(2023, 1, 1), date(2023, 1, 2)


def build_order_lines(*entries: tuple) -> list[tuple]:
    """Build order lines from (order, product, sales, quantity, discount, profit) tuples, each with shipping cost 1."""
    return [
        (
            line_id,
            order,
            product,
            Decimal(sales),
            quantity,
            Decimal(discount),
            Decimal(profit),
            Decimal(1),
        )
        for line_id, (order, product, sales, quantity, discount, profit) in enumerate(
            entries, 1
        )
    ]


# The first seven order lines load into the fact table.
# Order o2 shipped before its order date, o3 was returned, and o4 references a missing customer.
SHOP_TABLES = {
    CUSTOMERS: [
        ("c1", "Ana Kos", "Home"),
        ("c2", "ana kus ", "Office"),
        ("c3", "Ana Kos", "Home"),
    ],
    LOCATIONS: [
        (1, "Ulm", "Up", "Norland", None, "East", "North"),
        (2, "Ulm", "Up", "Norland", "111", "East", "North"),
        (3, "Ulm", "Up", "Norland", "N/A", "East", "North"),
        (4, "Rio", "Low", "Sudia", "9", "West", "South"),
    ],
    SHIPPERS: [(1, "Ground"), (2, "Air")],
    SUPPLIERS: [(1, "Acme")],
    CATEGORIES: [(1, "Garden", "Seats"), (2, "Garden", "Seats"), (3, "Tools", "Saws")],
    PRODUCTS: [
        ("p1", "Bench", 1, 1),
        ("p2", "Stool", 2, None),
        ("p3", "Saw", 3, 9),
        ("p4", "Ghost", 9, 1),
    ],
    ORDERS: [
        ("o1", "c1", 1, 1, DEC_30, JAN, "Low"),
        ("o2", "c2", 2, 1, DEC_31, DEC_30, "Low"),
        ("o3", "c1", 4, 2, JAN, JAN_2, "High"),
        ("o4", "c9", 3, 1, JAN_2, JAN_2, "Low"),
    ],
    ORDER_LINES: build_order_lines(
        ("o1", "p1", 40, 1, 0, 10),
        ("o1", "p1", 40, 1, 0, 10),
        ("o1", "p2", 15, 1, 0.5, -5),
        ("o2", "p2", 5, 1, 0.5, -1),
        ("o2", "p1", 0, 1, 0, 0),
        ("o3", "p3", 10, 1, 0, 2),
        ("o3", "p3", -10, -1, 0, -2),
        ("o4", "p1", 7, 1, 0, 1),
        ("o1", "p4", 3, 1, 0, 1),
        ("o9", "p1", 2, 1, 0, 1),
        ("o8", "p2", 1, 1, 0, 1),
    ),
    DIM_CUSTOMER: [
        (1, "c1", "Ana Kos", "Home", date(2022, 1, 1), DEC_31, 1),
        (2, "c1", "Ana Kos", "Trade", DEC_30, None, 1),
        (3, "c2", "Ana Kus", "Office", date(2022, 1, 5), date(2022, 1, 1), 0),
        (4, "c2", "Ana Kus", "Office", date(2023, 6, 1), None, 1),
    ],
    # The first three rows (positions 10, 20 and 30) are loadable.
    EXTRACT_ROWS: extract_rows(
        {
            "sales": "40",
            "quantity": "1",
            "discount": "0",
            "profit": "10",
            "shipping_cost": "1",
        },
        {
            "product_id": "p2",
            "city": "VELDEN",
            "order_date": "2024-01-10",
            "sales": "$4.10",
        },
        {
            "order_id": "o5",
            "product_id": "p2",
            "product_name": "Acme Stool",
            "ship_date": "1/9/2024",
        }
        | {"city": "Veldén ", "sales": "NA"},
        {"row_id": "NA", "order_date": "2/30/2024", "ship_date": ""},
        {"row_id": "2", "city": "null", "segment": "x" * 21, "sales": "1e10"},
    ),
    EXTRACT_CSV: [(1, "a.csv", b"Order ID,Shipping,Freight,order-id")],
}

# Two products that tie in December 2022 and sell at different unit prices in December 2023.
YEAR_OVER_YEAR_TABLES = SHOP_TABLES | {
    ORDERS: [
        ("o1", "c1", 1, 1, DEC, DEC, "Low"),
        ("o2", "c2", 1, 1, *[date(2023, 12, 1)] * 2, "Low"),
    ],
    ORDER_LINES: build_order_lines(
        ("o1", "p2", "0.25", 2, 0, 0),
        ("o1", "p1", "0.25", 2, 0, 0),
        ("o2", "p2", "0.50", 5, 0, 0),
        ("o2", "p1", "0.50", 3, 0, 0),
    ),
}


def build_calendar_rollup_rows(
    date_role: str, december_metrics: tuple, january_metrics: tuple
) -> list[tuple]:
    rows = [(date_role, "all", None, None, None, 7, 3, 5, 100, 14)]
    for (year, quarter, month), metrics in (
        ((2022, 4, 12), december_metrics),
        ((2023, 1, 1), january_metrics),
    ):
        periods = [
            ("year", year, None, None),
            ("quarter", year, quarter, None),
            ("month", year, quarter, month),
        ]
        rows += [(date_role, *period, *metrics) for period in periods]
    return rows


EXPECTED_CUBE = {
    (3, 1, 1, 95, 15, 15 / 95): [
        ("North", "Home", "Garden"),
        ("North", "Home", None),
        (None, "Home", "Garden"),
    ],
    (2, 1, 1, 5, -1, -0.2): [
        (market, "Office", category)
        for market in ("North", None)
        for category in ("Garden", None)
    ],
    (2, 1, 1, 0, 0, None): [
        *(
            ("South", segment, category)
            for segment in ("Home", None)
            for category in ("Tools", None)
        ),
        *((None, segment, "Tools") for segment in ("Home", None)),
    ],
    (5, 2, 2, 100, 14, 0.14): [
        ("North", None, "Garden"),
        ("North", None, None),
        (None, None, "Garden"),
    ],
    (5, 2, 1, 95, 15, 15 / 95): [(None, "Home", None)],
    (7, 3, 2, 100, 14, 0.14): [(None, None, None)],
}

EXPECTED_REPORTS = {
    "calendar_sales_rollup": [
        *build_calendar_rollup_rows("order", (5, 2, 5, 100, 14), (2, 1, 0, 0, 0)),
        *build_calendar_rollup_rows("ship", (2, 1, 2, 5, -1), (5, 2, 3, 95, 15)),
    ],
    "monthly_sales_growth": [
        ("Norland", DEC, 100, 100, None, None),
        *(
            (*country_month, 0, 0, None, None)
            for country_month in [("Norland", JAN), ("Sudia", DEC), ("Sudia", JAN)]
        ),
    ],
    "daily_moving_sales": [
        ("North", DEC_30, 95, 95, 95),
        ("North", DEC_31, 5, 100, 100),
        *(("North", day, 0, 100, 100) for day in (JAN, JAN_2)),
        *(("South", day, 0, 0, 0) for day in (DEC_30, DEC_31, JAN, JAN_2)),
    ],
    "sales_change_bridge": [
        ("Garden", 2023, 100, 0, 0, 0, 0, -100, 0),
        ("Tools", 2023, 0, 0, 0, 0, 0, 0, 0),
    ],
    "market_segment_category_cube": [
        (*cell, *metrics) for metrics, cells in EXPECTED_CUBE.items() for cell in cells
    ],
    "approx_active_customers": [
        *(
            (market, period, 2, 2)
            for market in ("North", None)
            for period in ("2022", "2022-12")
        ),
        *(
            (market, period, 1, 1)
            for market in ("North", "South")
            for period in ("2023", "2023-01")
        ),
        *((None, period, 2, 2) for period in ("2023", "2023-01")),
        *[("North", "all", 3, 3), ("South", "all", 1, 1), (None, "all", 4, 3)],
    ],
    "approx_order_value_quantiles": [
        ("North", 2022, 2, 5, 98, 98),
        ("North", 2023, 1, 7, 7, 7),
        ("South", 2023, 1, 0, 0, 0),
    ],
    "top_products_by_country": [
        ("Norland", 2022, 1, "p1", "Bench", 80, 20, 3),
        ("Norland", 2022, 2, "p2", "Stool", 20, -6, 2),
        ("Sudia", 2023, 1, "p3", "Saw", 0, 0, 0),
    ],
    "supplier_scorecard": [
        ("Garden", "Acme", 1, 0, 80, 20, 0.8),
        ("Garden", "Unknown", 1, 1, 20, -6, 0.2),
        ("Tools", "Unknown", 1, 0, 0, 0, None),
    ],
    "discount_profitability": [
        ("Garden", "Seats", 0, 3, 0, 80, 20, 0.25),
        ("Garden", "Seats", 0.5, 2, 2, 20, -6, -0.3),
        ("Tools", "Saws", 0, 2, 1, 0, 0, None),
    ],
    "product_abc_classes": [("p1", 1, 80, 80, 0.8, "A"), ("p2", 2, 20, 100, 1, "B")],
    "delivery_performance": [
        ("Air", "High", 1, 0, 1, 1, 1, 1, 2),
        ("Ground", "Low", 2, 1, 1, 0, 2, 2, 5),
    ],
    "open_order_backlog": [
        *(("Ground", day, 1, 95, DEC_30) for day in (DEC_30, DEC_31)),
        *(("Ground", day, 0, 0, None) for day in (JAN, JAN_2)),
        *(("Air", day, 0, 0, None) for day in (DEC_30, DEC_31, JAN_2)),
        ("Air", JAN, 1, 0, JAN),
    ],
    "customer_cohort_retention": [(DEC, 0, 2, 2, 2, 1), (DEC, 1, 2, 1, 1, 0.5)],
    "customer_rfm_scores": [("c1", 0, 2, 95, 3, 3, 3), ("c2", 1, 1, 5, 1, 1, 1)],
    "sales_by_segment_then_and_now": [
        (2022, "Home", "Trade", 4, 1, 98, 16),
        (2022, None, "Office", 2, 1, 5, -1),
        (2023, "Trade", "Trade", 2, 1, 0, 0),
        (2023, None, None, 1, 1, 7, 1),
    ],
    "products_bought_together": [("p1", "p2", 2, 4, 3, 1)],
    "frequent_category_baskets": [("Garden/Seats", 1, 5, 5 / 6)],
}

EXPECTED_CHECKS = {
    "invalid_date_summary": [
        (5, 1, 1, 2, 1, 4, date(2024, 1, 10), date(2024, 1, 10), date(2024, 1, 12), 1)
    ],
    "defaulted_measure_report": [
        ("North", "sales", 3, 1, 1, 2 / 3, "$4.10"),
        *(
            ("North", measure, 3, 0, 0, 0, None)
            for measure in ("quantity", "discount", "profit", "shipping_cost")
        ),
    ],
    "check_not_null": [
        (name, 4, 1, 50) if name == "city" else (name, 4, 0, None)
        for name in REQUIRED_TEXT
    ],
    "check_domain": [
        (50, "sales", "out_of_range", "1e10", None),
        (50, "segment", "too_long", "x" * 21, 20),
    ],
    "approx_heavy_keys": [
        *[
            ("city", "Velden", 2, 5),
            ("city", "VELDEN", 1, 5),
            ("city", "Veldén ", 1, 5),
            ("customer_id", "c1", 5, 5),
        ],
        *[
            ("order_id", "o1", 4, 5),
            ("order_id", "o5", 1, 5),
            ("product_id", "p1", 3, 5),
            ("product_id", "p2", 2, 5),
        ],
    ],
    "first_row_conflicts": [
        ("order", "o1", "city", "Velden", 2, 1),
        ("product", "p2", "product_name", "Acme Bench", 2, 1),
    ],
    "resent_order_diff": [("o1", True, 4, 2, 1, -58)],
    "check_unique": [
        ("extract_rows", 10, 30, 3),
        ("oltp_categories", 1, 2, 2),
        ("oltp_locations", 1, 3, 2),
        ("oltp_order_lines", 1, 2, 2),
    ],
    "check_foreign_keys": [
        *(("oltp_order_lines", "order_id", order, 1) for order in ("o8", "o9")),
        *(
            ("oltp_products", column, "9", 1)
            for column in ("category_id", "supplier_id")
        ),
        ("oltp_orders", "customer_id", "c9", 1),
    ],
    "check_customer_history": [
        (1, "overlap", "c1", 2),
        (1, "wrong_flag", "c1", 2),
        (3, "gap", "c2", 4),
        (3, "inverted", "c2", 4),
    ],
    "ambiguous_locations": [("Ulm", "Up", "Norland", "North", 2, "111", "East", 3, 2)],
    "reconcile_layers": [
        (None, 2, 0, 0, 2, 3, 0, 0, 3),
        (DEC, 6, 5, 1, 0, 103, 100, 3, 0),
        (JAN, 3, 2, 1, 0, 7, 0, 7, 0),
    ],
    "first_reject_reasons": [
        (1, "ProductID=p4", 1, 9, 4),
        (2, "CustomerID=c2", 2, 4, 4),
        (3, "CustomerID=c9", 1, 8, 4),
    ],
    "product_identity_groups": [("p1", "p1", 2, 1), ("p2", "p1", 2, 2)],
    "customer_identity_groups": [("c1", "c1", 2), ("c2", "c1", 2), ("c3", "c3", 1)],
    "location_spelling_groups": [
        (city, "Upmark", "Norland", "North", 1, 3, "Velden")
        for city in ("Velden", "VELDEN", "Veldén ")
    ],
}

# Only a subset of the expected rows is listed for these queries.
SPOT_CHECKS = {
    "approx_extract_profile": [("city", 1, 4, 6, 7, 3), ("row_id", 1, 4, 1, 1, 2)],
    "extract_header_report": [
        ("a.csv", "order_id", "present", 1, None, True),
        ("a.csv", "ship_date", "absent", None, None, True),
        ("a.csv", "market", "defaulted", None, "N/A", True),
        ("a.csv", "shipping_cost", "renamed", 3, None, True),
    ],
    "discover_dependencies": [
        ("product_id", "product_name", 2, 1, 1, 2 / 3),
        ("city", "order_id", 3, 0, 0, 1),
    ],
    "extract_drift": [
        ("segment", 1, 3),
        ("market", pytest.approx(2 / 7), 0),
        ("quantity", pytest.approx(2 / 3), 2),
    ],
}

# At 12.5 cents per unit, increases of one and three units round to 13 and 38 cents.
TIE_AND_ROUNDING_CASES = {
    "sales_change_bridge": [
        ("Garden", 2023, 0.5, 1, Decimal("0.51"), Decimal("-0.01"), 0, 0, 0)
    ],
    "monthly_sales_growth": [("Norland", date(2023, 12, 1), 1, 1, 0.5, 1)],
    "top_products_by_country": [("Norland", 2022, 1, "p1", "Bench", 0.25, 0, 2)],
    "product_abc_classes": [
        ("p1", 1, 0.75, 0.75, 0.5, "A"),
        ("p2", 2, 0.75, 1.5, 1, "A"),
    ],
    "customer_rfm_scores": [("c1", 365, 1, 0.5, 1, 1, 1), ("c2", 0, 1, 1, 3, 1, 3)],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED_REPORTS | EXPECTED_CHECKS)
def test_result_matches_expected_rows(spark, shop_dir, name):
    expected = sorted(
        (EXPECTED_REPORTS | EXPECTED_CHECKS)[name],
        key=lambda row: [(value is not None, value) for value in row],
    )
    assert collect_sorted(QUERIES[name](spark, shop_dir)) == expected


@pytest.mark.parametrize("name", SPOT_CHECKS)
def test_result_contains_expected_rows(spark, shop_dir, name):
    actual = collect_sorted(QUERIES[name](spark, shop_dir))
    assert [row for row in SPOT_CHECKS[name] if row not in actual] == []


@pytest.mark.parametrize("name", TIE_AND_ROUNDING_CASES)
def test_tie_breaking_and_rounding(spark, tmp_path, name):
    actual = collect_sorted(
        QUERIES[name](spark, write_data_folder(tmp_path, YEAR_OVER_YEAR_TABLES))
    )
    assert set(TIE_AND_ROUNDING_CASES[name]) <= set(actual)


@pytest.mark.parametrize("name", [*EXPECTED_REPORTS, "discover_dependencies"])
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_data_folder(tmp_path, {})).collect() == []


def test_drift_is_null_for_empty_extract(spark, tmp_path):
    drift = QUERIES["extract_drift"](
        spark, write_data_folder(tmp_path, SHOP_TABLES | {EXTRACT_ROWS: []})
    )
    assert [row[1:] for row in drift.collect()] == [(None, None)] * 12
