"""The star layer: five dimension tables and one fact table at order line grain."""

from dataclasses import replace

from starloom.model.normalized import NOT_AVAILABLE, ORDER_LINES
from starloom.model.table import Field, Table, foreign_key, text

# Placeholder for products without a supplier.
UNKNOWN_SUPPLIER = "Unknown"

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("year", "int"),
        Field("quarter", "int"),
        text("quarter_name", 2),
        Field("month", "int"),
        text("month_name", 10),
        text("month_short", 3),
        Field("week", "int"),
        Field("day_of_month", "int"),
        Field("day_of_week", "int"),
        text("day_name", 10),
        Field("is_weekend", "int", default="0"),
    ),
    key=("date_key",),
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", "bigint"),
        text("product_id", 20),
        text("product_name", 200),
        text("sub_category", 50),
        text("category", 50),
        text("supplier_name", 150, default=f"'{UNKNOWN_SUPPLIER}'"),
    ),
    key=("product_key",),
    unique=("product_id",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", "bigint"),
        text("customer_id", 20),
        text("customer_name", 100),
        text("segment", 20),
        Field("valid_from", "date"),
        Field("valid_to", "date", nullable=True),
        Field("is_current", "int", default="1"),
    ),
    key=("customer_key",),
)

DIM_LOCATION = Table(
    "dim_location",
    (
        Field("location_key", "bigint"),
        text("city", 100),
        text("state", 100),
        text("country", 100),
        text("market", 20),
        text("region", 50),
        text("postal_code", 20, default=f"'{NOT_AVAILABLE}'"),
    ),
    key=("location_key",),
)

DIM_SHIP_MODE = Table(
    "dim_ship_mode",
    (
        Field("ship_mode_key", "bigint"),
        text("ship_mode", 30),
        text("order_priority", 15),
    ),
    key=("ship_mode_key",),
    unique=("ship_mode", "order_priority"),
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("sales_key", "bigint"),
        text("order_id", 25),
        foreign_key(DIM_PRODUCT),
        foreign_key(DIM_CUSTOMER),
        foreign_key(DIM_LOCATION),
        foreign_key(DIM_SHIP_MODE),
        foreign_key(DIM_DATE, "order_date_key"),
        foreign_key(DIM_DATE, "ship_date_key"),
        Field("sales", "decimal(12,2)"),
        Field("quantity", "int"),
        Field("discount", "decimal(6,4)", default="0"),
        Field("profit", "decimal(12,2)"),
        Field("shipping_cost", "decimal(10,2)", default="0"),
        Field("delivery_days", "int", default="0"),
    ),
    key=("sales_key",),
    bookkeeping=(Field("line_id", "bigint", nullable=True),),
)

DIMENSIONS = (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER, DIM_LOCATION, DIM_SHIP_MODE)
STAR = (*DIMENSIONS, FACT_SALES)

# Order lines that produced no fact row. Stored in full alongside the star schema for later retry.
SKIPPED_LINES = Table(
    "skipped_lines",
    (
        *(replace(field, parent=None) for field in ORDER_LINES.fields),
        text("customer_id", nullable=True),
        Field("order_date", "date", nullable=True),
        text("reason"),
    ),
    key=("line_id",),
)
