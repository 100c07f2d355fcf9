"""The normalized layer: an order database of eight tables."""

from starloom.model.table import Field, Table, foreign_key, text

# Placeholder for a missing postal code, market or region.
NOT_AVAILABLE = "N/A"

CUSTOMERS = Table(
    "customers",
    (text("customer_id", 20), text("customer_name", 100), text("segment", 20)),
    key=("customer_id",),
)

LOCATIONS = Table(
    "locations",
    (
        Field("location_id", "bigint"),
        text("city", 100),
        text("state", 100),
        text("country", 100),
        text("postal_code", 20, nullable=True),
        text("region", 50),
        text("market", 20),
    ),
    key=("location_id",),
)

SHIPPERS = Table(
    "shippers",
    (Field("shipper_id", "bigint"), text("ship_mode", 30)),
    key=("shipper_id",),
)

SUPPLIERS = Table(
    "suppliers",
    (Field("supplier_id", "bigint"), text("supplier_name", 150)),
    key=("supplier_id",),
)

CATEGORIES = Table(
    "categories",
    (
        Field("category_id", "bigint"),
        text("category_name", 50),
        text("sub_category", 50),
    ),
    key=("category_id",),
)

PRODUCTS = Table(
    "products",
    (
        text("product_id", 20),
        text("product_name", 200),
        foreign_key(CATEGORIES),
        foreign_key(SUPPLIERS, nullable=True),
    ),
    key=("product_id",),
)

ORDERS = Table(
    "orders",
    (
        text("order_id", 25),
        foreign_key(CUSTOMERS),
        foreign_key(LOCATIONS),
        foreign_key(SHIPPERS),
        Field("order_date", "date"),
        Field("ship_date", "date"),
        text("order_priority", 15),
    ),
    key=("order_id",),
)

# A row's source CSV file and record number, if it was loaded from CSV.
LINEAGE_FIELDS = (
    text("file_name", nullable=True),
    Field("record_no", "bigint", nullable=True),
)

ORDER_LINES = Table(
    "order_lines",
    (
        Field("line_id", "bigint"),
        foreign_key(ORDERS),
        foreign_key(PRODUCTS),
        Field("sales", "decimal(12,2)"),
        Field("quantity", "int"),
        Field("discount", "decimal(5,2)", default="0"),
        Field("profit", "decimal(12,2)"),
        Field("shipping_cost", "decimal(10,2)", default="0"),
    ),
    key=("line_id",),
    bookkeeping=(Field("row_pos", "bigint", nullable=True), *LINEAGE_FIELDS),
)

NORMALIZED = (
    CUSTOMERS,
    LOCATIONS,
    SHIPPERS,
    SUPPLIERS,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    ORDER_LINES,
)

# Lookup tables: rows are identified by their attributes and referenced by a surrogate key.
LOOKUPS = (LOCATIONS, SHIPPERS, SUPPLIERS, CATEGORIES)

MEASURES = ("sales", "quantity", "discount", "profit", "shipping_cost")

# The join key for location lookups; postal code and region are not compared.
LOCATION_COLUMNS = ("city", "state", "country", "market")
