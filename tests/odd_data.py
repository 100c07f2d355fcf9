"""Generate a small data folder of edge-case rows. All data, including the invalid values, is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from starloom.model.extract import RAW_COLUMNS, EXTRACT_CSV, EXTRACT_ROWS
from starloom.model.normalized import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    MEASURES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starloom.model.star import DIM_CUSTOMER
from tests.support import VALID_CELLS, write_data_folder

# IDs that differ only in case or padding, and two whose sort order is reversed in UTF-16.
CUSTOMER_IDS = [
    "c1",
    "C1",
    "c1 ",
    " c1",
    "ç1",
    "c～",
    "c\U0001f600",
    *(f"c{n}" for n in range(2, 14)),
]
PRODUCT_IDS = ["p1", "P1", "p1 ", "p'2", *(f"p{n}" for n in range(3, 18))]
ORDER_IDS = ["o1", "O1", "o1 ", *(f"o{n}" for n in range(2, 110))]
NAMES = [
    "Ana Kos",
    "ana kos ",
    "Anna Kos",
    "Ana Kós",
    "Na Kos",
    "Ana Kosz",
    "Bo",
    "B",
    "oB",
    "\U0001f600o",
]
SEGMENTS = ["Home", "home", "Trade"]
CITIES = ["León", "Leon", "LEÓN ", " León", "León", "Le on", "Le\xa0on", "Ulm"]
SHIP_MODES = ["Ground", "ground", "Air", "Drone"]
CATEGORY_PAIRS = [
    ("Garden", "Lights"),
    ("Garden", "Seats"),
    ("Office", "Lights"),
    ("office", "Pens"),
    ("Toys", "Kites"),
]
PRODUCT_NAMES = [
    "Acme Chair",
    "ACME Chair",
    "\xa0Acme\tLamp",
    'Bolt 12" Roll, white',
    "Zed,\nsee label",
    " ",
    "\x1c",
    "Back\\slash Pen",
    '"Quoted" Kite',
    *(f"Maker{n} Thing" for n in range(150)),
]
VALID_NUMBERS = [
    "2.675",
    "2.665",
    "0.125",
    "-0.375",
    "0.155",
    "0.002",
    "0.00495",
    " 7 ",
    "+3",
    ".5",
    "5.",
    "1e1",
    "-2.7",
    "19.99",
    "0",
    "-0",
    "42",
]
INVALID_NUMBERS = [
    "$4.10",
    "4,10",
    "15%",
    "7d",
    "inf",
    "1e999",
    "0x1p3",
    "\t4",
    "4\n",
    "٤",
    "1e",
    "-1e15",
    "3e9",
]
INVALID_DATES = [
    "2/30/2024",
    "31/12/2024",
    "3/7/24",
    " 1/2/2024",
    "1/2-2024",
    "2024-1-2",
    "1/2/2024 24:00",
    "1/2/2024\n",
    "2024-01-02T03:04",
]
INVALID_TEXTS = [None, "", "NA", "N/A", "null", " NA", "x" * 21, "é" * 151, "y " * 3000]


def write_edge_case_folder(path: Path, seed: int) -> str:
    rng = random.Random(seed)
    earliest_order = VALID_CELLS | {"order_id": "early", "order_date": "12/1/2021"}
    extract_rows = [
        (
            position,
            datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(40)),
            *cells.values(),
        )
        for position, cells in zip(
            [*_random_ids(rng, 320), 2**41],
            [*_generate_extract_rows(rng, 320), earliest_order],
        )
    ]
    return write_data_folder(
        path,
        {
            **_generate_warehouse_tables(rng),
            EXTRACT_ROWS: extract_rows,
            EXTRACT_CSV: _generate_csv_records(rng),
        },
    )


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value with probability 1/3, otherwise choose uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_ids(rng: random.Random, count: int) -> list[int]:
    """Sample unique, unordered IDs with gaps, including negative values and values beyond 32 bits."""
    return rng.sample([*range(-3, count), *range(2**40, 2**40 + count)], count)


def _random_date(rng: random.Random) -> date:
    return date(2021, 12, 26) + timedelta(
        days=_skewed_choice(rng, [8, *range(12), *range(0, 500, 23)])
    )


def _random_location(rng: random.Random) -> tuple:
    postal_code = rng.choice([None, "N/A", "02108", "2108.0"])
    state = rng.choice(["Up", "Down"])
    country = _skewed_choice(rng, ["Norland", "Sudland"])
    return (
        rng.choice(CITIES),
        state,
        country,
        postal_code,
        rng.choice(["East", "West"]),
        country[:3],
    )


def _random_amount(rng: random.Random) -> Decimal:
    return Decimal(rng.choice([0, 267, -267, 1999, rng.randrange(-500, 90000)])).scaleb(
        -2
    )


def _generate_warehouse_tables(rng: random.Random) -> dict:
    def add_surrogate_keys(rows: list[tuple]) -> list[tuple]:
        return [(key, *row) for key, row in zip(_random_ids(rng, len(rows)), rows)]

    def random_foreign_key(parent_rows: list[tuple], orphan_key):
        return (
            orphan_key if rng.random() < 0.06 else _skewed_choice(rng, parent_rows)[0]
        )

    customers = [
        (key, rng.choice(NAMES), rng.choice(SEGMENTS)) for key in CUSTOMER_IDS[:-3]
    ]
    locations = add_surrogate_keys([_random_location(rng) for _ in range(20)] * 2)
    shippers = add_surrogate_keys([(mode,) for mode in SHIP_MODES[:3] * 2])
    suppliers = add_surrogate_keys(
        [("Acme",), ("Acme",), ("ACME",), ("Zed,",), ("Unknown",)]
    )
    categories = add_surrogate_keys(CATEGORY_PAIRS[:4] + CATEGORY_PAIRS[:2])
    products = [
        (
            key,
            rng.choice(PRODUCT_NAMES[:9]),
            random_foreign_key(categories, 999),
            rng.choice([None, random_foreign_key(suppliers, 999)]),
        )
        for key in PRODUCT_IDS[:-4]
    ]
    orders = [
        (
            key,
            random_foreign_key(customers, CUSTOMER_IDS[-1]),
            random_foreign_key(locations, 999),
            random_foreign_key(shippers, 999),
            _random_date(rng),
            _random_date(rng),
            rng.choice(["Low", "High"]),
        )
        for key in ORDER_IDS[:80]
    ]
    order_lines = [
        (
            random_foreign_key(orders, ORDER_IDS[-1]),
            random_foreign_key(products, PRODUCT_IDS[-1]),
            _random_amount(rng),
            rng.randint(-2, 6),
            Decimal(rng.choice(["0.00", "0.16", "0.50"])),
            _random_amount(rng),
            _random_amount(rng),
        )
        for _ in range(300)
    ]
    customer_versions = [
        (
            _skewed_choice(rng, [*CUSTOMER_IDS[:10], CUSTOMER_IDS[-1]]),
            rng.choice(NAMES),
            rng.choice(SEGMENTS),
            _random_date(rng),
            rng.choice(
                [None, _random_date(rng), _random_date(rng), date(9999, 12, 30)]
            ),
            rng.randint(0, 1),
        )
        for _ in range(40)
    ]
    return {
        CUSTOMERS: customers,
        LOCATIONS: locations,
        SHIPPERS: shippers,
        SUPPLIERS: suppliers,
        CATEGORIES: categories,
        PRODUCTS: products,
        ORDERS: orders,
        ORDER_LINES: add_surrogate_keys(order_lines + order_lines[:9]),
        DIM_CUSTOMER: add_surrogate_keys(customer_versions + customer_versions[:3]),
    }


def _generate_extract_rows(rng: random.Random, count: int) -> list[dict]:
    def format_date(day: date) -> str:
        pattern = rng.choice(["{0.month}/{0.day}/{0.year}", "{0:%m-%d-%Y}", "{0}"])
        return pattern.format(day) + rng.choice(["", "", " 7:05", " 23:59:59"])

    def generate_row() -> dict:
        values = [
            str(rng.randrange(200)),
            _skewed_choice(rng, ORDER_IDS),
            format_date(_random_date(rng)),
            format_date(_random_date(rng)),
            rng.choice(SHIP_MODES),
            _skewed_choice(rng, CUSTOMER_IDS),
            _skewed_choice(rng, NAMES),
            _skewed_choice(rng, SEGMENTS),
            *_random_location(rng),
            _skewed_choice(rng, PRODUCT_IDS),
            *rng.choice(CATEGORY_PAIRS),
            rng.choice(rng.choice([PRODUCT_NAMES[:9], PRODUCT_NAMES])),
            *(rng.choice(VALID_NUMBERS) for _ in MEASURES),
            rng.choice(["Low", "High"]),
        ]
        cells = dict(zip(RAW_COLUMNS, values, strict=True))
        for column in rng.sample(RAW_COLUMNS, rng.choice([0, 0, 0, 1, 1, 3])):
            invalid_values = (
                INVALID_NUMBERS
                if column in MEASURES
                else INVALID_DATES if column.endswith("_date") else []
            )
            cells[column] = rng.choice(invalid_values + INVALID_TEXTS)
        return cells

    rows = [generate_row() for _ in range(count - count // 10)]
    return rows + rng.choices(rows, k=count // 10)


def _generate_csv_records(rng: random.Random) -> list[tuple]:
    def encode_record(fields: list) -> bytes:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue()[:-2].encode("latin-1", "replace")

    def build_layout_without(*excluded: str) -> dict:
        return {column: column for column in RAW_COLUMNS if column not in excluded}

    layouts = {
        "b.csv": {
            f" {column.title().replace('_', ' ')} ": column for column in RAW_COLUMNS
        },
        "B 1+%20é.csv": {
            column.replace("_", "-"): column
            for column in rng.sample(RAW_COLUMNS, len(RAW_COLUMNS))
        },
        "007": build_layout_without("sub_category", "shipping_cost")
        | {
            "Shipping": "ship_mode",
            "SubCategory": "sub_category",
            "Freight": "shipping_cost",
            "A\nB": "city",
        },
        "_short.csv": build_layout_without(
            "row_id", "postal_code", "region", "market", "quantity", "segment"
        ),
        "no date.csv": build_layout_without("ship_date"),
        "twice.csv": build_layout_without() | {"Order-ID": "order_id"},
    }
    records = [
        ("header only.csv", encode_record(list(RAW_COLUMNS))),
        ("blank header.csv", b""),
    ]
    records.append(("blank header.csv", encode_record(list(RAW_COLUMNS))))
    for name, layout in layouts.items():
        data_rows = [
            [cells[column] for column in layout.values()]
            for cells in _generate_extract_rows(rng, 40)
        ]
        edge_case_rows = [
            list(layout),
            [""] * len(layout),
            data_rows[0][:-3],
            [*data_rows[1], ""],
            [*data_rows[2], "a\n\nb"],
        ]
        lines = [*map(encode_record, data_rows + edge_case_rows), b"", b""]
        rng.shuffle(lines)
        records += [(name, line) for line in [encode_record(list(layout)), *lines]]
    return [(3 * position, *record) for position, record in enumerate(records)]
