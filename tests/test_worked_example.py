"""End-to-end CLI tests that check all fourteen tables against hand-computed results for six synthetic CSV rows."""

import shutil

import pytest

from starloom.catalog import QUERIES
from starloom.cli import main
from starloom.jobs.layers import open_warehouse
from starloom.model.extract import QUARANTINED_ROWS
from starloom.model.normalized import NORMALIZED, ORDER_LINES
from starloom.model.star import DIM_CUSTOMER, FACT_SALES, SKIPPED_LINES, STAR
from tests.support import collect_sorted

HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Country,"
    "Postal Code,Region,Market,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,"
    "Profit,Freight,Order Priority"
)
RECORDS = [
    "1,ord1,12/30/2015,1/2/2016,Standard,cus1,Ana Kos,Consumer,Boston,MA,US,02108,East,US,"
    "prd1,Furniture,Chairs,Acme Chair,100.00,2,0.1,20.00,5.00,High",
    "2,ord1,12/30/2015,1/5/2016,Express,cus3,Cy Lee,Consumer,Boston,MA,US,02109,East,US,"
    'prd2,Office,Paper,"Bolt 12"" Roll, white",2.675,2.7,0.155,-1.50,,Low',
    "3,ord2,1/1/2016,1/3/2016,Express,cus1,Ana Kos,Corporate,León,GUA,MX,,North,LATAM,"
    "prd1,Furniture,Chairs,Zed Chair,abc,,0,0,1.25,Low",
    "4,ord3,1/3/2016,1/2/2016,Standard,cus2,Bo Ray,Consumer,León,GUA,MX,N/A,North,LATAM,"
    "prd3,Office,Paper,Acme Pad,50.00,1,0.002,-5.00,2.00,High",
    "5,ord3,1/3/2016,1/2/2016,Standard,cus2,Bo Ray,Consumer,León,GUA,MX,N/A,North,LATAM,"
    "prd3,Office,Paper,Acme Pad,50.00,1,0.002,-5.00,2.00,High",
    "6,ord4,not a date,2/30/2016,Drone,cus4,Di Fox,Consumer,Lyon,ARA,FR,,Central,EU,"
    "prd4,Tech,Phones,Core Phone,9.00,1,0,1.00,1.00,Low",
]
LATE_RECORD = (
    "7,ord0,12/28/2015,12/29/2015,Drone,cus2,Bo Rey,Trade,Lyon,ARA,FR,,Central,EU,"
    "prd1,Tech,Phones,Core Phone,9.00,1,0,1.00,1.00,Low"
)

# Edge cases: ord1 resolves to its city's other postal code, cus3 has no orders, supplier Zed has
# no products, and cus1's segment change is dropped because deduplication keeps the first row.
EXPECTED_TABLES = {
    "customers": """
        cus1|Ana Kos|Consumer
        cus2|Bo Ray|Consumer
        cus3|Cy Lee|Consumer""",
    "locations": """
        1|León|GUA|MX|N/A|North|LATAM
        2|Boston|MA|US|02108|East|US
        3|Boston|MA|US|02109|East|US""",
    "shippers": """
        1|Express
        2|Standard""",
    "suppliers": """
        1|Acme
        2|Bolt
        3|Zed""",
    "categories": """
        1|Furniture|Chairs
        2|Office|Paper""",
    "products": """
        prd1|Acme Chair|1|1
        prd2|Bolt 12" Roll, white|2|2
        prd3|Acme Pad|2|1""",
    "orders": """
        ord1|cus1|3|2|2015-12-30|2016-01-02|High
        ord2|cus1|1|1|2016-01-01|2016-01-03|Low
        ord3|cus2|1|2|2016-01-03|2016-01-02|High""",
    "order_lines": """
        1|ord1|prd1|100.00|2|0.10|20.00|5.00
        2|ord1|prd2|2.67|2|0.16|-1.50|0.00
        3|ord2|prd1|0.00|1|0.00|0.00|1.25
        4|ord3|prd3|50.00|1|0.00|-5.00|2.00
        5|ord3|prd3|50.00|1|0.00|-5.00|2.00""",
    "dim_date": """
        20151230|2015-12-30|2015|4|Q4|12|December|Dec|53|30|3|Wednesday|0
        20151231|2015-12-31|2015|4|Q4|12|December|Dec|53|31|4|Thursday|0
        20160101|2016-01-01|2016|1|Q1|1|January|Jan|53|1|5|Friday|0
        20160102|2016-01-02|2016|1|Q1|1|January|Jan|53|2|6|Saturday|1
        20160103|2016-01-03|2016|1|Q1|1|January|Jan|53|3|7|Sunday|1""",
    "dim_product": """
        1|prd1|Acme Chair|Chairs|Furniture|Acme
        2|prd3|Acme Pad|Paper|Office|Acme
        3|prd2|Bolt 12" Roll, white|Paper|Office|Bolt""",
    "dim_customer": """
        1|cus1|Ana Kos|Consumer|2015-12-30|None|1
        2|cus2|Bo Ray|Consumer|2016-01-03|None|1""",
    "dim_location": """
        1|León|GUA|MX|LATAM|North|N/A
        2|Boston|MA|US|US|East|02108
        3|Boston|MA|US|US|East|02109""",
    "dim_ship_mode": """
        1|Express|Low
        2|Standard|High""",
    "fact_sales": """
        1|ord1|1|1|3|2|20151230|20160102|100.00|2|0.1000|20.00|5.00|3
        2|ord1|3|1|3|2|20151230|20160102|2.67|2|0.1600|-1.50|0.00|3
        3|ord2|1|1|1|1|20160101|20160103|0.00|1|0.0000|0.00|1.25|2
        4|ord3|2|2|1|2|20160103|20160102|50.00|1|0.0000|-5.00|2.00|0
        5|ord3|2|2|1|2|20160103|20160102|50.00|1|0.0000|-5.00|2.00|0""",
}


def write_csv(directory, *records: str, file_name: str = "orders.csv") -> str:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(
        "\n".join([HEADER, *records, ""]).encode("latin-1")
    )
    return str(directory)


def format_table_rows(layer, table) -> list[str]:
    return [
        "|".join(map(str, row))
        for row in collect_sorted(layer[table].select(*table.columns))
    ]


def get_expected_rows(table) -> list[str]:
    return [line.strip() for line in EXPECTED_TABLES[table.name].strip().splitlines()]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("example")
    assert (
        main(
            ["build", write_csv(base_dir / "in", *RECORDS), str(base_dir / "warehouse")]
        )
        == 0
    )
    return str(base_dir / "warehouse")


@pytest.fixture
def own_copy(built, tmp_path) -> str:
    return str(shutil.copytree(built, tmp_path / "warehouse"))


@pytest.mark.parametrize("table", NORMALIZED + STAR, ids=lambda table: table.name)
def test_table_matches_expected_rows(spark, built, table):
    normalized, star = open_warehouse(spark, built)
    assert format_table_rows(
        star if table in STAR else normalized, table
    ) == get_expected_rows(table)


def test_row_with_invalid_dates_is_quarantined_with_raw_values(spark, built):
    (row,) = open_warehouse(spark, built).normalized[QUARANTINED_ROWS].collect()
    assert (row.file_name, row.record_no, row.reason) == ("orders.csv", 6, "bad_date")
    assert (row.bad_columns, row.order_date, row.ship_date) == (
        "order_date,ship_date",
        "not a date",
        "2/30/2016",
    )


def test_strict_mode_fails_before_either_stage_writes(spark, tmp_path, capsys):
    assert (
        main(
            [
                "build",
                write_csv(tmp_path / "in", *RECORDS),
                str(tmp_path / "warehouse"),
                "--strict",
            ]
        )
        == 1
    )
    assert "bad_date: 1" in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()


def test_reload_produces_same_tables_but_requires_star_rebuild(
    spark, own_copy, tmp_path, capsys
):
    assert main(["load", write_csv(tmp_path / "in", *RECORDS), own_copy]) == 0
    assert main(["refresh", own_copy]) == 1
    assert "load the star anew" in capsys.readouterr().err
    assert main(["star", own_copy]) == 0
    for layer, tables in zip(open_warehouse(spark, own_copy), (NORMALIZED, STAR)):
        assert [format_table_rows(layer, table) for table in tables] == [
            get_expected_rows(table) for table in tables
        ]


def test_watch_ingests_new_file_into_both_layers_exactly_once(
    spark, own_copy, tmp_path
):
    for _ in range(2):
        assert main(["watch", write_csv(tmp_path / "in", LATE_RECORD), own_copy]) == 0
    normalized, star = open_warehouse(spark, own_copy)
    assert format_table_rows(normalized, ORDER_LINES) == [
        *get_expected_rows(ORDER_LINES),
        "6|ord0|prd1|9.00|1|0.00|1.00|1.00",
    ]
    assert format_table_rows(star, FACT_SALES) == [
        *get_expected_rows(FACT_SALES),
        "6|ord0|1|2|4|3|20151228|20151229|9.00|1|0.0000|1.00|1.00|1",
    ]
    assert format_table_rows(star, DIM_CUSTOMER)[1:] == [
        "2|cus2|Bo Ray|Consumer|2015-12-28|None|1"
    ]


def test_compaction_preserves_rows(spark, own_copy, capsys):
    assert main(["compact", "star", own_copy]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len([*STAR, SKIPPED_LINES])
    assert format_table_rows(
        open_warehouse(spark, own_copy).star, FACT_SALES
    ) == get_expected_rows(FACT_SALES)


def test_query_and_listing_commands_print_expected_output(built, capsys):
    statement = "SELECT sum(sales) FROM fact_sales JOIN dim_product USING (product_key) WHERE category = 'Office'"
    expected_outputs = {
        ("sql", statement, built): "102.67",
        ("report", "abc_classes", built): "202.67",
        ("audit", built): "20160103",
        (
            "ddl",
            "normalized",
            "--dialect",
            "mysql",
        ): "`discount` DECIMAL(5,2) DEFAULT 0 NOT NULL",
        ("list",): f"query {list(QUERIES)[-1]}: ",
    }
    for argv, expected in expected_outputs.items():
        assert main(argv) == 0
        assert expected in capsys.readouterr().out
