"""Build, update and query a sales warehouse."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import QUERIES, REPORTS
from starloom.errors import WarehouseError
from starloom.jobs import (
    database_export,
    layers,
    normalized_load,
    restatements,
    resumable,
    star_load,
)
from starloom.jobs.intake import Intake, take_in_csv
from starloom.jobs.layers import LAYER_TABLES, AUXILIARY_TABLES, open_warehouse
from starloom.jobs.warehouse import build_warehouse
from starloom.model.extract import DEFAULT_FORMAT, ExtractFormat
from starloom.model.naming import PASCAL_CASE, SNAKE_CASE
from starloom.session import build_session
from starloom.sources.csv_extract import CsvExtract
from starloom.sources.database import Database
from starloom.sources.ddl import DIALECTS, create_table, dialect_of
from starloom.sources.layer import Layer
from starloom.streaming import loads, sink

Arguments = argparse.Namespace


def create(spark: SparkSession, args: Arguments) -> None:
    """Create empty tables for a layer. Resets an existing star schema; fails on an existing normalized layer."""
    creators = {"normalized": layers.create_normalized, "star": layers.create_star}
    creators[args.layer](getattr(open_warehouse(spark, args.warehouse), args.layer))


def build(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files into the normalized tables, then build the star schema."""
    build_warehouse(
        args.input,
        open_warehouse(spark, args.warehouse),
        _build_extract_format(args),
        args.strict,
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the normalized tables from CSV files."""
    target = open_warehouse(spark, args.warehouse).normalized
    if args.batches:
        resumable.load_normalized_in_stages(
            _read_input(spark, args), target, args.batches, args.max_batches
        )
    else:
        normalized_load.replace_normalized(_read_input(spark, args), target)


def append(spark: SparkSession, args: Arguments) -> None:
    """Append CSV files to the normalized tables."""
    target = open_warehouse(spark, args.warehouse).normalized
    normalized_load.append_normalized(_read_input(spark, args), target)


def star(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the star schema from the normalized tables."""
    source, target = open_warehouse(spark, args.warehouse)
    if args.batches:
        resumable.load_star_in_stages(source, target, args.batches, args.max_batches)
    else:
        star_load.load_star(source, target)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new rows from the normalized tables into the star schema."""
    star_load.refresh_star(*open_warehouse(spark, args.warehouse))


def restate(spark: SparkSession, args: Arguments) -> None:
    """Replace existing orders in both layers with restated versions from CSV files."""
    restatements.restate_orders(
        _read_input(spark, args), open_warehouse(spark, args.warehouse)
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Stream CSV files from a landing directory into both layers, loading each file once."""
    job = loads.maintain_warehouse_from_csv(
        args.input, open_warehouse(spark, args.warehouse), _build_extract_format(args)
    )
    sink.start(spark, job, args.every).awaitTermination()


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Import the order tables of a relational database into the normalized layer."""
    layers.import_tables(
        _connect_database(spark, args), open_warehouse(spark, args.warehouse).normalized
    )


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a layer to a relational database, adding only missing data, and reconcile the result."""
    source = getattr(open_warehouse(spark, args.warehouse), args.layer)
    tables = LAYER_TABLES[args.layer]
    database = _connect_database(spark, args)
    database_export.export_tables(
        source, database, tables, not args.no_references, args.replace
    )
    return database_export.compare_export(source, database, tables)


def insert(spark: SparkSession, args: Arguments) -> None:
    """Append CSV files directly to the order tables of a relational database; rerun to resume."""
    database_export.append_extract(
        _read_input(spark, args),
        _connect_database(spark, args),
        Layer(spark, args.quarantine),
    )


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the row and column counts, maximum key and totals for all 14 tables."""
    return layers.audit(open_warehouse(spark, args.warehouse))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a layer's tables into fewer files and print any unreferenced directories."""
    layer = getattr(open_warehouse(spark, args.warehouse), args.layer)
    for table in (*LAYER_TABLES[args.layer], *AUXILIARY_TABLES):
        if table in layer:
            layer.compact(table)
    print(*layer.unlisted_folders(), sep="\n")


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement against the warehouse tables."""
    layers.register_views(open_warehouse(spark, args.warehouse), args.naming)
    return spark.sql(args.statement)


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report on a warehouse."""
    return REPORTS[args.name](open_warehouse(spark, args.warehouse).normalized)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a query on a directory of exported Parquet tables without modifying it."""
    return QUERIES[args.name](spark, args.data_dir)


def _build_extract_format(args: Arguments) -> ExtractFormat:
    return ExtractFormat(encoding=args.encoding, date_patterns=tuple(args.date_pattern))


def _read_input(spark: SparkSession, args: Arguments) -> Intake:
    intake = take_in_csv(
        CsvExtract.read(spark, args.input, _build_extract_format(args))
    )
    if args.strict:
        intake.require_flawless()
    return intake


def _connect_database(spark: SparkSession, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else None
    return Database(spark, args.url, properties, naming=args.naming)


_ARGUMENTS = {
    "input": {"help": "a CSV file, or a folder of them"},
    "warehouse": {"help": "the folder that holds both layers"},
    "layer": {"choices": LAYER_TABLES},
    "url": {"help": "the JDBC address of the database"},
    "quarantine": {"help": "the folder that gets this extract's unloadable rows"},
    "statement": {},
    "data_dir": {},
    "--encoding": {
        "default": DEFAULT_FORMAT.encoding,
        "choices": ["ISO-8859-1", "UTF-8"],
    },
    "--date-pattern": {
        "action": "append",
        "default": [],
        "help": "such as d/M/yyyy; replaces month-first",
    },
    "--strict": {"action": "store_true", "help": "fail instead of quarantining"},
    "--batches": {
        "type": int,
        "help": "load in resumable stages, the largest table in this many",
    },
    "--max-batches": {
        "type": int,
        "help": "stop after this many batches; run again to go on",
    },
    "--every": {"help": "keep running and look this often, such as '5 minutes'"},
    "--properties": {
        "type": Path,
        "help": "a JSON file with the user, password and other JDBC settings",
    },
    "--pascal-case": {
        "dest": "naming",
        "action": "store_const",
        "const": PASCAL_CASE,
        "default": SNAKE_CASE,
        "help": "spell names like Order_Lines.LineID instead of order_lines.line_id",
    },
    "--no-references": {"action": "store_true", "help": "declare no foreign keys"},
    "--replace": {
        "action": "store_true",
        "help": "first drop the layer's tables from the database",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its start"
    },
}
_CSV_ARGUMENTS = "input warehouse --encoding --date-pattern"
_COMMANDS = {
    create: "layer warehouse",
    build: f"{_CSV_ARGUMENTS} --strict",
    load: f"{_CSV_ARGUMENTS} --strict --batches --max-batches",
    append: f"{_CSV_ARGUMENTS} --strict",
    star: "warehouse --batches --max-batches",
    refresh: "warehouse",
    restate: f"{_CSV_ARGUMENTS} --strict",
    watch: f"{_CSV_ARGUMENTS} --every",
    adopt: "url warehouse --properties --pascal-case",
    export: "layer warehouse url --properties --pascal-case --no-references --replace --output",
    insert: "input url quarantine --encoding --date-pattern --strict --properties --pascal-case",
    audit: "warehouse --output",
    compact: "layer warehouse",
    sql: "statement warehouse --pascal-case --output",
    report: "warehouse --output",
    query: "data_dir --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler in (report, query):
            subparser.add_argument(
                "name",
                choices=REPORTS if handler is report else QUERIES,
                metavar="name",
            )
        for name in arguments.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    subparsers.add_parser("list", help="List the reports and queries.")
    ddl_parser = subparsers.add_parser(
        "ddl", help="Print a layer's CREATE TABLE statements."
    )
    for name in ("layer", "--pascal-case"):
        ddl_parser.add_argument(name, **_ARGUMENTS[name])
    ddl_parser.add_argument("--dialect", choices=DIALECTS, default="standard")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for kind, entries in (("report", REPORTS), ("query", QUERIES)):
            for name, function in entries.items():
                print(f"{kind} {name}: {inspect.getdoc(function).splitlines()[0]}")
    elif args.command == "ddl":
        for table in LAYER_TABLES[args.layer]:
            print(f"{create_table(table, dialect_of(args.dialect, args.naming))};")
    else:
        logging.basicConfig(format="%(message)s")
        logging.getLogger("starloom").setLevel(logging.INFO)
        try:
            result = args.run(build_session(), args)
        except WarehouseError as exc:
            print(f"starloom: {exc}", file=sys.stderr)
            return 1
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(50, truncate=40)
    return 0
