"""Tests for CSV reading: records spanning input splits, headers, and malformed records."""

import csv
import io
import random

import pytest

from starloom.errors import MissingInputError
from starloom.functions.csv_text import split_fields
from starloom.model.extract import EXTRACT_CSV
from starloom.sources.csv_extract import CsvExtract
from starloom.sources.csv_records import assemble_records, restore_files, scan_lines
from tests.support import create_df, capture_shuffle_row_counts, collect_sorted

HEADER = "Order ID,Order Date,Ship Date,Customer ID,Product ID,Product Name"


def read_records(spark, path) -> list[tuple]:
    headers, records = assemble_records(
        scan_lines(spark, str(path), "ISO-8859-1"), str(path)
    )
    all_records = headers.union(records.drop("unclosed"))
    return [
        row[1:]
        for row in collect_sorted(
            all_records.selectExpr(
                "row_pos", "file_name", "record_no", split_fields("record")
            )
        )
    ]


def generate_messy_csv(seed: int) -> str:
    """Generate synthetic CSV text with many quoted line breaks, stray quotes and blank lines."""
    rng = random.Random(seed)

    def random_field() -> str:
        body = "".join(
            rng.choices(
                ["a", "é", ",", '""', "\n", "\n\n", "\\", " "], k=rng.randrange(9)
            )
        )
        return rng.choice(
            [f'"{body}"', f'"{body}"', "", "plain", '12"', 'a"b"c', ' "x']
        )

    records = (
        ",".join(random_field() for _ in range(rng.randrange(5))) for _ in range(150)
    )
    return (
        "\n".join(
            ['"first\nname",second', *records, '"' + "long\n" * 100 + '"', "last"]
        )
        + "\n"
    )


def parse_csv_with_python(file_name: str, text: str) -> list[tuple]:
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [(file_name, record_no, fields) for record_no, fields in enumerate(records)]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("split_bytes", ["97", "128m"])
def test_records_are_independent_of_split_boundaries(
    spark, configured, tmp_path, split_bytes
):
    texts = {
        "a b+%41.csv": generate_messy_csv(1),
        "jan/x.csv": generate_messy_csv(2),
        "may/x.csv": generate_messy_csv(3),
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    with configured({"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = read_records(spark, tmp_path)
    assert actual == [
        record
        for name, text in texts.items()
        for record in parse_csv_with_python(name, text)
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_archive_is_restored_byte_for_byte_across_part_files(spark, tmp_path):
    records = [
        b"name,note",
        *(b'\xe9%d,"a\nb"' % n if n % 9 else b"" for n in range(200)),
    ]
    restore_files(
        create_df(
            spark, EXTRACT_CSV.schema, [(n, "x.csv", r) for n, r in enumerate(records)]
        ),
        str(tmp_path),
    )
    part_files = sorted(tmp_path.glob("*/part-*"))
    content = b"".join(part_file.read_bytes() for part_file in part_files)
    assert len(part_files) > 1
    assert content == b"\n".join(records) + b"\n"
    assert read_records(spark, tmp_path) == parse_csv_with_python(
        "x.csv", content.decode("latin-1")
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("whole_records", [0, 3])
def test_unclosed_quote_flags_each_remaining_line(
    spark, configured, tmp_path, whole_records
):
    # The unclosed quote is synthetic.
    lines = [
        *["a,b"] * whole_records,
        'c,"d',
        *(f"e,{n}" if n % 50 else "" for n in range(1, 400)),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with configured({"spark.sql.files.maxPartitionBytes": "97"}):
        scanned_lines = scan_lines(spark, str(tmp_path), "ISO-8859-1")
        headers, records = assemble_records(scanned_lines, str(tmp_path))
        assert (
            records.rdd.getNumPartitions() >= scanned_lines.rdd.getNumPartitions() > 16
        )
    assert collect_sorted(headers.select("record")) == [(lines[0],)]
    assert (
        collect_sorted(records.filter("unclosed").select("line_no", "record"))
        == list(enumerate(lines, 1))[whole_records:]
    )
    assert records.filter("NOT unclosed").count() == max(whole_records - 1, 0)


def test_lines_without_open_quotes_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,"b,c"\n' * 50_000 + "\n\n")
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        _, records = assemble_records(
            scan_lines(spark, str(tmp_path), "ISO-8859-1"), str(tmp_path)
        )
        assert collect_sorted(records.selectExpr("count(*)", "max(record_no)")) == [
            (49_999, 49_999)
        ]
    assert sum(shuffle_row_counts) < 100


@pytest.mark.parametrize("name", ["", "absent"])
def test_missing_or_empty_folder_raises(spark, tmp_path, name):
    with pytest.raises(MissingInputError):
        CsvExtract.read(spark, str(tmp_path / name))
