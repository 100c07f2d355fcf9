"""Read CSV extracts with varying headers into the 24 canonical string columns."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.errors import MissingInputError
from starloom.functions.cells import null_if_missing
from starloom.functions.csv_text import normalize_header, split_fields
from starloom.functions.sql_text import collect_violations, to_sql_list
from starloom.model.extract import (
    ABSENT_DEFAULTS,
    RAW_COLUMNS,
    DEFAULT_FORMAT,
    MANDATORY_COLUMNS,
    ExtractFormat,
)
from starloom.operators.lookups import prepare_join_side
from starloom.sources.csv_records import assemble_records, scan_lines, list_unread_files


class CsvExtract:
    """A set of CSV files. Headers are matched in a DataFrame, which scales to many files with different layouts.

    ``files`` has one row per file, including ``unread_files``: whether and why it was rejected, and
    its ``renamed_columns`` and ``defaulted_columns``.
    """

    def __init__(
        self,
        lines: DataFrame,
        path: str,
        fmt: ExtractFormat = DEFAULT_FORMAT,
        unread_files: Mapping[str, str] | None = None,
    ):
        headers, self._records = assemble_records(lines, path)
        self.form = fmt
        self._headers = prepare_join_side(_match_headers(headers, fmt))
        self.files = self._headers.selectExpr(
            "file_name",
            "refused",
            "refusal",
            *(
                f"{_columns_with_status_sql(status)} AS {status}_columns"
                for status in ("renamed", "defaulted")
            ),
        )
        if unread_files:
            unread_df = lines.sparkSession.createDataFrame(
                pa.table(
                    {"name": list(unread_files), "why": list(unread_files.values())}
                )
            )
            self.files = self.files.union(
                unread_df.selectExpr("name", "true", "why", "''", "''")
            )

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, fmt: ExtractFormat = DEFAULT_FORMAT
    ) -> CsvExtract:
        """Read one file, or all files under a directory. Raise ``MissingInputError`` if there are no lines."""
        extract = cls(
            scan_lines(spark, path, fmt.encoding),
            path,
            fmt,
            list_unread_files(spark, path),
        )
        if extract._headers.isEmpty():
            raise MissingInputError(f"there are no CSV files at {path}")
        return extract

    def records(self) -> DataFrame:
        """Parse each non-empty data record into the 24 canonical columns, with missing values as null.

        A column absent from the file gets its default, which is never treated as a missing value. A
        malformed record has its error code in ``defect`` and its raw text in ``record`` instead.
        """
        layouts = self._headers.selectExpr(
            "file_name", "refused", "positions", "size(names) AS width"
        )
        parsed_df = self._records.join(layouts, "file_name").selectExpr(
            "*",
            f"{split_fields('record')} AS fields",
            """CASE WHEN refused THEN 'refused_file'
                    WHEN unclosed THEN 'unclosed_quote'
                    WHEN size(fields) > width THEN 'overlong_record' END AS defect""",
        )
        defaults_sql = f"array({to_sql_list(ABSENT_DEFAULTS.get(column) for column in RAW_COLUMNS)})"
        value_sql = null_if_missing(
            "get(fields, position - 1)", self.form.missing_tokens
        )
        cells_sql = f"transform(positions, (position, i) -> if(position IS NULL, {defaults_sql}[i], {value_sql}))"
        return parsed_df.selectExpr(
            "*", f"if(defect IS NULL, {cells_sql}, NULL) AS cells"
        ).selectExpr(
            "file_name",
            "record_no",
            "line_no",
            "row_pos",
            *(
                f"cells[{index}] AS {column}"
                for index, column in enumerate(RAW_COLUMNS)
            ),
            "defect",
            "if(defect IS NULL, NULL, record) AS record",
        )


def header_report(headers: DataFrame, fmt: ExtractFormat = DEFAULT_FORMAT) -> DataFrame:
    """Report each canonical column as present, renamed, defaulted or absent for each header ``record``."""
    return (
        _match_headers(headers, fmt)
        .selectExpr("*", f"inline({_column_statuses_sql()})")
        .selectExpr(
            "file_name",
            "column_name",
            "status",
            "field_no",
            "default_value",
            "refused AS file_refused",
        )
    )


def _column_statuses_sql() -> str:
    """Build the SQL expression for the status of each canonical column in a matched header."""
    name_sql = f"array({to_sql_list(RAW_COLUMNS)})[i]"
    default_sql = f"array({to_sql_list(map(ABSENT_DEFAULTS.get, RAW_COLUMNS))})[i]"
    return f"""transform(positions, (position, i) -> struct(
        {name_sql} AS column_name,
        CASE WHEN position IS NULL THEN if({default_sql} IS NULL, 'absent', 'defaulted')
             WHEN names[position - 1] = {name_sql} THEN 'present'
             ELSE 'renamed' END AS status,
        position AS field_no,
        if(position IS NULL, {default_sql}, NULL) AS default_value))"""


def _columns_with_status_sql(status: str) -> str:
    return f"array_join(filter({_column_statuses_sql()}, described -> described.status = '{status}').column_name, ',')"


def _match_headers(headers: DataFrame, fmt: ExtractFormat) -> DataFrame:
    names_sql = (
        f"transform({split_fields('record')}, name -> {normalize_header('name')})"
    )
    aliases_sql = ", ".join(
        f"array({to_sql_list([column, *fmt.aliases.get(column, ())])})"
        for column in RAW_COLUMNS
    )
    position_sql = (
        "int(array_position(names, get(array_intersect(spellings, names), 0)))"
    )
    violations = {
        f"'lacks {name}'": f"NOT array_contains(names, '{name}')"
        for name in MANDATORY_COLUMNS
    }
    violations["'names a column twice'"] = "size(array_distinct(names)) < size(names)"
    return headers.selectExpr("file_name", f"{names_sql} AS names").selectExpr(
        "*",
        f"transform(array({aliases_sql}), spellings -> {position_sql}) AS positions",
        f"array_join({collect_violations(violations)}, ', ') AS refusal",
        "refusal IS NOT NULL AS refused",
    )
