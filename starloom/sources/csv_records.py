"""Split CSV files into numbered records, in parallel even within a single large file.

A quoted field may contain newlines. Spark's CSV reader supports this only by reading each whole
file in one task. This module reads files as text lines in regular input splits and reassembles
the records afterwards:

1. Within each split, compute whether each line starts inside quotes for both possible initial
   states: the split starts outside quotes (columns ending in ``_0``) or inside (``_1``). For a
   *plain* split, where no line leaves a quote open and any blank lines are trailing, a few
   aggregates are enough. Only lines from the other splits are shuffled for window functions.
2. Use one summary row per split to resolve its actual initial state and its record offset.
3. Pass single-line records through; group and concatenate only the remaining lines.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import MissingInputError
from starloom.functions.csv_text import ends_inside_quotes
from starloom.functions.sql_text import to_named_columns, quoted
from starloom.operators.lookups import prepare_join_side
from starloom.operators.ordering import running_totals
from starloom.operators.staging import checkpoint
from starloom.sources.filesystem import Folder

_SPLIT_KEY = ["split_hash", "scan_task"]
_HIDDEN_PREFIXES = ("_", ".")
_WITHIN_SPLIT = "PARTITION BY split_hash, scan_task ORDER BY line_pos"
_WITHIN_FILE = "PARTITION BY file_name ORDER BY part, split_start"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def scan_lines(
    spark: SparkSession, path: str, encoding: str, stream: bool = False
) -> DataFrame:
    """Read the lines of a CSV file, or of all files under a directory, tagged with their input split.

    A subdirectory named ``file_name=<name>`` is treated as one file stored as Spark part files,
    which are ordered by name.
    """
    if not Folder(spark, path).exists():
        raise MissingInputError(f"there is no extract at {path}")
    reader = spark.readStream if stream else spark.read
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split_start",
        f"decode(binary(value), {quoted(encoding)}) AS line",
    )


def list_unread_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file or directory under ``path`` that ``scan_lines`` skips to the reason it is skipped."""
    unread_files = {}
    for relative_path, size in Folder(spark, path).walk(
        lambda name: not name.startswith((*_HIDDEN_PREFIXES, "file_name="))
    ):
        name = relative_path.rpartition("/")[2]
        if name != "_SUCCESS" and (name.startswith(_HIDDEN_PREFIXES) or size == 0):
            unread_files[relative_path] = (
                "is hidden by its name"
                if name.startswith(_HIDDEN_PREFIXES)
                else "is empty"
            )
    return unread_files


def assemble_records(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Assemble the lines scanned from ``path`` into headers and non-empty data records.

    ``file_name`` is relative to ``path``. ``record_no`` starts at 1 after each file's header, ``line_no``
    is the line on which the record starts, and ``row_pos`` increases across all files in file name
    order. ``record`` excludes the line terminator. If a file ends inside quotes, its last record could
    span most of the file, so it is not assembled: each of its lines is flagged as ``unclosed``.
    """
    line_states, summaries = _track_line_state(lines)
    splits = _resolve_split_offsets(summaries, Folder(lines.sparkSession, path).depth())
    numbered_lines = line_states.join(prepare_join_side(splits), _SPLIT_KEY).selectExpr(
        "file_name",
        "records_before + if(began_inside, records_1, records_0) AS record_no",
        "rows_before + if(began_inside, records_1, records_0) AS row_pos",
        "line_pos + line_shift AS line_no",
        "record_no <=> unclosed_record AS unclosed",
        "line_no = 1 OR NOT unclosed AND (if(began_inside, inside_1, inside_0) OR open_0) AS needs_joining",
        "blank",
        "line",
    )
    record_key = ["file_name", "record_no", "row_pos"]
    assembled_df = checkpoint(
        numbered_lines.filter("needs_joining")
        .groupBy(*record_key)
        .agg(*to_named_columns(pieces="sort_array(collect_list((line_no, line)))"))
        .selectExpr(
            *record_key,
            "pieces[0].line_no AS line_no",
            r"array_join(pieces.line, '\n') AS line",
            "false AS unclosed",
        )
    )
    single_line_df = numbered_lines.filter(
        "unclosed OR NOT (needs_joining OR blank)"
    ).selectExpr(assembled_df.columns)
    record_exprs = [
        *record_key,
        "line_no",
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record",
    ]
    headers = assembled_df.filter("record_no = 0")
    records = single_line_df.union(assembled_df.filter("record_no > 0"))
    return headers.selectExpr(record_exprs), records.selectExpr(
        *record_exprs, "unclosed"
    )


def _track_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Add whether each row starts inside quotes, for both initial quote states of its window.

    Each row is a line or a whole split, whose end state (``open_0``, ``open_1``) depends on its
    start state. It either preserves the state, toggles it, or resets it to a fixed value. A row's
    start state is therefore the value of the last reset with all subsequent toggles applied.
    """
    toggle_sql = "int(open_0 AND NOT open_1)"
    reset_sql = "if(open_0 = open_1, int(open_0) + flips, NULL)"
    return (
        transitions.selectExpr(
            "*",
            f"coalesce(sum({toggle_sql}) OVER ({window} {_PRECEDING_ROWS_FRAME}), 0) AS flips",
        )
        .selectExpr(
            "*",
            f"last({reset_sql}) IGNORE NULLS OVER ({window} {_PRECEDING_ROWS_FRAME}) AS settled",
        )
        .selectExpr(
            "* EXCEPT (flips, settled)",
            "(coalesce(settled, 0) + flips) % 2 = 1 AS inside_0",
            "(coalesce(settled, 1) + flips) % 2 = 1 AS inside_1",
        )
    )


def _track_line_state(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their per-split quote state and running record count, and a summary of each split."""
    transitions = checkpoint(_line_steps(lines))
    split_stats = prepare_join_side(_summarize_splits(transitions))
    lines_with_stats = transitions.drop("part", "split_start").join(
        split_stats.drop("part"), _SPLIT_KEY
    )
    state_columns = [
        *_SPLIT_KEY,
        "line_pos",
        "line",
        "blank",
        "open_0",
        "inside_0",
        "inside_1",
        "records_0",
        "records_1",
    ]

    plain_lines = lines_with_stats.filter("is_plain").selectExpr(
        "*",
        "false AS inside_0",
        "coalesce(line_pos <= closing_pos, true) AS inside_1",
        "least(line_pos - first_pos + 1, filled) AS records_0",
        "if(inside_1, 0, records_0 - (closing_pos - first_pos + 1)) AS records_1",
    )
    windowed_lines = checkpoint(
        _track_state_with_windows(
            lines_with_stats.filter("NOT is_plain").selectExpr(
                *state_columns[:6], "open_1"
            ),
            transitions,
        )
    )
    plain_end_states = split_stats.filter("is_plain").selectExpr(
        *_SPLIT_KEY,
        "filled AS records_0",
        "coalesce(filled - (closing_pos - first_pos + 1), 0) AS records_1",
        "false AS open_0",
        "closing_pos IS NULL AS open_1",
    )
    windowed_end_states = windowed_lines.filter("ends_split").selectExpr(
        *_SPLIT_KEY,
        "records_0",
        "records_1",
        "if(inside_0, open_1, open_0)",
        "if(inside_1, open_1, open_0)",
    )
    summaries = plain_end_states.union(windowed_end_states).join(
        split_stats, _SPLIT_KEY
    )
    return (
        plain_lines.selectExpr(state_columns).union(
            windowed_lines.selectExpr(state_columns)
        ),
        summaries,
    )


def _line_steps(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*",
        "xxhash64(part, split_start) AS split_hash",
        "spark_partition_id() AS scan_task",
        "monotonically_increasing_id() AS line_pos",
        r"line IN ('', '\r') AS blank",
        f"{ends_inside_quotes('line')} AS open_0",
        f"{ends_inside_quotes('line', starts_inside=True)} AS open_1",
    )


def _summarize_splits(transitions: DataFrame) -> DataFrame:
    """Compute split statistics by partial aggregation. ``closing_pos`` is where a carried-over quote closes."""
    aggregations = to_named_columns(
        first_pos="min(line_pos)",
        lines="count(*)",
        filled="count_if(NOT blank)",
        closing_pos="min(if(open_1, NULL, line_pos))",
        starts_blank="NOT min(if(blank, NULL, line_pos)) <=> min(line_pos)",
        is_plain="NOT bool_or(open_0) AND"
        " coalesce(max(if(blank, NULL, line_pos)) < min(if(blank, line_pos, NULL)), true)",
    )
    return transitions.groupBy(*_SPLIT_KEY, "part", "split_start").agg(*aggregations)


def _track_state_with_windows(lines: DataFrame, scanned_df: DataFrame) -> DataFrame:
    # Scan partitions are already balanced. Hash partitioning would put several in one task and cause skew.
    lines = lines.repartitionById(
        max(1, scanned_df.rdd.getNumPartitions()), "scan_task"
    )
    running_window = f"OVER ({_WITHIN_SPLIT} {_CUMULATIVE_FRAME})"
    return _track_quote_state(lines, _WITHIN_SPLIT).selectExpr(
        "*",
        f"count_if(NOT (inside_0 OR blank)) {running_window} AS records_0",
        f"count_if(NOT (inside_1 OR blank)) {running_window} AS records_1",
        f"lead(line_pos) OVER ({_WITHIN_SPLIT}) IS NULL AS ends_split",
    )


def _resolve_split_offsets(summaries: DataFrame, root_depth: int) -> DataFrame:
    """Resolve each split's file name, initial quote state, and line and record offsets."""
    summaries = summaries.selectExpr(
        "*", f"{_file_name('part', root_depth)} AS file_name"
    )
    splits = _track_quote_state(summaries, _WITHIN_FILE).selectExpr(
        "*",
        f"row_number() OVER ({_WITHIN_FILE}) AS split_no",
        "if(inside_0, records_1, records_0) AS counted",
    )
    # Blank lines do not count as records, but a file's first line is always its header, even if blank.
    record_count_sql = "counted + int(split_no = 1 AND starts_blank)"
    running_window = f"OVER ({_WITHIN_FILE} {_CUMULATIVE_FRAME})"
    file_window = f"OVER ({_WITHIN_FILE} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    splits = splits.selectExpr(
        "*",
        f"sum({record_count_sql}) {running_window} AS in_file",
        f"sum(lines) {running_window} - lines + 1 - first_pos AS line_shift",
        f"last(if(inside_0, open_1, open_0)) {file_window} AS ends_open",
        f"sum({record_count_sql}) {file_window} - 1 AS last_record",
    )
    return running_totals(
        splits, ["file_name", "split_no"], in_all=record_count_sql
    ).selectExpr(
        *_SPLIT_KEY,
        "file_name",
        "line_shift",
        "if(ends_open, last_record, NULL) AS unclosed_record",
        "inside_0 AS began_inside",
        "in_file - counted - 1 AS records_before",
        "in_all - counted AS rows_before",
    )


def _file_name(url: str, root_depth: int) -> str:
    """Build SQL for a part's file name relative to the root. Spark double-encodes ``file_name=<name>`` in URLs."""

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    root_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{0,{root_depth}}}/"
    relative_path = url_decode(f"regexp_replace({url}, {quoted(root_pattern)}, '')")
    partition_value = url_decode(
        f"regexp_extract({relative_path}, '^file_name=([^/]+)/', 1)"
    )
    return f"coalesce(nullif({partition_value}, ''), {relative_path})"


def restore_files(archive: DataFrame, path: str) -> None:
    """Append archived raw records to a directory, restoring the original CSV files byte for byte.

    A large file is written as multiple part files by parallel tasks.
    """
    sort_columns = ["file_name", "record_pos"]
    sorted_df = archive.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    records = sorted_df.selectExpr("file_name", "string(record_bytes) AS value")
    records.write.mode("append").partitionBy("file_name").text(path, lineSep="\n")
