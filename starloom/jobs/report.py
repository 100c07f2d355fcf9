"""Job run reports for logging and auditing."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql_text import quoted
from starloom.model.table import Table

log = logging.getLogger("starloom")


@dataclass(frozen=True)
class LoadReport:
    """Per-table ``prepared`` and ``written`` row counts, other metrics (``figures``), notes and warnings."""

    job: str
    prepared: Mapping[Table, int]
    written: Mapping[Table, int]
    figures: Mapping[str, int]
    notes: Sequence[str] = ()
    warnings: Sequence[str] = ()

    def __str__(self) -> str:
        lines = [f"{self.job}:"]
        for table, row_count in self.written.items():
            prepared_suffix = (
                f" of {self.prepared[table]:,} prepared"
                if table in self.prepared
                else ""
            )
            lines.append(f"  {table.name}: {row_count:,} rows written{prepared_suffix}")
        lines += [f"  {name}: {value:,}" for name, value in self.figures.items()]
        lines += [f"  {note}" for note in self.notes]
        return "\n".join(lines + [f"  warning: {warning}" for warning in self.warnings])

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per metric for an audit table. ``table_name`` is null for job-level metrics."""
        table_metrics = {"rows prepared": self.prepared, "rows written": self.written}
        rows = [
            (table.name, name, n)
            for name, counts in table_metrics.items()
            for table, n in counts.items()
        ]
        rows += [(None, name, n) for name, n in self.figures.items()]
        values = ", ".join(
            f"({quoted(table)}, {quoted(name)}, {n}L)" for table, name, n in rows
        )
        return spark.sql(f"VALUES {values} AS audit (table_name, figure, value)")


def log_report(
    job: str,
    written: Mapping[Table, int],
    prepared: Mapping[Table, int] | None = None,
    figures: Mapping[str, int] | None = None,
    notes: Sequence[str] = (),
    warnings: Sequence[str] = (),
) -> LoadReport:
    """Build, log and return a job's report."""
    report = LoadReport(job, prepared or {}, written, figures or {}, notes, warnings)
    log.log(logging.WARNING if warnings else logging.INFO, "%s", report)
    return report
