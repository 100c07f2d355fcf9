"""Read a folder of exported Parquet tables: the raw feeds, the order database and the customer history."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model.extract import DEFAULT_FORMAT, EXTRACT_CSV
from starloom.model.normalized import NORMALIZED
from starloom.model.star import DIM_CUSTOMER
from starloom.model.table import Table
from starloom.operators.lookups import first_per_key
from starloom.operators.staging import scratch_path
from starloom.sources.csv_records import restore_files

_EXPORT_NAMES = {table: f"oltp_{table.name}" for table in NORMALIZED}
_EXPORT_NAMES[DIM_CUSTOMER] = "customer_versions"


def export_name(table: Table) -> str:
    """Return the name under which the table is stored in a data folder."""
    return _EXPORT_NAMES.get(table, table.name)


class DataFolder:
    """Read-only source that loads ``<path>/<export name>.parquet`` with the declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __getitem__(self, table: Table) -> DataFrame:
        schema = ", ".join(f"{field.name} {field.type}" for field in table.fields)
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{export_name(table)}.parquet"
        )

    def restore_csv_files(self) -> str:
        """Restore the archived raw CSV files to a new scratch directory and return its path."""
        output_dir = scratch_path(self.spark, "csv")
        restore_files(self[EXTRACT_CSV], output_dir)
        return output_dir

    def csv_headers(self) -> DataFrame:
        """Return the header ``record`` of each archived CSV file."""
        headers = first_per_key(
            self[EXTRACT_CSV], ["file_name"], ["record_pos"], ["record_bytes"]
        )
        return headers.selectExpr(
            "file_name", f"decode(record_bytes, '{DEFAULT_FORMAT.encoding}') AS record"
        )
