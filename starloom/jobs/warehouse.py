"""End-to-end load from CSV files through the normalized layer to the star schema."""

from starloom.jobs.layers import Warehouse
from starloom.jobs.normalized_load import load_normalized
from starloom.jobs.report import LoadReport
from starloom.jobs.star_load import load_star
from starloom.model.extract import DEFAULT_FORMAT, ExtractFormat


def build_warehouse(
    input_folder: str,
    target: Warehouse,
    extract_format: ExtractFormat = DEFAULT_FORMAT,
    strict: bool = False,
) -> list[LoadReport]:
    """Load the files into the normalized layer and, if that succeeds, build the star schema from it."""
    return [
        load_normalized(input_folder, target.normalized, extract_format, strict),
        load_star(target.normalized, target.star),
    ]
