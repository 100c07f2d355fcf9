"""Entry points for running the matching jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.matching import identities, spellings
from starloom.plans.queries import loadable_extract
from starloom.sources.data_folder import DataFolder


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the extract's product ids by shared names to detect reissued ids."""
    return identities.build_product_groups(loadable_extract(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored customer ids that likely belong to the same person."""
    return identities.customer_groups(DataFolder(spark, data_dir))


def location_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations in the extract that differ only in case, accents or trailing spaces."""
    return spellings.build_spelling_groups(loadable_extract(spark, data_dir))
