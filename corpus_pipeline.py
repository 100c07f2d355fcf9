"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Every stage accepts text of
any length and nulls in any column. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import queries
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.mixing import mix_documents
from starloom.llm.quality import drop_low_quality
from starloom.llm.suffix_dedup import drop_repeated_passages
from starloom.llm.tables import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive or mostly boilerplate text. Duplicate rows get the same result."""
    return drop_low_quality(docs, queries.fit_quality_rules(spark, sf_dir))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Identical rows count as duplicates, and null IDs sort last. Rows with null text or no words are always kept.
    """
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each passage, and drop documents that become empty.

    Null IDs sort last, and one of any identical rows counts as the first occurrence. Rows whose
    text is null or under 100 bytes are always kept.
    """
    return drop_repeated_passages(docs, queries.REPEAT_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, treating null as its own source.

    Null and empty text counts as zero words, and duplicate rows are sampled independently.
    """
    return mix_documents(docs, queries.MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, to a sequence. Null or empty text is one EOS token."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared directory as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
