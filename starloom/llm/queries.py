"""Corpus operators configured with production settings, applied to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import (
    embedding_dedup,
    jaccard_join,
    katz,
    katz_scoring,
    licenses,
    mixing,
    packing,
    quality,
    suffix_dedup,
    token_counts,
    toxicity,
)
from starloom.llm.tokenizing import resolve_tokenizer_path
from starloom.llm.vocabulary import encode_corpus

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
TOKEN_LIMIT = 1024
REPEAT_BYTES = 100
TOXICITY_THRESHOLD = 0.3
MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> str:
    """Return a SQL predicate selecting the one fold of ``n_folds`` held out from training. Null ids never match."""
    return f"crc32(string(doc_id)) % {n_folds} <=> 2"


def fit_quality_rules(spark: SparkSession, data_dir: str) -> quality.QualityRules:
    """Build quality rules with a line model trained on the labelled documents in ``data_dir``."""
    documents = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return quality.QualityRules(quality.fit_line_model(documents, labels))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed location of each document chunk, with a checksum in place of its token ids."""
    chunks = packing.chunk_documents(
        documents, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksummed = chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return packing.pack_chunks(checksummed, SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-fit bin packing."""
    return build_packing_manifest(read_table(spark, data_dir))


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine >= 0.95, its component, and whether it is the representative."""
    linked = embedding_dedup.link_embeddings(
        read_table(spark, data_dir, "embeddings"), cosine=0.95
    )
    return linked.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz trigram model trained on 6/7 of the corpus."""
    corpus = encode_corpus(read_table(spark, data_dir), training=f"NOT ({held_out(7)})")
    return katz_scoring.score_corpus(katz.fit_katz(corpus), corpus).selectExpr(
        "doc_id",
        f"{held_out(7)} AS held_out",
        "n_tokens",
        "n_known",
        f"{corpus.vocabulary.frequencies.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, if any, and all licenses detected in it."""
    return licenses.scan_licenses(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "license",
        "dice",
        "bigint(size(matches)) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over 1,024 tokens."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    documents = read_table(spark, data_dir)
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(f"NOT ({held_out(4)})")
    )
    return toxicity.score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{held_out(4)} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content ratio, and whether it passes the filter."""
    return quality.evaluate_quality(
        read_table(spark, data_dir), fit_quality_rules(spark, data_dir)
    ).drop("is_content")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights 5, 2, 1, 5, ..."""
    return mixing.plan_mix(read_table(spark, data_dir), MIX)


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 100-byte substring that occurred earlier."""
    return suffix_dedup.remove_duplicate_spans(
        read_table(spark, data_dir), REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
