"""Queries that run the corpus operators on a data directory with production parameters."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from waybill.llm import (
    decontamination,
    line_dedup,
    packing,
    quality_rules,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from waybill.llm.documents import encode_utf8

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    url_filter.Rule(url_filter.BLOCK, "net", "/"),
    url_filter.Rule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.Rule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.Rule(url_filter.ALLOW, "org", "/fr/"),
)

# DuckDB SQL equivalent of `common_lines`.
COMMON_LINES_SQL = (files(__package__) / "common_lines.sql").read_text(encoding="utf-8")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes; return counts and a hash of the remaining text."""
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        table(spark, data_dir, "documents"), min_bytes=200
    )
    n_bytes = length(encode_utf8()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("repeats.kept")).alias("n_removed"),
        size("repeats.removed").cast("long").alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in 10+ documents; return line counts and a hash of the remaining text."""
    documents = table(spark, data_dir, "documents")
    cleaned_df = line_dedup.remove_common_lines(
        documents, min_documents=10, min_chars=1
    )
    digest = sha2("lines.kept", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "lines.n_lines", "lines.n_dropped", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    documents = table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, shingle_words=4, max_distance=4
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        documents, get_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        length(encode_utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents sharing a 13-gram with a benchmark item, allowing two word substitutions."""
    documents = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a quarter of the documents held out from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    scored_df = toxicity.fit_toxicity(documents, labels.filter(~is_held_out)).score(
        documents
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, filter result and any learned rule that rejects it."""
    documents = table(spark, data_dir, "documents")
    rules = quality_rules.learn_quality_rules(
        documents, table(spark, data_dir, "labels")
    )
    count_cols = [f"statistics.{name}" for name in quality_rules.BASE_COUNTS]
    classified_df = quality_rules.apply_quality_rules(
        documents.select("doc_id", "text"), rules
    )
    return classified_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on `URL_RULES` or host reputation."""
    return url_filter.classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per document chunk."""
    return packed_pieces(table(spark, data_dir, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Return each chunk's position in the 2048-token sequences and a checksum of its token ids."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    chunks = packing.pack_documents(
        documents, tokenizer_path, SEPARATOR_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
