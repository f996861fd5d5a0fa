"""Each operator over its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.contamination import find_leaks
from statusflow.llm.jaccard import similar_groups
from statusflow.llm.licences import scan_licences
from statusflow.llm.line_dedup import drop_repeated_lines
from statusflow.llm.packing import pack
from statusflow.llm.quality import judge_quality
from statusflow.llm.secrets import BASE_KINDS, joined, scan_secrets
from statusflow.llm.tables import read
from statusflow.llm.tokens import token_counts
from statusflow.session import snapshot

MODEL = "piece_bpe_32k.model"


def vocabulary(tokenizers: str | None = None) -> bytes:
    """The tokenizer model. ``tokenizers`` is the folder of vocabulary files
    (default: the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or grants."""
    return scan_licences(read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bucket, batch and slot of each document by its exact token count."""
    counts = token_counts(read(spark, tables_dir, "documents"), vocabulary(tokenizers))
    lengths = snapshot(counts.select("doc_id", F.col("n_tokens").alias("length")), "token-counts")
    return pack(lengths, F.col("length")).select("doc_id", "n_tokens", "bucket_bound", "batch_id", "slot", "over_budget")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document by links of at least 0.8 on five-word shingles."""
    return similar_groups(read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Exact token count of each document."""
    return token_counts(read(spark, tables_dir, "documents"), vocabulary(tokenizers))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, and how many look live or copied. The source
    a document comes from owns it; each document is a repository of its own."""
    docs = read(spark, tables_dir, "documents")
    found = scan_secrets(docs, owner=F.col("source"), repository=F.col("doc_id"))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
        F.size("examples").cast("long").alias("n_examples"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    judged = judge_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that each document holds."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without lines that come earlier in the corpus."""
    return drop_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
