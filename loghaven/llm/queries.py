"""Ready-made corpus jobs of ``(spark, tables_folder)``.

Each applies one operator, with production parameters, to a whole table and returns one
digest row per input row (packing: per piece).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven.llm.archives import capture_history, capture_runs, write_archives
from loghaven.llm.best_fit import pack_whole_documents
from loghaven.llm.exact_text import exact_duplicates
from loghaven.llm.main_text import extract_main_text
from loghaven.llm.mixing import mix_sources
from loghaven.llm.near_text import near_duplicates
from loghaven.llm.near_vectors import near_duplicate_vectors
from loghaven.llm.packing import pack_documents
from loghaven.llm.quality import score_quality
from loghaven.llm.search import rank_documents
from loghaven.llm.substrings import remove_repeated_passages
from loghaven.llm.vector_codes import compress_vectors
from loghaven.sources.packaging import ship_package
from loghaven.sources.storage import fresh_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, with this package's modules at hand on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fold."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, of those with the same text."""
    return exact_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The capture index of all pages after writing them to web archives and reading those back.

    The pages carry no capture time, so a page's id, read as seconds, stands for it.
    """
    archives = fresh_path(spark, "archives")
    seconds = F.pmod(F.coalesce(F.col("page_id"), F.lit(0)), F.lit(10 ** 10))
    write_archives(table(spark, folder, "pages"), archives, F.timestamp_seconds(seconds))
    return capture_history(capture_runs(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes from every document to meet its sources' target weights."""
    return mix_sources(table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every vector among those with its label, at cosine 0.98."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, at 75% of shared five-word shingles."""
    return near_duplicates(table(spark, folder, "documents"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with its error and that of its label."""
    return compress_vectors(table(spark, folder, "embeddings"))


def packed_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into few training sequences of 1024 tokens, only longer ones cut."""
    return pack_whole_documents(table(spark, folder, "documents"), tokenizer_file())


def best_documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where its text may have leaked."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
