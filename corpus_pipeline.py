"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the documents table, and
returns a DataFrame that is written as Parquet and read again as the next stage's ``docs``.
All stages but the last return whole documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaven.llm.exact_text import exact_duplicates
from loghaven.llm.mixing import mix_sources
from loghaven.llm.near_text import near_duplicates
from loghaven.llm.packing import pack_documents
from loghaven.llm.quality import score_quality
from loghaven.llm.queries import table, tokenizer_file
from loghaven.operators.graph import checkpoint
from loghaven.sources.packaging import ship_package


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a column ``_key``, and the same with that key as ``doc_id``, for the operators.

    The key is the row's id. Where that is null or belongs to several texts, it is a negative hash of
    id and text, so that a decision about one text never falls on another.
    """
    number, text = F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit(""))
    prints = docs.where("doc_id is not null").select("doc_id", F.xxhash64(text).alias("print"))
    shared = checkpoint(prints.groupBy("doc_id").agg(F.min("print").alias("least"), F.max("print").alias("most"))
                        .where("least <> most").select("doc_id", F.lit(True).alias("_shared")), "shared-ids")
    marked = docs.withColumn("_shared", F.lit(False)) if shared.isEmpty() else docs.join(shared, "doc_id", "left")
    own = -F.shiftrightunsigned(F.xxhash64("doc_id", text), 1) - 1
    keyed = marked.withColumn("_key", F.when(F.col("doc_id").isNull() | F.coalesce("_shared", F.lit(False)), own).otherwise(number))
    keyed = keyed.select(*docs.columns, "_key")
    return keyed, keyed.withColumn("doc_id", F.col("_key")).drop("_key")


def _chosen(keyed: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is among the ids of ``decisions``."""
    return keyed.join(decisions.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    keyed, named = _keyed(docs)
    return _chosen(keyed, score_quality(named, table(spark, sf_dir, "labels")).where("predicted = 1")).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; rows that repeat an id as well become one."""
    ship_package(spark)
    keyed, named = _keyed(docs)
    return _chosen(keyed, exact_duplicates(named).where("kept")).dropDuplicates(["_key"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    ship_package(spark)
    keyed, named = _keyed(docs)
    return _chosen(keyed, near_duplicates(named).where("kept")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; one that it takes in part stays whole."""
    ship_package(spark)
    keyed, named = _keyed(docs)
    taken = checkpoint(mix_sources(named).where("taken > 0").select(
        F.col("doc_id").alias("_key"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_times")).distinct(), "mix")
    return keyed.join(taken, "_key").withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents laid out in sequences of 1024 tokens."""
    ship_package(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
