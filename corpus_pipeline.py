"""Cleans a corpus of documents and packs it into training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_folder)``, works on all that the one
before it kept and returns documents again; the last returns packed pieces.
Documents may lack an id, repeat rows or ids, and have texts that are null, empty
or very long.  Every stage returns one row for each row that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.llm import jobs
from quilha.llm.decontaminate import find_leaks
from quilha.llm.jaccard_join import jaccard_links
from quilha.llm.packing import pack_documents
from quilha.llm.quality import CUT, quality_score
from quilha.llm.repeats import remove_repeats
from quilha.session import stage


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality_score(jobs.quality_model(spark, tables)) >= CUT)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    copies = jaccard_links(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that one with a smaller id holds; one row for each."""
    cut = remove_repeats(docs).where("n_removed > 0").dropDuplicates(["doc_id", "text_hash"])
    cut = cut.select(F.col("doc_id").alias("_id"), "text_hash", F.col("text").alias("_kept"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("text_hash"))
    joined = docs.join(cut, same, "left").withColumn("text", F.coalesce("_kept", "text"))
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Rows that share an id go together; one without id is told apart by its text.
    """
    known = F.coalesce("doc_id", F.xxhash64("text"))
    leaks = find_leaks(docs.withColumn("doc_id", known), jobs.read(spark, tables, "benchmark")).select(F.col("doc_id").alias("_leak"))
    return docs.join(leaks.distinct(), known == F.col("_leak"), "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents, packed into sequences."""
    return pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of ``tables``; each result is written and read again."""
    docs = jobs.read(spark, tables, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables), name)
    return docs
