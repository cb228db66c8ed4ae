"""The jobs of this package over the tables of one folder, each ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quilha.llm.decontaminate import find_leaks
from quilha.llm.divergence import source_divergence
from quilha.llm.jaccard_join import jaccard_links
from quilha.llm.language import fit_language, language_of
from quilha.llm.licenses import label_list, scan_notices
from quilha.llm.packing import pack_documents
from quilha.llm.page_text import extract_text
from quilha.llm.quality import CUT, TRAINING_ROWS, QualityModel, fit_quality, quality_score
from quilha.llm.repeats import remove_repeats
from quilha.llm.transcripts import chat_text, fit_roles, parse_transcripts
from quilha.llm.vector_graph import similar_vectors
from quilha.llm.warc import read_archives, write_archives
from quilha.llm.whitening import whiten
from quilha.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(parts: int, part: int):
    """True for about one of ``parts`` documents, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row per piece, with a checksum of its tokens."""
    pieces = pack_documents(read(spark, tables, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and where it stands."""
    return find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_links(read(spark, tables, "documents"))


def unrepeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that no smaller document repeats, as counts and a digest of the kept text."""
    kept = remove_repeats(read(spark, tables, "documents"))
    words = F.trim(F.regexp_replace("text", "[ \\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """Learns quality from labelled documents that aren't held out.

    At most ``TRAINING_ROWS`` labels are drawn, by a hash of their id, before any
    text is read, so the texts of the corpus are never shuffled to find them.
    """
    documents, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    labels = labels.where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label")).where("label is not null")
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_ROWS)
    return fit_quality(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    score = quality_score(quality_model(spark, tables))
    scored = read(spark, tables, "documents").select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-equal embeddings that carry the same label."""
    return similar_vectors(read(spark, tables, "embeddings"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices of every document, as labels, counts and places."""
    found = scan_notices(read(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    found = found.withColumn("base", F.filter("notices", lambda x: x["exact"]))
    surest = F.array_max(F.transform("notices", lambda x: 1 - x["errors"] / F.length(x["text"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        label_list(F.col("base")).alias("base_labels"),
        label_list(F.col("notices")).alias("labels"),
        F.coalesce(surest, F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labels of those that aren't held out."""
    documents = read(spark, tables, "documents").select("doc_id", "text", "lang")
    model = fit_language(documents.where(~held_out(4, 2)))
    found = documents.select("doc_id", held_out(4, 2).alias("held_out"), language_of(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    found = extract_text(read(spark, tables, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def diverging_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(read(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every web page as its record reads back from the archives that all pages are written to."""
    folder = scratch_path(spark, "archives")
    write_archives(read(spark, tables, "pages"), folder)
    records = read_archives(spark, folder).where("headers is not null")

    def page(header: str):
        return F.regexp_extract(F.col("headers")[header], "([0-9-]+)>$", 1).try_cast("long")

    return records.select(
        page("warc-record-id").alias("page_id"),
        "payload_bytes",
        F.split_part(F.col("headers")["warc-payload-digest"], F.lit(":"), F.lit(2)).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component, with the fit's figures.

    ``deviation`` is null where it no longer fits a long, which takes about a
    hundred million vectors.
    """
    rows, model = whiten(read(spark, tables, "embeddings"))
    share = model.eigenvalues / model.total if model else []
    parts = rows.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened"))
    return parts.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.array(*map(F.lit, map(float, share))).cast("array<double>"), F.col("pos")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def chat_transcripts(transcripts: DataFrame) -> DataFrame:
    """Chats in canonical form from transcripts (``conv_id``, ``text``, ``lines``, ``states``).

    Roles are learned on the labelled lines of four fifths of the transcripts;
    the others are marked ``held_out``.  Labels are no input of the parser.
    """
    held = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 5 == 0
    model = fit_roles(transcripts.where(~held))
    parsed = parse_transcripts(transcripts.select("conv_id", "text", held.alias("held_out")), model)
    return parsed.select(
        "conv_id",
        "held_out",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.role", ",").alias("roles"),
        chat_text(F.col("turns")).alias("chat"),
    )
