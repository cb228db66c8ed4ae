"""How far the sources of one language differ in their words.

The texts of a source become exact sparse count vectors (``CountVectorizer``)
over the terms that enough documents have, and the vectors are summed per
language and source.  Each group's counts give smoothed shares in billionths,
and two groups are compared term by term with whole-number arithmetic, so that
results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quilha.llm.words import slices as slices_of
from quilha.llm.words import Words, mix, split_words, word_rule
from quilha.session import scratch_path, stage

MIN_DOCUMENTS = 10
TOP_TERMS = 10
MOST_TERMS = 2**31 - 1
SLICE_TERMS = 1_000_000  # about the size of one vocabulary
BLOCK_TERMS = 4096
TERMS = word_rule(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), ignore_case=True)
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
UNIT = 1_000_000_000


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compares the sources of each language in ``documents`` (``text``, ``lang``, ``source``; null: empty).

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` ranks all
    other sources of the language by their distance, largest first; part ``term``
    ranks the ``top`` terms that the source uses more than the language as a whole.
    Ties go to the smaller item.  Only terms in at least ``min_documents``
    documents of the language count; where there are none, pairs have the
    distance 0.  Repeated rows count each time, long texts as a whole; other
    columns are ignored, and without documents the result is empty.
    """
    shares = stage(_shares(stage(term_counts(documents, min_documents), "term-counts")), "term-shares")
    terms = _ranked(_distinctive(shares), "term").where(F.col("rank") <= top)
    return _ranked(_distances(shares), "pair").unionAll(terms)


def term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, term, count`` for every term that a source uses and its language keeps.

    Every source also has a row with a null term and the count 0.
    """
    names = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    texts = documents.select(*names, "text")
    spread = texts.mapInArrow(_document_counts, "term string, hash long, documents long").groupBy("term", "hash")
    kept = stage(spread.agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents), "kept-terms")
    # A vocabulary passes through the driver, so terms are dealt to as many as keep each one small.
    slices = kept.count() // SLICE_TERMS + 1
    schema = "lang string, source string, slice int, terms array<string>"
    terms = texts.mapInArrow(_split_into(slices), schema)
    if slices > 1:  # stored, so that each vocabulary reads only its own terms
        folder = scratch_path(documents.sparkSession, "terms")
        terms.write.partitionBy("slice").parquet(folder)
        terms = documents.sparkSession.read.schema(schema).parquet(folder)
    counts = texts.select("lang", "source").distinct().select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("count")
    )
    for number in range(slices):
        vocabulary = kept.where(F.pmod("hash", F.lit(slices)) == number).select(F.array("term").alias("terms"))
        counts = counts.unionAll(_slice_counts(terms.where(F.col("slice") == number), vocabulary))
    return counts


def _spelled(words: Words) -> pa.Array:
    """The words themselves, in lower case."""
    ends = np.concatenate(([0], np.cumsum(words.ends - words.starts))).astype(np.int32)
    letters = LOWER[words.data[TERMS.inside[words.data]]]
    return pa.StringArray.from_buffers(len(words.starts), pa.py_buffer(ends), pa.py_buffer(letters))


def _tagged(langs: pa.Array, terms: pa.Array) -> pa.Array:
    """A term carries its language, so one vocabulary holds those of all languages side by side."""
    return pc.binary_join_element_wise(langs, terms, " ")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term stands, for every part of a batch."""
    for batch in batches:
        for part in slices_of(batch, "text"):
            words = split_words(part.column("text"), TERMS)
            document = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
            lang = part.column("lang").dictionary_encode().indices.to_numpy().astype(np.uint64)
            keys = words.hashes ^ mix(lang + np.uint64(1))[document]
            order = np.argsort(keys, kind="stable")
            new_term = np.ones(len(order), dtype=bool)
            new_term[1:] = np.diff(keys[order]) != 0
            new_document = new_term.copy()
            new_document[1:] |= np.diff(document[order]) != 0
            firsts = np.flatnonzero(new_term)
            own = order[firsts]
            counts = np.add.reduceat(new_document, firsts, dtype=np.int64) if len(firsts) else firsts
            terms = _tagged(part.column("lang").take(pa.array(document[own])), _spelled(words).take(pa.array(own)))
            hashes = (words.hashes[own] >> np.uint64(1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([terms, pa.array(hashes), pa.array(counts)], ["term", "hash", "documents"])
    pa.default_memory_pool().release_unused()


def _split_into(count: int):
    """Splits texts into terms; those of one source in a part of a batch are counted as one text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_of(batch, "text"):
                words = split_words(part.column("text"), TERMS)
                names = [part.column(x).dictionary_encode() for x in ("lang", "source")]
                pairs = names[0].indices.to_numpy().astype(np.int64) * len(names[1].dictionary) + names[1].indices.to_numpy()
                firsts, group = np.unique(pairs, return_index=True, return_inverse=True)[1:]
                document = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
                terms = _tagged(part.column("lang").take(pa.array(document)), _spelled(words))
                place = group[document] * count + ((words.hashes >> np.uint64(1)) % np.uint64(count)).astype(np.int64)
                lengths = np.bincount(place, minlength=len(firsts) * count)
                bounds = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                rows = np.arange(len(firsts) * count)
                origin = pa.array(firsts[rows // count])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("lang").take(origin),
                        part.column("source").take(origin),
                        pa.array((rows % count).astype(np.int32)),
                        pa.ListArray.from_arrays(bounds, terms.take(pa.array(np.argsort(place, kind="stable")))),
                    ],
                    ["lang", "source", "slice", "terms"],
                )
        pa.default_memory_pool().release_unused()  # the later stages need the room in the same executor

    return split


def _slice_counts(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count vectors of all texts over one slice of the terms, summed by language and source."""
    model = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=MOST_TERMS).fit(vocabulary)
    vector = F.unwrap_udt("vector")
    entries = F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("times"))
    cells = model.transform(terms).select("lang", "source", F.inline(entries))
    sums = cells.groupBy("lang", "source", "place").agg(F.sum(F.col("times").cast("long")).alias("count"))
    words = pa.table({"place": pa.array(range(len(model.vocabulary)), pa.int32()), "term": pa.array(model.vocabulary, pa.string())})
    named = sums.join(terms.sparkSession.createDataFrame(words), "place")
    return named.select("lang", "source", F.substring_index("term", " ", -1).alias("term"), "count")


def _shares(counts: DataFrame) -> DataFrame:
    """Smoothed shares in billionths: ``p`` in the source, ``q`` in the language, ``unseen`` of terms the source lacks.

    ``kept`` is the number of terms of the language.  Rows with a null term stand
    for the source as a whole.
    """
    by_term = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("count").alias("all"))
    languages = by_term.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all").alias("total"))
    sources = counts.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    known = counts.join(sources, ["lang", "source"]).join(languages, "lang", "left").join(by_term, ["lang", "term"], "left")

    def share(count: str, size: str):
        return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * ({count} + 2)) div ({size} + 2 * kept)")

    return known.select(
        "lang", "source", "term", F.coalesce("kept", F.lit(0)).alias("kept"),
        share("count", "size").alias("p"), share("`all`", "total").alias("q"), share("0", "size").alias("unseen"),
    )


def _distinctive(shares: DataFrame) -> DataFrame:
    """Terms with a larger share in the source than in its language."""
    value = F.expr("(p - q) * (p - q) div (p + q)")
    return shares.where("p > q").select("lang", "source", F.col("term").alias("item"), value.alias("value"))


def _distances(shares: DataFrame) -> DataFrame:
    """Summed distance of every two sources of a language, both ways round.

    Terms are dealt to blocks of bounded size; a row without term brings each
    source to all blocks of its language.
    """
    blocks = F.ceil(F.greatest("kept", F.lit(1)) / BLOCK_TERMS).cast("int")
    own = F.array(F.pmod(F.hash("term"), blocks))
    every = F.sequence(F.lit(0), blocks - 1)
    dealt = shares.select(
        "lang", "source", "term", "p", "unseen", F.explode(F.when(F.col("term").isNull(), every).otherwise(own)).alias("block")
    )
    sums = dealt.groupBy("lang", "block").applyInArrow(_block_distances, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _block_distances(block: pa.Table) -> pa.Table:
    """Distances over the terms of one block, from the terms that at least one of two sources uses.

    All other terms add the same to a pair, so they are counted and not visited.
    """
    whole = block.filter(pc.is_null(block["term"]))
    used = block.filter(pc.is_valid(block["term"]))
    names = whole["source"].combine_chunks()
    count = len(names)
    unseen = pc.fill_null(whole["unseen"], 1).to_numpy()
    terms = used["term"].combine_chunks().dictionary_encode()
    row, column = pc.index_in(used["source"], names).to_numpy(), terms.indices.to_numpy()
    share = np.repeat(unseen[:, None], len(terms.dictionary), axis=1)
    share[row, column] = used["p"].to_numpy()
    present = np.zeros(share.shape, dtype=bool)
    present[row, column] = True
    one_sided = np.zeros((count, count), dtype=np.int64)
    shared, both = one_sided.copy(), one_sided.copy()
    for k in range(count):
        own = np.flatnonzero(present[k])
        apart = _distance(share[k, own], share[:, own])
        one_sided[k] = apart.sum(axis=1)
        shared[k] = (apart * present[:, own]).sum(axis=1)
        both[k] = present[:, own].sum(axis=1)
    sizes = both.diagonal()
    neither = len(terms.dictionary) - sizes[:, None] - sizes + both
    value = one_sided + one_sided.T - shared + neither * _distance(unseen[:, None], unseen)
    first, second = np.nonzero(~np.eye(count, dtype=bool))
    return pa.table({
        "lang": pa.repeat(block["lang"][0], len(first)),
        "source": names.take(pa.array(first)),
        "item": names.take(pa.array(second)),
        "value": value[first, second],
    })


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
