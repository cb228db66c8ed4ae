"""Similarity join on sets of word n-grams by chosen paths.

Two texts are linked when the Jaccard similarity of their word n-gram sets
reaches ``threshold``.  Each run hashes all n-grams anew and lets a text choose
those below ``1 / (threshold * size)``: similar texts then choose a common one
with probability of at least 1 - 1/e.  A chosen n-gram is a bucket.  Small
buckets are compared by brute force; large ones are split again by further
n-grams that their texts share.  Runs repeat until the target recall is reached.

Texts with equal n-gram sets are one class, compared once.  Two classes that
meet in several buckets are compared only in the smallest bucket they share, so
links can be counted without ever listing all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quilha.llm.components import connected_components
from quilha.llm.members import likely_members
from quilha.llm.tiles import tiled
from quilha.llm.words import ASCII_MARKS, Words, hash_spans, mix, slices, split_words, word_rule
from quilha.session import stage

N_GRAM = 5
THRESHOLD = 0.8
RECALL = 0.999999
LEAF = 2048
DEPTH = 3

_RULE = word_rule(ASCII_MARKS, ignore_case=True)
_TOP = float(1 << 64)


def runs_for(recall: float) -> int:
    """Runs after which a pair at the threshold has shared a bucket with this probability."""
    return math.ceil(-math.log(1 - recall))


def jaccard_links(
    documents: DataFrame, threshold: float = THRESHOLD, n: int = N_GRAM, recall: float = RECALL
) -> DataFrame:
    """Near-duplicate classes of ``documents`` (``doc_id``, ``text``).

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id
    reachable over links), ``text_class`` (the smallest id with the same set of
    n-grams) and ``n_links`` (other documents linked to it directly).  Words are
    runs of letters and digits, compared without regard to case; a text of fewer
    than ``n`` words has one n-gram, all its words.  Texts without words, and
    null texts, link with nothing.  A null id is kept and links with nothing.
    Rows that share an id count as one document.  Other columns are ignored.
    """
    runs = runs_for(recall)
    docs = documents.select("doc_id", "text")
    marked = stage(
        docs.where("doc_id is not null").mapInArrow(_marks(n, threshold, runs), _MARKS), "set-marks"
    )
    filled = marked.where("size > 0")
    classes = stage(
        filled.groupBy("high", "low").agg(
            F.min(F.struct("doc_id", "size", "sketch", "chosen")).alias("first"),
            F.count_distinct("doc_id").alias("copies"),
        )
        .select(
            "high", "low", "copies", F.col("first.doc_id").alias("id"), "first.size", "first.sketch",
            "first.chosen",
        ),
        "set-classes",
    )
    leaves = _leaves(classes, docs, n, threshold)
    found = stage(_compare(leaves, classes, docs, n, threshold), "set-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = (
        classes.select("high", "low", "copies", "id")
        .join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
    )
    members = marked.select("doc_id", "high", "low").distinct().join(labelled, ["high", "low"], "left")
    known = members.select(
        "doc_id",
        F.coalesce("component", "id", "doc_id").alias("class_id"),
        F.coalesce("id", "doc_id").alias("text_class"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    nameless = docs.where("doc_id is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("text_class"),
        F.lit(0).cast("long").alias("n_links"),
    )
    return known.unionAll(nameless)


_MARKS = "doc_id long, high long, low long, size long, sketch binary, chosen array<long>"


def _sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted within it, and their bounds."""
    words = split_words(texts, _RULE)
    firsts, values = words.runs(n)
    counts = np.diff(words.bounds)
    bounds = np.concatenate(([0], np.cumsum(np.maximum(counts - n + 1, 0))))
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = dict(zip(short.tolist(), _whole(words, short)))
    sets = [
        np.unique(values[bounds[i] : bounds[i + 1]]) if i not in whole else whole[i]
        for i in range(len(texts))
    ]
    sizes = [len(x) for x in sets]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def _whole(words: Words, short: np.ndarray) -> list[np.ndarray]:
    return list(hash_spans(words.hashes, words.bounds[short], words.bounds[short + 1], "word")[:, None])


def _limits(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes below this are chosen; every one where that is more than all."""
    share = np.minimum(1 / (threshold * np.maximum(sizes, 1)), 1 - 1e-9)
    return (share * _TOP).astype(np.uint64)


def _seeds(nodes: np.ndarray) -> np.ndarray:
    return mix(nodes.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)


def _chosen(grams: np.ndarray, limits: np.ndarray, node: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scrambled n-grams under one node, the places chosen, and the buckets they name."""
    seed = _seeds(np.array([node], dtype=np.uint64))[0]
    values = (grams ^ (grams >> np.uint64(29)) ^ seed) * seed
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x9FB21C651E98DF25)
    places = np.flatnonzero(values < limits)
    return values, places, mix(values[places] ^ seed)


def _marks(n: int, threshold: float, runs: int):
    """Per text: a digest of its n-gram set, its MinHash sketch and the buckets of every run."""

    def marks(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                grams, bounds = _sets(part.column("text"), n)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                limits = np.repeat(_limits(sizes, threshold), sizes)
                texts = np.repeat(np.arange(len(sizes)), sizes)
                sketch = np.zeros((len(sizes), runs), dtype=np.uint8)
                owners, buckets = [], []
                for run in range(runs):
                    values, places, names = _chosen(grams, limits, np.uint64(run + 1))
                    if len(filled):
                        sketch[filled, run] = np.minimum.reduceat(values, bounds[filled]).view(np.uint8)[::8]
                    owners.append(texts[places])
                    buckets.append(names)
                owners, buckets = np.concatenate(owners), np.concatenate(buckets).view(np.int64)
                order = np.lexsort((buckets, owners))
                edges = np.searchsorted(owners[order], np.arange(len(sizes) + 1))
                digest = np.zeros((2, len(sizes)), dtype=np.uint64)
                if len(filled):
                    digest[0, filled] = np.add.reduceat(mix(grams), bounds[filled])
                    digest[1, filled] = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), bounds[filled])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array(digest[0].view(np.int64)),
                        pa.array(digest[1].view(np.int64)),
                        pa.array(sizes),
                        pa.array([x.tobytes() for x in sketch], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(buckets[order])),
                    ],
                    names=["doc_id", "high", "low", "size", "sketch", "chosen"],
                )

    return marks


def _leaves(classes: DataFrame, docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """``bucket``, ``id``, ``tiles`` and the buckets' members that have company.

    Buckets of more than ``LEAF`` texts are split by further shared n-grams, at
    most ``DEPTH`` levels deep; what is still large then holds texts that are
    alike, and is compared in tiles.
    """
    placed = classes.select("id", F.explode("chosen").alias("bucket")).distinct()
    done = []
    for level in range(1, DEPTH + 1):
        sizes = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        sized = stage(placed.join(sizes, "bucket"), "buckets")
        large = sized.where(F.col("members") > LEAF)
        last = level == DEPTH or large.isEmpty()
        done.append(sized if last else sized.where(F.col("members") <= LEAF))
        if last:
            break
        nodes = stage(large.groupBy(F.col("id").alias("doc_id")).agg(F.collect_set("bucket").alias("nodes")), "bucket-nodes")
        placed = stage(
            likely_members(docs, "doc_id", nodes.select("doc_id")).join(nodes, "doc_id").mapInArrow(_children(n, threshold), "id long, bucket long").distinct(),
            "buckets",
        )
    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.unionAll(more)
    return leaves


def _children(n: int, threshold: float):
    """The next bucket of a text under each of its large ones."""

    def children(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                grams, bounds = _sets(part.column("text"), n)
                limits = _limits(np.diff(bounds), threshold)
                ids, buckets = [], []
                for i, (doc, nodes) in enumerate(
                    zip(part.column("doc_id").to_pylist(), part.column("nodes").to_pylist())
                ):
                    own = grams[bounds[i] : bounds[i + 1]]
                    for node in nodes:
                        names = _chosen(own, limits[i], np.int64(node).view(np.uint64))[2]
                        ids.extend([doc] * len(names))
                        buckets.extend(names.view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(buckets, pa.int64())], names=["id", "bucket"]
                )

    return children


_TILE = ["bucket", "tile_a", "tile_b"]
_MEMBER = [*_TILE, "block", "id", "copies", "leaves", "sketch", "size"]


def _compare(leaves: DataFrame, classes: DataFrame, docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """Per tile and class: ``id``, ``root`` (a class it hangs together with) and ``links``."""
    own = leaves.groupBy("id").agg(F.sort_array(F.collect_set("bucket")).alias("leaves"))
    details = classes.join(own, "id").select("id", "size", "sketch", "copies", "leaves")
    tiles = tiled(leaves.join(details, "id"), "members", "id", LEAF)
    close = stage(
        tiles.groupBy(*_TILE).applyInArrow(
            _likely(threshold),
            "bucket long, tile_a int, tile_b int, block int, id long, copies long, leaves array<long>, "
            "sketch binary, size long",
        ),
        "likely-members",
    )
    texts = likely_members(docs, "doc_id", close.select("id")).dropDuplicates(["doc_id"])
    return (
        close.join(texts, close.id == texts.doc_id)
        .groupBy(*_TILE)
        .applyInArrow(_verified(n, threshold), "id long, root long, links long")
    )


class _Tile:
    """Members of one tile, and which later members each may be linked with."""

    def __init__(self, table: pa.Table, threshold: float) -> None:
        self.bucket = table.column("bucket")[0].as_py()
        self.same = table.column("tile_a")[0].as_py() == table.column("tile_b")[0].as_py()
        self.blocks = table.column("block").to_numpy()
        self.sizes = table.column("size").to_numpy()
        blobs = b"".join(table.column("sketch").to_pylist())
        self.sketches = np.frombuffer(blobs, dtype=np.uint8).reshape(table.num_rows, -1)
        self.leaves = [frozenset(x) for x in table.column("leaves").to_pylist()]
        self.earlier = [frozenset(y for y in x if y < self.bucket) for x in self.leaves]
        self.threshold = threshold
        # Five standard deviations below the share of equal hashes expected at the threshold.
        runs = self.sketches.shape[1]
        self.least = math.floor(runs * threshold - 5 * math.sqrt(runs * threshold * (1 - threshold)))

    def partners(self, i: int) -> np.ndarray:
        rest = slice(i + 1, None)
        sizes = self.sizes[rest]
        fits = np.minimum(sizes, self.sizes[i]) >= self.threshold * np.maximum(sizes, self.sizes[i])
        if not self.same:
            fits &= self.blocks[rest] != self.blocks[i]
        found = np.flatnonzero(fits) + i + 1
        found = found[(self.sketches[found] == self.sketches[i]).sum(axis=1) >= self.least]
        earlier = self.earlier[i]
        if earlier:
            found = found[[earlier.isdisjoint(self.earlier[j]) for j in found.tolist()]]
        return found


def _likely(threshold: float):
    """Keeps the members that may have a link which belongs to this bucket."""

    def likely(table: pa.Table) -> pa.Table:
        tile = _Tile(table, threshold)
        keep = np.zeros(table.num_rows, dtype=bool)
        for i in range(table.num_rows):
            found = tile.partners(i)
            if len(found):
                keep[i] = True
                keep[found] = True
        # Spark calls the list's items not null on the way in, but not on the way out.
        leaves = table.column("leaves").cast(pa.list_(pa.int64()))
        table = table.set_column(table.column_names.index("leaves"), "leaves", leaves)
        return table.select(_MEMBER).filter(pa.array(keep))

    return likely


def _verified(n: int, threshold: float):
    """Exact similarity of all likely pairs of a tile; links are counted, one path per group is kept."""

    def verified(table: pa.Table) -> pa.Table:
        tile = _Tile(table, threshold)
        grams, bounds = _sets(table.column("text").combine_chunks(), n)
        names, tokens = np.unique(grams, return_inverse=True)
        sets = [tokens[a:b] for a, b in zip(bounds, bounds[1:])]
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        links = np.zeros(len(ids), dtype=np.int64)
        root = np.arange(len(ids))
        present = np.zeros(len(names), dtype=np.int32)
        for i in range(len(ids)):
            found = tile.partners(i)
            if not len(found):
                continue
            present[sets[i]] = 1
            sizes = tile.sizes[found]
            shared = np.add.reduceat(
                present[np.concatenate([sets[j] for j in found])], np.concatenate(([0], np.cumsum(sizes)[:-1]))
            )
            present[sets[i]] = 0
            found = found[shared >= threshold * (sizes + tile.sizes[i] - shared) - 1e-9]
            if len(found):
                links[i] += copies[found].sum()
                links[found] += copies[i]
                joined = np.unique(root[np.append(found, i)])
                root[np.isin(root, joined)] = joined[0]
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "root": ids[root[linked]], "links": links[linked]})

    return verified
