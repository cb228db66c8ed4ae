"""Near-duplicate vectors by search on a flat proximity graph.

Vectors are dealt to the clusters around their nearest centres; those near a
border go to several, so that shards overlap.  Each shard links its vectors to
near and varied neighbours (robust pruning).  The neighbour lists of all shards
are united into one graph.  A search then walks from the shard's medoid, and
from the vector's own neighbours, towards the vector, and widens over
everything in range.  A sample of each shard is audited by brute force; the
search is repeated with more room while it finds too little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quilha.llm.components import connected_components
from quilha.llm.tiles import tiled
from quilha.session import stage

THRESHOLD = 0.98
SAMPLE = 20_000
VECTORS_PER_CENTRE = 4096
MOST_CENTRES = 4096
MARGIN = 0.1
SHARD = 4096
DEGREE = 24
CANDIDATES = 64
SPREAD = 1.2
ROOM = 16
AUDITED = 64
RECALL = 0.99


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between ``vectors`` (``vec_id``, ``embedding``, ``label``) of equal label.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors with a
    cosine of at least ``threshold`` that were found), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own id).
    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, nor do those without label or id.  Vectors of different length
    are never compared.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    marked = rows.select(
        "vec_id",
        "label",
        F.when(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"),
        F.xxhash64("embedding").alias("high"),
        F.xxhash64("embedding", F.lit(1)).alias("low"),
    )
    filled = marked.where("embedding is not null")
    key = ["label", "high", "low"]
    classes = stage(
        filled.groupBy(*key).agg(
            F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"), F.first("embedding").alias("embedding")
        ),
        "vector-classes",
    )
    placed = stage(_placed(classes), "vector-shards")
    graph = placed.groupBy(*_SHARD).applyInArrow(_neighbours, "id long, near array<long>")
    united = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = stage(
        placed.join(united, "id").groupBy(*_SHARD).applyInArrow(_searched(threshold), "id long, root long, links long"),
        "vector-links",
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = (
        classes.drop("embedding")
        .join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
    )
    usable_rows = filled.select("vec_id", *key).join(labelled, key, "left")
    known = usable_rows.select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    others = marked.where("embedding is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return known.unionAll(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


_SHARD = ["label", "dimensions", "centre", "tile_a", "tile_b"]


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``count`` clusters by spherical k-means."""
    random = np.random.default_rng(3)
    centres = vectors[random.permutation(len(vectors))[:count]]
    for _ in range(rounds):
        nearest = np.concatenate([(x @ centres.T).argmax(axis=1) for x in np.array_split(vectors, len(vectors) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        firsts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        centres = centres.copy()
        centres[nearest[order][firsts]] = np.add.reduceat(vectors[order], firsts, axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _unit(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    # Scaling by the largest number first keeps tiny and huge vectors from vanishing or overflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _placed(classes: DataFrame) -> DataFrame:
    """Each class once per shard it belongs to, with the list of its clusters.

    Centres come from a sample of at most ``SAMPLE`` vectors per length and
    number at most ``MOST_CENTRES``; all vectors are placed.
    """
    centres = {}
    sized = classes.withColumn("dimensions", F.size("embedding"))
    for row in sized.groupBy("dimensions").count().orderBy("dimensions").collect():
        count = min(MOST_CENTRES, max(1, row["count"] // VECTORS_PER_CENTRE))
        sample = sized.where(F.col("dimensions") == row.dimensions).orderBy("high", "low").limit(SAMPLE)
        drawn = _unit(sample.select("embedding").toArrow().column(0), row.dimensions)
        centres[row.dimensions] = fit_centres(drawn, count)
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("array<int>")
    def clusters(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy(zero_copy_only=False)
        place = np.empty(len(embeddings), dtype=object)
        for size in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == size)
            near = _unit(embeddings.take(pa.array(rows)), size) @ shared.value[size].T
            for row, close in zip(rows, near >= near.max(axis=1, keepdims=True) - MARGIN):
                place[row] = np.flatnonzero(close).astype(np.int32)
        return pa.array(list(place), pa.list_(pa.int32()))

    members = sized.select(
        "id", "label", "dimensions", "copies", "embedding", clusters("embedding").alias("clusters")
    )
    members = stage(members, "vector-clusters")
    each = members.withColumn("centre", F.explode("clusters"))
    group = ["label", "dimensions", "centre"]
    sizes = each.groupBy(*group).agg(F.count("*").alias("members"))
    return tiled(each.join(sizes, group), "members", "id", SHARD).drop("members")


def _table_vectors(table: pa.Table) -> np.ndarray:
    return _unit(table.column("embedding"), table.column("dimensions")[0].as_py())


def _neighbours(table: pa.Table) -> pa.Table:
    """Robustly pruned neighbour lists of one shard."""
    ids, vectors = table.column("id").to_numpy(), _table_vectors(table).astype(np.float32)
    lists = [ids[x[x >= 0]] for x in pruned_graph(vectors)]
    return pa.table({"id": ids, "near": pa.array(lists, pa.list_(pa.int64()))})


def pruned_graph(vectors: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours per vector, -1 where there are fewer.

    The nearest candidate is taken; those that lie ``SPREAD`` times nearer to it
    than to the vector are dropped; and so on.  What is left reaches in all
    directions instead of into one dense spot.
    """
    count = len(vectors)
    room = min(CANDIDATES, count - 1)
    graph = np.full((count, DEGREE), -1, dtype=np.int64)
    for start in range(0, count, 512) if room else ():
        rows = np.arange(start, min(start + 512, count))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -2
        found = np.argpartition(-near, room - 1, axis=1)[:, :room]
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, found, axis=1), 0))
        between = vectors[found] @ vectors[found].transpose(0, 2, 1)
        between = np.sqrt(np.maximum(2 - 2 * between, 0))
        left = distance.copy()
        for slot in range(DEGREE):
            nearest = left.argmin(axis=1)
            some = np.take_along_axis(left, nearest[:, None], axis=1)[:, 0] < np.inf
            graph[rows[some], slot] = found[some, nearest[some]]
            beside = between[np.arange(len(rows)), nearest]
            left[SPREAD * beside <= distance] = np.inf
            left[np.arange(len(rows)), nearest] = np.inf
    return graph


def range_search(
    vectors: np.ndarray, graph: np.ndarray, threshold: float, room: int, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (vector, other vector in range) found by walking the graph for every vector.

    Each walk keeps the ``room`` nearest vectors it has seen and always looks at
    the neighbours of the nearest one not yet expanded.  When nothing new is
    near, it widens over the neighbours of everything in range.
    """
    count = len(vectors)
    everyone = np.arange(count)
    seen = np.zeros((count, count), dtype=bool)
    seen[everyone, everyone] = True
    in_range = np.zeros((count, count), dtype=bool)
    near = np.full((count, room), -2.0, dtype=np.float32)
    names = np.full((count, room), -1, dtype=np.int64)
    opened = np.ones((count, room), dtype=bool)

    def visit(walks: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Similarities of vectors not seen before; -2 elsewhere."""
        fresh = (others >= 0) & ~seen[walks[:, None], others]
        own, column = np.nonzero(fresh)
        value = np.full(others.shape, -2.0, dtype=np.float32)
        value[own, column] = np.einsum("ij,ij->i", vectors[walks[own]], vectors[others[own, column]])
        seen[walks[own], others[own, column]] = True
        hit = value[own, column] >= threshold
        in_range[walks[own[hit]], others[own[hit], column[hit]]] = True
        return value

    active, ahead = everyone, np.column_stack([np.full(count, start), graph])
    while len(active):
        value = visit(active, ahead)
        value = np.column_stack([near[active], value])
        name = np.column_stack([names[active], ahead])
        done = np.column_stack([opened[active], np.zeros(ahead.shape, dtype=bool)])
        best = np.argsort(-value, axis=1, kind="stable")[:, :room]
        near[active], names[active] = np.take_along_axis(value, best, 1), np.take_along_axis(name, best, 1)
        opened[active] = np.take_along_axis(done, best, 1) | (near[active] <= -2)
        active = active[~opened[active].all(axis=1)]
        slot = opened[active].argmin(axis=1)
        opened[active, slot] = True
        ahead = graph[names[active, slot]]
    walks, others = np.nonzero(in_range)
    while len(walks):
        fresh_walks, fresh_others = [], []
        for part in range(0, len(walks), 20_000):
            own, ahead = walks[part : part + 20_000], graph[others[part : part + 20_000]]
            own, ahead = np.repeat(own, ahead.shape[1]), ahead.ravel()
            fresh = (ahead >= 0) & ~seen[own, ahead]
            pairs = np.unique(own[fresh] * count + ahead[fresh])
            own, ahead = pairs // count, pairs % count
            hit = visit(own, ahead[:, None])[:, 0] >= threshold
            fresh_walks.append(own[hit])
            fresh_others.append(ahead[hit])
        walks, others = np.concatenate(fresh_walks), np.concatenate(fresh_others)
    return np.nonzero(in_range | in_range.T)


def audited_search(vectors: np.ndarray, graph: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """A search that gets more room until an audited sample shows enough recall."""
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    step = max(1, len(vectors) // AUDITED)
    sample = np.arange(0, len(vectors), step)
    expected = vectors[sample] @ vectors.T >= threshold
    expected[np.arange(len(sample)), sample] = False
    room = ROOM
    while True:
        a, b = range_search(vectors, graph, threshold, room, medoid)
        found = np.zeros((len(vectors), len(vectors)), dtype=bool)
        found[a, b] = True
        if (found[sample] & expected).sum() >= RECALL * expected.sum() or room >= len(vectors):
            return a, b
        room *= 4


def _searched(threshold: float):
    """Links of one shard; a pair that shares several shards counts in the first of them."""

    def searched(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        exact = _table_vectors(table)
        order = np.argsort(ids)
        near = table.column("near").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), pc.list_value_length(near).to_numpy())
        others = near.flatten().to_numpy()
        place = order[np.minimum(np.searchsorted(ids[order], others), len(ids) - 1)]
        here = ids[place] == others
        owner, place = owner[here], place[here]
        degrees = np.bincount(owner, minlength=len(ids))
        graph = np.full((len(ids), max(1, degrees.max())), -1, dtype=np.int64)
        graph[owner, np.arange(len(owner)) - np.repeat(np.cumsum(degrees) - degrees, degrees)] = place
        a, b = audited_search(exact.astype(np.float32), graph, threshold - 1e-5)
        a, b = a[a < b], b[a < b]
        keep = np.einsum("ij,ij->i", exact[a], exact[b]) >= threshold
        blocks, centre = table.column("block").to_numpy(), table.column("centre")[0].as_py()
        if table.column("tile_a")[0].as_py() != table.column("tile_b")[0].as_py():
            keep &= blocks[a] != blocks[b]
        earlier = [frozenset(y for y in x if y < centre) for x in table.column("clusters").to_pylist()]
        a, b = a[keep], b[keep]
        first = np.array([earlier[x].isdisjoint(earlier[y]) for x, y in zip(a.tolist(), b.tolist())], dtype=bool)
        a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = np.arange(len(ids))
        while len(a):  # every vector takes the lowest place among its links until nothing changes
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            root = root[root]
            if (root == before).all():
                break
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "root": ids[root[linked]], "links": links[linked].astype(np.int64)})

    return searched
