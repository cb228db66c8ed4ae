import numpy as np

from quilha.llm import vector_graph
from quilha.llm.vector_graph import similar_vectors


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "VECTORS_PER_CENTRE", 150)
    monkeypatch.setattr(vector_graph, "SHARD", 120)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 32))
    near = base[rng.integers(0, 12, 250)] + rng.normal(size=(250, 32)) * 0.08
    data = np.concatenate([base, near, base[:5] * 3, near[:5]])
    labels = np.concatenate([np.arange(300) % 3, np.zeros(250, int), np.arange(5) % 3, np.zeros(5, int)])
    rows = [(i * 7, x.tolist(), int(k)) for i, (x, k) in enumerate(zip(data, labels))]
    # Odd vectors link with nothing.
    bad = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(9000 + i, x, 0) for i, x in enumerate(bad)] + [(9100, data[0].tolist(), None)]
    found = {r.vec_id: r for r in similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    counts = np.array([found[i * 7].n_links for i in range(len(data))])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.98 * links.sum()
    assert len(found) == len(rows)
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(9000, 9006), 9100])
