import numpy as np
import pytest

from quilha.llm.whitening import leading_eigenvectors, whiten


def table(spark, rows):
    return spark.createDataFrame([(i, x, "other") for i, x in rows], "vec_id long, embedding array<float>, x string")


def test_equals_full_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(700, 70)) * np.linspace(1, 2, 70)).astype(np.float32)
    data[50:60] = data[50]
    rows = [(i // 2, x.tolist()) for i, x in enumerate(data)]
    bad = [None, [], [float("nan")] * 70, [float("inf")] + [1.0] * 69, [None] + [1.0] * 69, [1.0, 2.0]]
    found, model = whiten(table(spark, rows + [(9000 + i, x) for i, x in enumerate(bad)]))
    got = sorted(found.collect(), key=lambda r: (r.vec_id, r.whitened))

    x = np.floor(64 * data.astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    assert np.allclose(model.eigenvalues, values, rtol=1e-11)
    signs = np.sign((vectors * model.directions).sum(axis=0))
    want = centred @ (vectors * signs) / np.sqrt(values)
    deviations = [str(sum(int(v) ** 2 for v in row)) for row in len(x) * x - x.sum(axis=0)]
    want = sorted(zip([i // 2 for i in range(700)], want.tolist(), deviations))
    assert [r.vec_id for r in got] == [w[0] for w in want]
    assert np.allclose([r.whitened for r in got], [w[1] for w in want], atol=1e-8)
    assert [r.deviation for r in got] == [w[2] for w in want]
    assert model.identity_error < 1e-10
    assert model.total == pytest.approx(np.square(centred).sum() / len(x))


def test_few_or_equal_vectors(spark):
    few, model = whiten(table(spark, [(1, [0.0, 1.0, 5.0]), (2, [1.0, 0.0, 5.0]), (None, [0.5, 0.5, 5.0])]))
    assert len(model.eigenvalues) == 1
    assert sorted(len(r.whitened) for r in few.collect()) == [1, 1, 1]
    for rows in ([], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        none, model = whiten(table(spark, rows))
        assert model is None and none.collect() == []


@pytest.mark.parametrize("fall", [0.1, 3, 9])
def test_solver_on_flat_and_steep_spectra(fall):
    rng = np.random.default_rng(int(fall))
    turn = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    matrix = (turn * np.logspace(0, -fall, 200)) @ turn.T
    values, directions = leading_eigenvectors(lambda block: matrix @ block, 200, 32)
    assert np.allclose(values, np.logspace(0, -fall, 200)[:32], rtol=1e-9)
    assert np.allclose(np.abs((directions * turn[:, :32]).sum(axis=0)), 1, atol=1e-9)
