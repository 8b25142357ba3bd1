import numpy as np
import pytest

from keelson.llm import whitening
from keelson.llm.queries import whitened_vectors

NAN = float("nan")


@pytest.mark.parametrize("span", [1, 7, 300, 1 << 39])
def test_bit_sliced_sums_are_exact(span):
    numbers = np.random.default_rng(span % 97).integers(-span, span, (1000, 5))
    exact = numbers.astype(object)
    assert (whitening.cross_products(numbers) == np.triu(exact.T @ exact)).all()


def plain(vectors, components=16):
    """Whole numbers of all usable vectors, and the projection of each by a covariance taken directly."""
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in vectors], object)
    distinct = np.array(sorted(set(map(tuple, x))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    apart = distinct * n - sums
    variances, directions = np.linalg.eigh((apart.T @ apart / n**3).astype(float))
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    deviation = ((x * n - sums) ** 2).sum(axis=1)
    return n, deviation, ((x * n - sums) / n).astype(float) @ directions / np.sqrt(variances), variances


def test_whitening_equals_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_AT_ONCE", 50)
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((230, 20)) @ draw.standard_normal((20, 20)) * 0.2).tolist()
    vectors += vectors[:40]
    odd = [None, [NAN] * 20, [0.5] * 19 + [None], [float("inf")] * 20]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, numbers string").repartition(5)
    model = whitening.fit(table)
    found = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    n, deviation, projected, variances = plain(vectors)
    assert sorted(found) == list(range(270)) and model.rows == n == 230 and found[0].numbers == "x"
    assert [int(found[i].deviation) for i in range(270)] == deviation.tolist()
    own = np.array([found[i].whitened for i in range(270)])
    signs = np.sign((own * projected).sum(axis=0))
    assert np.allclose(own * signs, projected, rtol=1e-9, atol=1e-9) and np.allclose(model.variances, variances)
    assert model.identity_error < 1e-9


def test_few_and_unequal_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    for vectors, components in (([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[], []], 0), ([[1.0, 2.0], [2.0, 4.0]], 1), ([[1.0, 2.0], [3.0], []], 2)):
        table = spark.createDataFrame(list(enumerate(vectors)), schema)
        rows = whitening.whiten(table, whitening.fit(table)).collect()
        assert [len(r.whitened) for r in rows] == [components] * len(vectors)


def test_sample_tables(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        good = [r for r in rows if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
        found = whitened_vectors(spark, folder).collect()
        n, _, _, variances = plain([r.embedding for r in good])
        assert len(found) == 16 * len(good) and {r.n for r in found} == {n}
        assert {r.component for r in found} == set(range(1, 17)) and max(r.identity_error for r in found) < 1e-4
        explained = {r.component: r.explained for r in found}
        assert all(explained[i] / explained[1] == pytest.approx(v / variances[0]) for i, v in enumerate(variances, 1))
