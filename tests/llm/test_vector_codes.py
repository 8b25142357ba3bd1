import numpy as np
import pytest

from keelson.llm import vector_codes
from keelson.llm.queries import near_duplicate_vectors

NAN = float("nan")


def plain(rows, threshold=0.93):
    """(links, component) by comparing all pairs."""
    units = []
    for _, vector, label in rows:
        good = label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector)
        units.append(np.array(vector, float) / np.linalg.norm(np.array(vector, float)) if good else None)
    near = [[j for j, v in enumerate(units) if j != i and u is not None and v is not None and len(u) == len(v) and rows[i][2] == rows[j][2] and u @ v >= threshold]
            for i, u in enumerate(units)]
    found = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := set(near[todo.pop()]) - seen)
            seen |= new
        found.append((len(near[i]), min(rows[j][0] for j in seen)))
    return found


@pytest.mark.parametrize("size", [2, 8, 64, 100])
def test_no_pair_is_lost(size):
    draw = np.random.default_rng(size)
    base = draw.standard_normal((40, size))
    units = np.concatenate([base, base.repeat(9, 0) + draw.standard_normal((360, size)) * 0.35])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {(i, j) for a, b in vector_codes.linked_pairs(units, units, 0.93) for i, j in zip(a.tolist(), b.tolist())}
    assert found == set(zip(*(x.tolist() for x in np.nonzero(units @ units.T >= 0.93))))


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "PIECE", 40)  # so that a label is dealt to several cells
    draw = np.random.default_rng(4)
    base = draw.standard_normal((12, 16))
    vectors = (base[draw.integers(0, 12, 260)] + draw.standard_normal((260, 16)) * 0.25).round(3).tolist()
    rows = [(i, v, 0 if i < 200 else i % 3) for i, v in enumerate(vectors)]
    rows += [(300 + i, vectors[0], 0) for i in range(30)]
    odd = [None, [], [0.0] * 16, [NAN] * 16, [1.0] * 15 + [None], [float("inf")] * 16, vectors[0][:8], vectors[0][:8]]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, vectors[0], None), (501, vectors[0], None)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, node int")
    found = {r.vec_id: (r.links, r.component) for r in vector_codes.near_vectors(table).collect()}
    assert found == {key: x for (key, _, _), x in zip(rows, plain(rows))}
    assert vector_codes.near_vectors(table.limit(0)).count() == 0


def test_sample_and_odd_tables(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
        found = near_duplicate_vectors(spark, folder).collect()
        if all(r[0] is not None for r in rows) and len({r[0] for r in rows}) == len(rows):
            assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {r[0]: x for r, x in zip(rows, plain(rows))}
            assert all(r.kept == (r.vec_id == r.component_id) for r in found)
        assert len(found) == len(rows)
