"""Vector search and whitening on small tables with odd rows, against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from oddsframe.llm import vector_search, vectors, whitening
from oddsframe.llm.eigenvectors import leading_eigenvectors

SCHEMA = "vec_id long, embedding array<float>, rank string, score string, x string, whitened string"


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(0, 0.2, (300, 6)).astype("f4")
    rows[:, 2] += 40
    rows[60:160] = rows[7]
    held = {i: row.tolist() for i, row in enumerate(rows)}
    held |= {300: None, 301: [], 302: [None] * 6, 303: [float("nan")] * 6,
             304: [float("inf")] + [0.0] * 5, 305: [0.5, 0.25], 306: [0.0] * 6}
    odd = [(i, v, None, "a", None, "b") for i, v in held.items()] + [(None, [0.0] * 6, *[None] * 4)]
    return spark.createDataFrame(odd + odd[:20], SCHEMA).repartition(5), {
        i: np.floor(256 * np.array(v, float)).astype(int) for i, v in held.items()
        if i < 300 or i in (301, 305, 306)}


def test_search_equals_comparing_all_vectors(table, monkeypatch):
    frame, plain = table
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(vector_search, "CELLS", 8)
    rows = vectors.on_grid(frame)
    found = vector_search.best_matches(rows, rows.where("vec_id % 9 = 0 or vec_id > 300"), k=4)
    want = []
    for query, x in plain.items():
        if query % 9 == 0 or query > 300:
            others = sorted((-int(x @ y), i) for i, y in plain.items()
                            if i != query and len(x) == len(y))
            want += [(query, rank, i, -s) for rank, (s, i) in enumerate(others[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_search_of_nothing(spark):
    rows = vectors.on_grid(spark.createDataFrame([], SCHEMA))
    assert vector_search.best_matches(rows, rows).collect() == []


def test_whitened_vectors_are_projections_on_the_leading_axes(table):
    frame, plain = table
    rows = vectors.on_grid(frame)
    model = whitening.fit_whitening(rows, components=3)
    distinct = np.unique([v for v in plain.values() if len(v) == 6], axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.count == len(distinct) and model.sums.tolist() == distinct.sum(0).tolist()
    assert np.allclose(model.explained, values[:-4:-1] / values.sum(), rtol=1e-12)
    assert model.identity_error < 1e-12
    expected = {i: np.abs((v - distinct.mean(0)) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1]))
                for i, v in plain.items() if len(v) == 6}
    for row in whitening.whiten(rows, model).where("vec_id is not null").collect():
        if row["vec_id"] in expected:
            assert np.allclose(np.abs(row["whitened"]), expected[row["vec_id"]], atol=1e-9)
        else:
            assert row["whitened"] is None
        assert row["rank"] is None


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1, 2]) for i in range(3)], "vec_id long, embedding array<long>")
    model = whitening.fit_whitening(same)
    assert model.count == 1 and len(model.variances) == 0
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[]] * 3
    none = same.where("vec_id > 5")
    assert whitening.whiten(none, whitening.fit_whitening(none)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 40])
@pytest.mark.parametrize("kind", ["random", "equal", "zero", "pair", "diagonal"])
def test_eigenvectors_of_plain_and_repeated_eigenvalues(size, kind):
    square = np.random.default_rng(size).normal(size=(size, size))
    turn = np.linalg.qr(square)[0]
    matrix = {"random": square @ square.T, "equal": np.eye(size), "zero": np.zeros((size, size)),
              "pair": turn @ np.diag([5.0, 5.0, *[1.0] * size][:size]) @ turn.T,
              "diagonal": np.diag(np.arange(size) * 1.0)}[kind]
    values, axes = leading_eigenvectors(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * size)
    assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-12 * size)
    assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-13)
