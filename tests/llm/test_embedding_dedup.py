"""Linked embeddings against all pairs, and rows that cannot be compared."""

from __future__ import annotations

import numpy as np
import pytest

from carelens.llm import embedding_dedup
from carelens.llm.embedding_dedup import linked_rows, mark_near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def _all_pairs(rows, threshold=0.93):
    """(n_links, component_id) per id, from the cosine of every pair."""
    ids = [r[0] for r in rows]
    units = [np.asarray(r[1], np.float64) / np.linalg.norm(np.asarray(r[1], np.float64)) for r in rows]
    links, group = dict.fromkeys(ids, 0), {i: i for i in ids}
    for a in range(len(rows)):
        for b in range(a):
            if rows[a][2] == rows[b][2] and len(units[a]) == len(units[b]) \
                    and units[a] @ units[b] >= threshold:
                links[ids[a]] += 1
                links[ids[b]] += 1
                low, high = sorted((group[ids[a]], group[ids[b]]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (links[i], group[i]) for i in ids}


def _families(rng, count, dims):
    """Vectors in families of growing distance, with exact copies among them."""
    rows = []
    for k in range(count):
        if k % 5 == 0:
            centre = rng.normal(size=dims)
        vector = centre if k % 7 == 0 else centre + rng.normal(size=dims) * rng.uniform(0, 0.5)
        rows.append((int(k * 37 % 10_007), [float(np.float32(x)) for x in vector], int(k // 5 % 3), "own"))
    return rows


@pytest.mark.parametrize("tile", [2000, 12])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rows = _families(np.random.default_rng(3), 240, 24)
    rows += [(20_000 + k, [float(k % 3), 1.0, 0.5], 1, "own") for k in range(9)]
    found = {r.vector.vec_id: (r.n_links, r.component_id, r.kept)
             for r in mark_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = _all_pairs(rows)
    assert found == {i: (n, g, g == i) for i, (n, g) in expected.items()}
    assert any(n > 3 for n, _ in expected.values())


def test_pairs_at_the_threshold():
    """A pair just at the threshold is found whatever the turning does."""
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    x = rng.normal(size=(200, 40))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    other = rng.normal(size=(200, 40))
    other -= (other * x).sum(1, keepdims=True) * x
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosines = 0.93 + np.linspace(-1e-6, 1e-6, 200)
    y = cosines[:, None] * x + np.sqrt(1 - cosines ** 2)[:, None] * other
    for k, found in linked_rows(x, y, axes, 0.93):
        assert (k in found) == (cosines[k] >= 0.93)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1, "a"), (2, [2.0, 0.0], 1, "b"), (2, [2.0, 0.0], 1, "b"),
            (3, [1.0, 0.0], None, None), (4, None, 1, None), (5, [], 1, None), (6, [0.0, 0.0], 1, None),
            (7, [1.0, float("nan")], 1, None), (8, [1.0, None], 1, None), (None, [1.0, 0.0], 1, None),
            (9, [float("inf"), 0.0], 1, None), (10, [1.0, 0.0, 0.0], 1, None), (11, [3e38, 1e30], 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mark_near_vectors(docs)
    assert out.select("vector.*").schema.names == docs.columns
    found = sorted((r.vector.vec_id or 0, r.n_links, r.component_id, r.kept) for r in out.collect()
                   if r.vector.vec_id)
    linked = {1: (2, 1, True), 2: (2, 1, False), 11: (2, 1, False)}
    assert found == [(r[0], *linked.get(r[0], (0, r[0], True))) for r in sorted(
        rows, key=lambda r: r[0] or 0) if r[0]]
    assert out.where("vector.vec_id IS NULL").first()[1:] == (0, None, True)
    assert mark_near_vectors(docs.limit(0)).count() == 0
