"""Vector operators against brute force."""

import numpy as np
import pytest

from tidewatch.llm import topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def table(spark):
    """Random vectors with copies, near copies and odd rows."""
    random = np.random.default_rng(5)
    points = random.standard_normal((600, 16)).astype(np.float32)
    points[300:400] = points[0]
    points[400:500] = points[1] + 0.1 * random.standard_normal((100, 16))
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, [None, 1.0], 0), (604, [], 0), (605, [1.0, 2.0], 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist(), points


def test_top_products(spark, table):
    df, points = table
    whole = np.floor(points.astype(float) * 256)
    whole = np.vstack([whole, np.zeros(16)])
    ids = [*range(600), 601]
    stored = topk.quantised(df)
    found = topk.top_products(stored, stored.where("vec_id % 50 = 0"), 5).collect()
    expected = set()
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for s, i in zip(scores, ids, strict=True) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    twice = stored.where("vec_id = 50")
    assert sorted(topk.top_products(stored, twice.union(twice), 5).collect()) == sorted([r for r in found if r.query_id == 50] * 2)
    assert topk.top_products(stored.limit(0), stored.limit(0)).count() == 0


def test_top_products_over_several_shards(spark, table, monkeypatch):
    stored = topk.quantised(table[0])
    asked = stored.where("vec_id % 7 = 0")
    whole = sorted(topk.top_products(stored, asked, 4).collect())
    monkeypatch.setattr(topk, "SHARD_ROWS", 90)
    assert sorted(topk.top_products(stored, asked, 4).collect()) == whole


def test_near_vectors(spark, table):
    df, points = table
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in vectors.near_vectors(df).collect()}
    assert len(found) == df.count()
    links = sum(found[i].n_links for i in range(600))
    assert 0.9 * near.sum() <= links <= near.sum()
    assert all(found[i].n_links <= near[i].sum() for i in range(600))
    assert {found[i].component_id for i in (0, *range(300, 400))} == {0}
    assert all(found[i].n_links == 0 and found[i].kept for i in range(600, 606))
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_buckets_stay_small_as_vectors_grow():
    random = np.random.default_rng(2)
    points = random.standard_normal((3000, 32))
    near = points + 0.3 * np.linalg.norm(points, axis=1, keepdims=True) / np.sqrt(32) * random.standard_normal(points.shape)
    cosine = (vectors.scaled(points) * vectors.scaled(near)).sum(axis=1)
    met = []
    for n in (50_000, 50_000 * 60):
        plan = vectors.table_plan(n)
        one, other = (vectors.buckets(vectors.scaled(x), plan) for x in (points, near))
        assert (one == other).any(axis=1)[cosine >= 0.95].mean() > 0.95
        met.append(sum((one[:, t] == np.roll(one[:, t], 1)).mean() for t in range(plan[0])))
    assert met[1] < met[0] / 10
