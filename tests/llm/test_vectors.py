"""Vector search and vector links against brute force."""

import numpy as np
import pytest

from caseflow.llm.nearest import nearest_vectors
from caseflow.llm.similar_vectors import link_similar_vectors

ODD = [(9001, None, 1), (9002, [0.0] * 24, 1), (9003, [float("nan")] * 24, 1), (9004, [1.0, None] * 12, 1), (9005, [1.0, 2.0], 1),
       (9006, [float("inf")] * 24, None), (None, [1.0] * 24, 2)]


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(3)
    x = r.normal(size=(3000, 24)).astype(np.float32)
    x[100:700] = x[0] + r.normal(size=(600, 24)) * 0.08  # one large group of near copies
    for i in range(1000, 1400, 4):
        x[i + 1 : i + 4] = x[i] + r.normal(size=(3, 24)) * 0.1
    x[50] = x[51]
    return [(i, v.tolist(), int(i % 7 == 0 and i > 1400)) for i, v in enumerate(x)] + ODD


def test_search_recall_and_scores(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = nearest_vectors(df, df.where("vec_id % 50 = 0"), rows_a_list=100).collect()
    x = np.array([r[1] for r in rows[:3000]], np.float32).astype(float)
    hits = 0
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(range(0, 3000, 50)) | {9000} - {9000}
    for q, found in by_query.items():
        found.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 11))
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        assert np.allclose([r.score for r in found], far[[r.vec_id for r in found]], rtol=0, atol=1e-12)
        assert [(r.score, r.vec_id) for r in found] == sorted((r.score, r.vec_id) for r in found)
        far[q] = np.inf
        hits += len({r.vec_id for r in found} & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(by_query)


def test_search_in_tiny_tables(spark, rows):
    df = spark.createDataFrame(rows[:5] + ODD, "vec_id long, embedding array<float>, label int")
    got = nearest_vectors(df, df).collect()
    assert len(got) == 5 * 4 and all(r.query_id != r.vec_id for r in got)
    assert nearest_vectors(df.limit(0), df).count() == 0


def test_recall_in_a_large_label(spark):
    r = np.random.default_rng(8)
    x, y = r.normal(size=(2, 10_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y /= np.linalg.norm(y, axis=1)[:, None]
    x = np.concatenate((x, 0.931 * x + np.sqrt(1 - 0.931**2) * y)).astype(np.float32)
    near = sum(int((x[i : i + 2000] @ x.T >= 0.93).sum()) for i in range(0, len(x), 2000)) - len(x)
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>, label int")
    found = link_similar_vectors(df).agg({"n_links": "sum"}).first()[0]
    assert near == 20_000 and 0.975 * near <= found <= near


def test_links_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: r for r in link_similar_vectors(df).collect()}
    x = np.array([r[1] for r in rows[:3000]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:3000]])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    component = np.arange(3000)
    while (new := np.minimum(component, np.where(near, component, 3000).min(1)))[None].tolist() != component[None].tolist():
        component = new
    links = np.array([got[i].n_links for i in range(3000)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.97 * near.sum()
    assert np.mean([got[i].component_id == component[i] for i in range(3000)]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for i, r in got.items() if i is not None)
    assert [tuple(got[i]) for i in (9001, 9004, 9006)] == [(i, 0, i, True) for i in (9001, 9004, 9006)]
    assert tuple(got[None]) == (None, 0, None, False)
    assert link_similar_vectors(df.limit(0)).count() == 0


def test_equal_vectors_link_with_each_other(spark):
    r = np.random.default_rng(6)
    x = r.normal(size=(4, 16)).astype(np.float32)
    rows = [(i, x[0].tolist(), 1) for i in range(10, 5010)] + [(10, x[0].tolist(), 1)]  # a row repeated as a whole
    rows += [(3, (x[0] * 1.01 + 0.001).tolist(), 1), (4, x[0].tolist(), 2), (5, x[1].tolist(), 1), (None, x[0].tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = link_similar_vectors(df).collect()
    assert len(got) == len(rows)
    by_id = {g.vec_id: tuple(g)[1:] for g in got}
    assert by_id.pop(None) == (0, None, False) and by_id.pop(3) == (5000, 3, True)
    assert by_id.pop(4) == (0, 4, True) and by_id.pop(5) == (0, 5, True)
    assert set(by_id.values()) == {(5000, 3, False)}
