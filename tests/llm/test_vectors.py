"""Vector operators against brute force, with vectors that can't be compared, ties and repeats."""

import numpy as np
import pytest

from moneyflow.llm import nearest, top_scores, vector_dedup

RNG = np.random.default_rng(3)
ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]


def table(spark, vectors, labels=None):
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], labels[i] if labels else 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)


def test_nearest_neighbours(spark):
    x = RNG.standard_normal((500, 8)).astype(np.float32)
    x[100:120] = x[0]  # ties
    vectors = table(spark, [*x.tolist(), *ODD])
    rows = nearest.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=7, query_rows=4, candidate_rows=64).collect()
    for i in range(0, 500, 50):
        distance = np.sqrt(((x.astype(float) - x[i]) ** 2).sum(1))
        expected = [j for j in np.lexsort((np.arange(500), distance)) if j != i][:7]
        own = sorted((r for r in rows if r.query_id == i), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == expected and np.allclose([r.score for r in own], distance[expected], atol=1e-12)
    assert {r.query_id for r in rows} == set(range(0, 500, 50))
    few = table(spark, x[:3].tolist())
    assert nearest.nearest_neighbours(few, few, k=7).count() == 6
    assert nearest.nearest_neighbours(few.where("false"), few.where("false")).count() == 0


def test_near_duplicate_vectors(spark):
    centres = RNG.standard_normal((12, 8))
    x = np.concatenate([RNG.standard_normal((300, 8)), *(c + 0.12 * RNG.standard_normal((40, 8)) for c in centres), np.repeat(centres[:1], 30, 0)]).astype(np.float32)
    labels = [None if i % 40 == 0 else i % 2 for i in range(len(x))] + [1] * len(ODD)
    rows = {r.vec_id: r for r in vector_dedup.near_duplicates(spark, table(spark, [*x.tolist(), *ODD], labels), leaf_size=50, group_rows=200).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    label = np.array([-1 - i if v is None else v for i, v in enumerate(labels[:len(x)])])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = np.array([rows[i].n_links for i in range(len(x))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.98 * linked.sum()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(len(x), len(x) + len(ODD)))
    assert all(r.kept == (r.component_id == r.vec_id) for r in rows.values())
    assert vector_dedup.near_duplicates(spark, table(spark, [[1.0, 2.0]]).where("false")).count() == 0


def test_many_near_copies_are_compared_in_blocks(spark):
    x = RNG.standard_normal((3000, 16))
    x[:1500] = x[0] + 0.02 * RNG.standard_normal((1500, 16))
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)
    unit = spark.createDataFrame([(i, "1", 16, v) for i, v in enumerate(x.astype(float).tolist())], "id long, label string, dim int, x array<double>")
    parts = vector_dedup.dealt(unit, trees=2, group_rows=300, sample_rows=1000, spill=0.03).groupBy("tree", "node", "i", "j").count()
    assert max(r["count"] for r in parts.collect()) <= 400
    rows = {r.vec_id: r for r in vector_dedup.near_duplicates(spark, table(spark, x.tolist()), group_rows=300, sample_rows=1000).collect()}
    linked = (x.astype(float) @ x.astype(float).T >= 0.93).sum(1) - 1
    assert all(rows[i].component_id == 0 and rows[i].n_links == linked[i] for i in range(1500))


def test_top_scores(spark):
    x = RNG.integers(-300, 300, (700, 12))
    x[100:130] = x[3]  # ties
    x[5] = 0
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(900, None), (950, []), (1000, [None] + [1] * 11), (1050, [1, 2])]
    vectors = spark.createDataFrame(rows + rows[:2], "vec_id long, vector array<long>").repartition(3)  # two rows repeat
    found = top_scores.top_scores(vectors.where("vec_id % 50 = 0 OR vec_id < 6"), vectors, k=6, query_rows=8, candidate_rows=128).collect()
    queries = [i for i in range(700) if i % 50 == 0 or i < 6]
    for i in queries:
        score = x @ x[i]
        best = [j for j in np.lexsort((np.arange(700), -score)) if j != i][:6]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == i)
        assert own == [(n + 1, j, score[j]) for n, j in enumerate(best)]
    assert {r.query_id for r in found} == set(queries)
    assert top_scores.top_scores(vectors.where("false"), vectors.where("false"), k=3).count() == 0


def test_components_in_steps(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, None)], "vec_id long, embedding array<float>")
    assert {r.vec_id: r.vector for r in top_scores.in_steps(rows, 256).collect()} == {1: [128, -1], 2: None, 3: None}


@pytest.mark.parametrize("length", [64, 768, 1536])
def test_near_duplicates_of_long_vectors(spark, length):
    x = RNG.standard_normal((1200, length))
    x = np.concatenate([x, x[:300] + 0.25 * RNG.standard_normal((300, length)), x[:300] + 0.25 * RNG.standard_normal((300, length))])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    top = vector_dedup.top_splits(unit, 300, np.random.default_rng(1), spill=0.24)
    assert (top.below[:3] > 0).all()  # split, and both halves again
    linked = unit @ unit.T >= 0.93
    rows = vector_dedup.near_duplicates(spark, table(spark, x.tolist()), leaf_size=150, group_rows=600).toPandas().set_index("vec_id").sort_index()
    assert (rows.n_links <= linked.sum(1) - 1).all() and rows.n_links.sum() >= 0.98 * (linked.sum() - len(x)) > 0
