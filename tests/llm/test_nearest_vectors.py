"""The vector search against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marketpanel.llm.nearest_vectors import fit_tree, nearest_vectors

ROWS = "vec_id long, embedding array<float>, score string"


def brute_force(rows, step: int, k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for i, vector in zip(ids, unit, strict=True):
        if i % step == 0:
            near = [(-round(float(c), 12), int(j)) for c, j in zip(unit @ vector, ids, strict=True) if j != i]
            out[int(i)] = [(j, -c) for c, j in sorted(near)[:k]]
    return out


def found(df) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list[tuple[int, float]]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_finds_most_neighbours_with_exact_scores(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16)) * 2
    rows = [(i, (centres[i % 12] + random.normal(size=16)).tolist()) for i in range(1500)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], ROWS)
    true, got = brute_force(rows, 10, 5), found(nearest_vectors(table, F.col("vec_id") % 10 == 0))
    assert got.keys() == true.keys()
    hits = sum(len({j for j, _ in true[i]} & {j for j, _ in got[i]}) for i in true)
    assert hits >= 0.9 * 5 * len(true)
    scores = {(i, j): s for i, v in brute_force(rows, 10, 1500).items() for j, s in v}
    assert all(abs(scores[i, j] - s) < 1e-9 for i, near in got.items() for j, s in near)


def test_copies_ties_and_unusable_vectors(spark):
    """A vector that a third of the rows share, scaled copies, repeated rows and vectors that can't be compared."""
    same, other = [1.0, 2.0, 2.0], [2.0, -1.0, 0.5]
    rows = [(i, same) for i in range(40)] + [(100 + i, other) for i in range(3)] + [(200, [2.0, 4.0, 4.0])]
    odd = [(300, None), (310, [0.0, 0.0, 0.0]), (320, [1.0, None, 0.0]), (330, [1.0, float("nan"), 0.0]), (340, [1.0])]
    odd += [(350, [float("inf"), 0.0, 0.0]), (None, same), (None, None), (0, same), (100, other)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], ROWS)
    got = found(nearest_vectors(table, F.col("vec_id") % 10 == 0))
    assert set(got) == {0, 10, 20, 30, 100, 200}
    assert [j for j, _ in got[0]] == [1, 2, 3, 4, 5] and [j for j, _ in got[30]] == [0, 1, 2, 3, 4]
    assert [j for j, _ in got[200]] == [0, 1, 2, 3, 4] and [j for j, _ in got[100]][:2] == [101, 102]
    assert all(abs(s - 1) < 1e-12 for _, s in got[0] + got[200])


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.0, 1.0], "x")], ROWS)
    assert found(nearest_vectors(table, F.col("vec_id") == 0)) == {0: [(1, 0.0)]}
    assert nearest_vectors(table.where("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest_vectors(table.where("vec_id > 5"), F.lit(True)).count() == 0


def test_every_leaf_is_visited_once():
    vectors = np.random.default_rng(2).normal(size=(500, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = fit_tree(vectors, branches=4, levels=3)
    leaves = {i for i, children in enumerate(tree.below) if not children}
    for near in (vectors[:20] @ tree.centres.T).tolist():
        visited = list(tree.visits(near))
        assert len(visited) == len(leaves) and set(visited) == leaves
