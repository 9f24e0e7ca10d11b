"""Approximate nearest neighbours by cosine, through a hierarchical k-means tree.

Equal vectors are searched once, however many rows hold them. The tree is
fitted on a sample of bounded size; every vector is then put into its leaf. A
query visits leaves best bin first: a priority queue holds the branches not yet
followed, nearest centre on top. How many leaves each query visits is found by
calibration: for some queries the true neighbours are searched among all
vectors, and visits widen until they find the wanted share of them.

Leaves are cut into parts of bounded size, so a leaf that holds a large share
of all vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.storage import saved

#: Vectors on which the tree is fitted, and queries on which recall is calibrated.
FIT_SAMPLE, CALIBRATION_SAMPLE = 16_384, 400
#: Children of a node and levels below the root. More levels suit more than some hundred million vectors.
BRANCHES, LEVELS = 8, 2
#: Vectors and queries that one comparison takes at most, on average.
PART_VECTORS, PART_QUERIES = 2_048, 512
#: Scores that differ by less may change places when they are computed again.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Tree:
    """Centres of all nodes besides the root, level by level, each of unit length.

    ``below[i]`` lists the children of node ``i``, ``top`` those of the root. A
    node without children is a leaf.
    """

    centres: np.ndarray
    below: tuple[tuple[int, ...], ...]
    top: tuple[int, ...]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the first that a search for it visits."""
        return np.array([next(self.visits(near)) for near in (vectors @ self.centres.T).tolist()], dtype=np.int64)

    def visits(self, nearness: list[float]) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search, from a query's nearness to every centre."""
        queue = [(-nearness[i], i) for i in self.top]
        heapq.heapify(queue)
        while queue:
            _, node = heapq.heappop(queue)
            if not self.below[node]:
                yield node
            for i in self.below[node]:
                heapq.heappush(queue, (-nearness[i], i))


def directions(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` as doubles of unit length; scaling by a power of two first keeps tiny and huge ones exact."""
    wide = vectors.astype(np.float64)
    wide = np.ldexp(wide, -np.frexp(np.abs(wide).max(axis=1, keepdims=True, initial=0.0))[1])
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def cosines(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of one unit vector with each of ``others``, the same wherever a vector stands among them."""
    return np.clip((others * vector).sum(axis=1), -1.0, 1.0)


def _k_means(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """At most ``k`` centres of unit length and the centre of each vector."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in used])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centres[used])
    return centres, (vectors @ centres.T).argmax(axis=1)


def fit_tree(vectors: np.ndarray, branches: int = BRANCHES, levels: int = LEVELS) -> Tree:
    """A k-means tree over unit vectors; nodes with few vectors become leaves early."""
    centres: list[np.ndarray] = []
    below: list[tuple[int, ...]] = []

    def split(part: np.ndarray, level: int) -> tuple[int, ...]:
        if level == levels or (level > 0 and len(part) < 4 * branches):
            return ()
        found, nearest = _k_means(part, branches)
        numbers = tuple(range(len(centres), len(centres) + len(found)))
        centres.extend(found)
        below.extend(() for _ in found)
        for i, number in enumerate(numbers):
            below[number] = split(part[nearest == i], level + 1)
        return numbers

    top = split(vectors, 0)
    return Tree(np.array(centres), tuple(below), top)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.asarray(column.flatten())
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _best(near: np.ndarray, query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` nearest, ties to the smaller id; ``near`` holds rough scores."""
    last = np.partition(near, len(near) - k)[len(near) - k] if len(near) > k else -np.inf
    at = np.flatnonzero(near >= last - ROUNDING)
    scores = cosines(query, vectors[at])
    order = np.lexsort((ids[at], -scores))[:k]
    return at[order], scores[order]


FOUND = "q1 long, q2 long, d1 long, d2 long, first_id long, score double"


def _found(q1: list, q2: list, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row per query and neighbour; ``parts`` has the neighbours of each query."""
    sizes = [len(p[0]) for p in parts]
    columns = [np.repeat(np.array(q, dtype=np.int64), sizes) for q in (q1, q2)]
    columns += [np.concatenate([np.zeros(0, t), *(p[i] for p in parts)]) for i, t in enumerate((np.int64,) * 3 + (np.float64,))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["q1", "q2", "d1", "d2", "first_id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest distinct vectors of every query."""
    nearest = Window.partitionBy("q1", "q2").orderBy(F.desc("score"), "first_id")
    return found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k).drop("place")


def _true_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` for each of a few ``queries``."""
    asked = directions(_matrix(queries["vector"]))
    q1, q2 = queries["d1"].to_pylist(), queries["d2"].to_pylist()
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                d1, d2, ids = (batch.column(i).to_numpy() for i in range(3))
                unit = directions(_matrix(batch.column(3)))
                parts = []
                for query in shared.value:
                    at, scores = _best(unit @ query, query, unit, ids, k)
                    parts.append((d1[at], d2[at], ids[at], scores))
                yield _found(q1, q2, parts)

    return _top(vectors.select("d1", "d2", "vec_id", "vector").mapInArrow(search, FOUND), k)


def visits_for_recall(tree: Tree, placed: DataFrame, asked: DataFrame, k: int, recall: float, sample: int = CALIBRATION_SAMPLE) -> int:
    """How many leaves a query has to visit to find the share ``recall`` of its ``k`` nearest vectors.

    ``placed`` holds all vectors with their leaves; a sample of ``asked`` is searched in full.
    """
    queries = asked.orderBy(F.xxhash64("d1", "d2"), "d1", "d2").limit(sample).toArrow()
    if len(queries) == 0:
        return 1
    others = _true_neighbours(placed, queries, k).where("q1 != d1 OR q2 != d2")
    true = others.join(placed.select("d1", "d2", "leaf"), ["d1", "d2"]).select("q1", "q2", "leaf").toArrow()
    nearness = (directions(_matrix(queries["vector"])) @ tree.centres.T).tolist()
    names = zip(queries["d1"].to_pylist(), queries["d2"].to_pylist(), strict=True)
    visit = {name: {leaf: i for i, leaf in enumerate(tree.visits(near))} for name, near in zip(names, nearness, strict=True)}
    needed = sorted(visit[q1, q2][leaf] + 1 for q1, q2, leaf in zip(*(true[c].to_pylist() for c in ("q1", "q2", "leaf")), strict=True))
    return needed[int(np.ceil(recall * len(needed))) - 1] if needed else 1


def _compared(placed: DataFrame, visited: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query within the leaves it visits."""

    def parts(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / most).alias(name))

    # One row per leaf: as many as the tree has, so a broadcast is safe at any size.
    cuts = saved(parts(placed, PART_VECTORS, "parts").join(parts(visited, PART_QUERIES, "turns"), "leaf"), "leaf_parts")
    stored = (
        placed.join(F.broadcast(cuts), "leaf")
        .groupBy("leaf", F.pmod(F.xxhash64("d1", "d2"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("d1", "d2", "vec_id", "vector")).alias("vectors"))
    )
    asked = (
        visited.join(F.broadcast(cuts), "leaf")
        .groupBy("leaf", "parts", F.pmod(F.xxhash64("d1", "d2"), "turns").alias("turn"))
        .agg(F.collect_list(F.struct("d1", "d2", "vector")).alias("queries"))
        .select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "queries")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vectors, queries in zip(batch.column(0), batch.column(1), strict=True):
                d1, d2, ids, unit = vectors.values.flatten()
                d1, d2, ids, unit = np.asarray(d1), np.asarray(d2), np.asarray(ids), directions(_matrix(unit))
                q1, q2, asking = queries.values.flatten()
                asking = directions(_matrix(asking))
                found = []
                for query, near in zip(asking, asking @ unit.T, strict=True):
                    at, scores = _best(near, query, unit, ids, k)
                    found.append((d1[at], d2[at], ids[at], scores))
                yield _found(q1.to_pylist(), q2.to_pylist(), found)

    return _top(stored.join(asked, ["leaf", "part"]).select("vectors", "queries").mapInArrow(compare, FOUND), k)


def nearest_vectors(
    rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", recall: float = 0.96
) -> DataFrame:
    """For every query row its ``k`` nearest other rows: ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine.

    ``is_query`` marks the rows that ask; candidates are all rows. Equal scores
    go to the smaller id. ``recall`` is the share of true neighbours that the
    calibration asks for. Vectors that are null, zero, or hold null or infinite
    values take no part, nor do rows without an id or vectors of another length
    than most. Of rows with the same id one counts, the one with the smallest
    digest. Other columns are not read. An empty table gives no rows.
    """
    given = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    given = given.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    given = given.withColumns({"d1": F.xxhash64("vector"), "d2": F.xxhash64(F.lit(1), "vector")})
    ids = given.groupBy("vec_id").agg(F.min(F.struct("d1", "d2")).alias("of"), F.max("asks").alias("asks"))
    ids = saved(ids.select("vec_id", "of.*", "asks"), "vector_ids")
    # Equal vectors meet before the shuffle; both sides are dealt by digest.
    named = ids.groupBy("d1", "d2").agg(F.min("vec_id").alias("vec_id"))
    distinct = given.groupBy("d1", "d2").agg(F.first("vector").alias("vector")).join(named, ["d1", "d2"])
    distinct = saved(distinct.select("d1", "d2", "vec_id", "vector"), "distinct_vectors")
    result = "query_id long, rank int, vec_id long, score double"
    lengths = distinct.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], result)
    distinct = distinct.where(F.size("vector") == lengths["n"])

    sample = distinct.orderBy(F.xxhash64("d2", "d1"), "d1", "d2").limit(FIT_SAMPLE).select("vector").toArrow()
    tree = fit_tree(directions(_matrix(sample["vector"])))
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared.value.leaves_of(directions(_matrix(batch.column("vector")))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], [*batch.schema.names, "leaf"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema) + ", leaf long"
    placed = saved(distinct.mapInArrow(place, schema), "placed_vectors")
    asked = placed.join(ids.where("asks").select("d1", "d2").distinct(), ["d1", "d2"], "left_semi")
    asked = saved(asked.select("d1", "d2", "vector"), "query_vectors")
    # A row may be its own nearest, so one neighbour more is searched.
    visits = visits_for_recall(tree, placed, asked, k + 1, recall)

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearness = (directions(_matrix(batch.column("vector"))) @ shared.value.centres.T).tolist()
                leaves = [[leaf for leaf, _ in zip(shared.value.visits(near), range(visits), strict=False)] for near in nearness]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema) + ", leaves array<long>"
    visited = asked.mapInArrow(traverse, schema).select("d1", "d2", "vector", F.explode("leaves").alias("leaf"))
    near = _compared(placed, visited, k + 1)

    # Of equal vectors only the smallest ids can be among the nearest: k, and one more where a row finds itself.
    smallest = Window.partitionBy("d1", "d2").orderBy("vec_id")
    named = ids.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1).select("d1", "d2", "vec_id")
    lists = (
        near.join(named, ["d1", "d2"])
        .groupBy(F.col("q1").alias("d1"), F.col("q2").alias("d2"))
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near"))
    )
    own = ids.where("asks").select(F.col("vec_id").alias("query_id"), "d1", "d2").join(lists, ["d1", "d2"])
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score")
    )
