"""Document quality scores by kernel ridge regression on text statistics.

Each text is reduced to a few statistics. Random Fourier features turn them
into a vector whose dot products approximate a Gaussian kernel, so a ridge
regression on the vectors fits a smooth non-linear score. Its normal equations
are sums over rows: every task adds up its own part and Spark adds the parts.
An isotonic step function, fitted on labelled rows that the regression has not
seen, turns the scores into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_words", "word_length", "distinct_words", "repeated_next", "capitals", "digits", "symbols", "pipes", "sentence_marks",
    "shouts", "other_bytes", "distinct_lines", "line_length", "longest_word",
)
FEATURES = 192
#: Levels into which raw scores are sorted before the isotonic fit.
LEVELS = 1000

_SETS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~\\{}[]=+_", b"|", b".,;:?", b"!", bytes(range(128, 256)),
]


def statistics(text: str | None) -> list[float]:
    """The statistics of one text; all 0 for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(data)
    shares = [(size - len(data.translate(None, chars))) / size for chars in _SETS]
    lines = [line for line in data.split(b"\n") if line]
    return [
        np.log1p(n),
        min(sum(map(len, words)) / n, 40.0),
        len(set(words)) / n**0.9,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        *shares,
        len(set(lines)) / max(len(lines), 1),
        np.log1p(size / max(len(lines), 1)),
        np.log1p(max(map(len, words))),
    ]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with ``statistics``, an array of numbers; every row is kept."""
    kept = [c for c in docs.columns if c not in (text, "statistics")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([statistics(v.as_py()) for v in batch.column(text)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), rows], [*kept, "statistics"])

    schema = docs.select(*kept).withColumn("statistics", F.lit(None).cast("array<double>")).schema
    return docs.select(*kept, text).mapInArrow(measure, schema)


@dataclass
class QualityModel:
    """What scoring needs; a few thousand numbers whatever the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos((rows - self.mean) / self.scale @ self.waves + self.phases)
        return np.hstack([waves * np.sqrt(2 / self.waves.shape[1]), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(rows), self.levels, self.chances), 0.0, 1.0)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.zeros(0)


def fit(labelled: DataFrame, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learns from ``statistics``, ``label`` (0 or 1) and ``part`` (0 to 4).

    Rows of part 0 only calibrate, the others fit the regression. Rows with a
    null are left out. ``width`` is the kernel's in standard deviations. Without
    labelled rows every text scores 0.5. What reaches the driver is one matrix
    and ``LEVELS`` sums, however many rows there are.
    """
    n = len(STATISTICS)
    rows = labelled.select("statistics", F.col("label").cast("double").alias("label"), "part").dropna()
    moments = rows.select(F.posexplode("statistics"), "label").groupBy("pos").agg(F.avg("col"), F.stddev_pop("col"))
    found = {r[0]: (r[1], r[2]) for r in moments.collect()}
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array([found.get(i, (0, 0))[0] for i in range(n)]),
        scale=np.array([found.get(i, (0, 0))[1] or 1.0 for i in range(n)]),
        waves=rng.normal(0, 1 / width, (n, FEATURES)),
        phases=rng.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        levels=np.array([0.0, 1.0]),
        chances=np.array([0.5, 0.5]),
    )
    if not found:
        return model

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(np.stack(batch["statistics"]))
            total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"row": np.arange(FEATURES + 1), "terms": list(total)})

    summed = (
        rows.where("part != 0")
        .mapInPandas(equations, "row int, terms array<double>")
        .select("row", F.posexplode("terms"))
        .groupBy("row", "pos")
        .agg(F.sum("col"))
        .toPandas()
        .to_numpy()
    )
    system = np.zeros((FEATURES + 1, FEATURES + 2))
    system[summed[:, 0].astype(int), summed[:, 1].astype(int)] = summed[:, 2]
    size = max(system[-1, -2], 1.0)
    model.weights = np.linalg.solve(system[:, :-1] + ridge * size * np.eye(FEATURES + 1), system[:, -1])

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = model.raw(np.stack(batch["statistics"]))
            level = np.clip(np.round(raw * LEVELS / 2), -LEVELS // 2, LEVELS).astype(int)
            yield pd.DataFrame({"level": level, "label": batch["label"]})

    sums = (
        rows.where("part = 0")
        .mapInPandas(levels, "level int, label double")
        .groupBy("level")
        .agg(F.avg("label").alias("share"), F.count("*").alias("n"))
        .orderBy("level")
        .toPandas()
    )
    if len(sums):
        model.levels = sums["level"].to_numpy() * 2 / LEVELS
        model.chances = isotonic(sums["share"].to_numpy(), sums["n"].to_numpy())
    else:
        model.chances = np.array([0.0, 1.0])
    return model


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` without ``statistics`` but with ``score``, the chance of label 1; every row is kept."""
    kept = [c for c in measured.columns if c not in ("statistics", "score")]
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("statistics").to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
            scores = pa.array(shared.value.score(rows), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], [*kept, "score"])

    schema = measured.select(*kept).withColumn("score", F.lit(0.0)).schema
    return measured.select(*kept, "statistics").mapInArrow(rate, schema)
