"""Scoring posts with a caller-supplied batch model, in Arrow batches.

The model is built once per task by a factory (so heavy weights load once per
executor process, not per row) and called on whole Arrow batches of texts. It
returns three class probabilities per text: negative, neutral, positive. A
batch that raises is retried row by row, and a row whose call fails or whose
output is not a probability triple gets NULL scores. ``compound`` is
positive minus negative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import tokens

SCORE_SCHEMA = (
    "platform string, post_id string, run_id string, score_positive double, "
    "score_negative double, score_neutral double, compound double, scored_at long"
)


class BatchModel(Protocol):
    def predict_proba(self, inputs: Sequence[Any]) -> np.ndarray:
        """An (n, 3) array of [negative, neutral, positive] probabilities."""


def _valid(p: np.ndarray) -> np.ndarray:
    ok = np.isfinite(p).all(axis=1) & (p >= 0).all(axis=1) & (p <= 1).all(axis=1)
    return ok & (np.abs(p.sum(axis=1) - 1.0) < 1e-6)


def _predict(model: BatchModel, inputs: list) -> np.ndarray:
    out = np.full((len(inputs), 3), np.nan)
    try:
        p = np.asarray(model.predict_proba(inputs), dtype=float)
        if p.shape == (len(inputs), 3):
            out = p
        else:
            raise ValueError("model returned a wrongly shaped batch")
    except Exception:
        for i, one in enumerate(inputs):
            try:
                row = np.asarray(model.predict_proba([one]), dtype=float)
                if row.shape == (1, 3):
                    out[i] = row[0]
            except Exception:
                continue
    out[~_valid(out)] = np.nan
    return out


def score_with_model(
    posts: DataFrame, model_factory: Callable[[], BatchModel], run_id: str, now: int, column: str = "text_body"
) -> DataFrame:
    """Score ``posts`` (platform, post_id and the model's input ``column``), one row each."""
    given = F.coalesce(column, F.lit("")) if dict(posts.dtypes)[column] == "string" else F.col(column)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            p = _predict(model, pdf["given"].tolist())
            neg, neu, pos = p[:, 0], p[:, 1], p[:, 2]
            yield pd.DataFrame({
                "platform": pdf["platform"], "post_id": pdf["post_id"], "run_id": run_id,
                "score_positive": pos, "score_negative": neg, "score_neutral": neu,
                "compound": pos - neg, "scored_at": now,
            })

    return posts.select("platform", "post_id", given.alias("given")).mapInPandas(score, SCORE_SCHEMA)


def with_valence_sums(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Post keys with ``valences``: the summed size of the negative and of the positive valences in the text.

    Words meet the lexicon in a join, so it may have any size.
    """
    words = posts.select("platform", "post_id", F.explode_outer(tokens(F.lower("text_body"))).alias("word"))
    v = F.coalesce("valence", F.lit(0.0))
    return words.join(lexicon.select("word", "valence"), "word", "left").groupBy("platform", "post_id").agg(
        F.array(F.sum(F.greatest(-v, F.lit(0.0))), F.sum(F.greatest(v, F.lit(0.0)))).alias("valences")
    )


class ValenceSoftmaxModel:
    """A small stand-in model: softmax over (negative valences, 1, positive
    valences) of a text. Useful to exercise the scoring path without model
    weights; real deployments pass their own factory."""

    def predict_proba(self, inputs: Sequence[Sequence[float]]) -> np.ndarray:
        negative, positive = np.asarray([list(x) for x in inputs], dtype=float).reshape(-1, 2).T
        z = np.stack([negative, np.ones(len(negative)), positive], axis=1)
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


__all__ = ["BatchModel", "ValenceSoftmaxModel", "score_with_model", "with_valence_sums"]
