"""Learned word valences equal the exact solution of the fit."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import data_dir
from marketpanel import research
from marketpanel.operators import valences
from marketpanel.operators.sentiment import latest_post_scores
from marketpanel.operators.valences import learn_word_valences, word_sets
from marketpanel.sources import Tables


def exact(rows) -> dict[str, tuple[int, float]]:
    words = sorted({word for row in rows for word in row.words})
    holds = np.array([[word in row.words for word in words] for row in rows], float)
    centred, y = holds - holds.mean(0), np.array([row.y for row in rows])
    valences = np.linalg.solve(centred.T @ centred + np.eye(len(words)), centred.T @ (y - y.mean()))
    return dict(zip(words, zip(holds.sum(0), valences, strict=True), strict=True))


def check(found, rows) -> None:
    expected = exact(rows)
    assert {row.word for row in found} == set(expected) and len(found) == len(expected)
    for row in found:
        posts, valence = expected[row.word]
        assert row.posts == posts and row.valence == pytest.approx(valence, abs=1e-6)


def test_valences_of_stored_posts(spark):
    t = Tables(spark, data_dir("odd"))
    rows = word_sets(t.post_store, latest_post_scores(t.post_scores, t.score_runs), "finbert").collect()
    check(research.learn_word_valences(spark, data_dir("odd")).collect(), rows)


def test_valences_do_not_depend_on_how_many_words_are_solved_at_once(spark):
    dice = random.Random(3)
    posts = [("made-up", str(i), dice.uniform(-1, 1), dice.sample("abcdefgh", dice.randint(0, 5))) for i in range(40)]
    table = spark.createDataFrame(posts, "platform string, post_id string, y double, words array<string>")
    check(learn_word_valences(table, frequent_words=3).collect(), table.collect())
    assert learn_word_valences(table.limit(0)).collect() == []


def test_steps_do_not_grow_with_the_number_of_posts(spark, monkeypatch):
    monkeypatch.setattr(valences, "MAX_STEPS", 4)
    dice = random.Random(5)
    # Made-up posts with made-up words.
    posts = [("made-up", str(i), dice.uniform(-1, 1), dice.sample([f"w{k}" for k in range(40)], 6)) for i in range(15_000)]
    table = spark.createDataFrame(posts, "platform string, post_id string, y double, words array<string>")
    check(learn_word_valences(table).collect(), table.collect())
