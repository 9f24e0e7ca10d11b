"""Statistics against brute-force numpy, the approximate median's rank bound,
and failure handling of model scoring. Panels and texts here are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marketpanel.functions.median import group_median
from marketpanel.operators import sentiment as S
from marketpanel.operators.model_scoring import score_with_model
from marketpanel.operators.stats import (
    f_test_p_value, sentiment_granger_test, sentiment_return_correlation, sentiment_return_regression,
)
from marketpanel.sources import Tables

H4 = 14400


def _panel(spark, rows):
    return spark.createDataFrame(rows, "asset string, ts_open long, ret_1bar double, sentiment_mean double")


def test_regression_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    x = rng.normal(size=40)
    y = 0.3 * x + rng.normal(scale=0.5, size=40)
    rows += [("BTC", i * H4, float(y[i]), float(x[i])) for i in range(40)]
    rows += [("ETH", i * H4, float(v), 0.2) for i, v in enumerate(rng.normal(size=5))]
    rows += [("SOL", i * H4, float(v), float(i)) for i, v in enumerate(rng.normal(size=2))]
    got = {r.asset: r for r in sentiment_return_regression(_panel(spark, rows)).collect()}
    assert set(got) == {"BTC"}
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    assert got["BTC"].n == 40
    assert math.isclose(got["BTC"].slope, slope, rel_tol=1e-9)
    assert math.isclose(got["BTC"].intercept, intercept, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(got["BTC"].r2, r2, rel_tol=1e-9)


def test_f_tail_against_closed_forms():
    for f, d2 in ((0.5, 10), (3.0, 700), (40.0, 50), (0.001, 4), (7.0, 1)):
        assert math.isclose(f_test_p_value(f, 2, d2), (1 + 2 * f / d2) ** (-d2 / 2), rel_tol=1e-10)
    assert math.isclose(f_test_p_value(1.0, 1, 1), 0.5, rel_tol=1e-10)


def test_constant_sentiment_has_no_statistics(spark):
    schema = "asset string, ts_open long, sentiment_mean double, ret_1bar double, ret_3bar double, ret_6bar double, ret_12bar double"
    rows = [(a, i * H4, 0.123 if a == "BTC" else i * 0.1, *[float(i % 5)] * 4) for i in range(70) for a in ("BTC", "ETH")]
    panel = spark.createDataFrame(rows, schema).repartition(7)
    assert [r.asset for r in sentiment_return_regression(panel).collect()] == ["ETH"]
    assert [r.asset for r in sentiment_granger_test(panel).collect()] == ["ETH"]
    found = {(r.asset, r.horizon): r.correlation for r in sentiment_return_correlation(panel).collect()}
    assert found[("BTC", 1)] is None and found[("ETH", 1)] is not None


def test_median_with_and_without_shuffle_reuse(spark):
    schema = "g string, v double"
    rows = [("a", 0.0)] * 70 + [("a", float(i)) for i in range(1, 32)] + [(None, 1.0), (None, 4.0), ("b", None), ("c", -2.5)]
    data = spark.createDataFrame(rows, schema).repartition(5)
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert {r.g: r.median for r in group_median(data, ["g"], "v").collect()} == {"a": 0.0, None: 2.5, "c": -2.5}
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_granger_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n = 60
    ts = [i * H4 for i in range(n) if i not in (17, 33)]
    ret = {t: float(v) for t, v in zip(ts, rng.normal(size=len(ts)))}
    sent = {t: float(v) for t, v in zip(ts, rng.normal(size=len(ts)))}
    rows = [("BTC", t, ret[t], sent[t]) for t in ts]
    got = sentiment_granger_test(_panel(spark, rows), lags=1).collect()[0]

    design = [(ret[t], ret[t - H4], sent[t]) for t in ts if t - H4 in ret]
    y = np.array([d[0] for d in design])
    xr = np.column_stack([np.ones(len(y)), [d[1] for d in design]])
    xu = np.column_stack([xr, [d[2] for d in design]])

    def rss(x):
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        return float(((y - x @ beta) ** 2).sum())

    rss_r, rss_u = rss(xr), rss(xu)
    f = (rss_r - rss_u) / (rss_u / (len(y) - 3))
    assert got.n == len(y)
    assert math.isclose(got.rss_restricted, rss_r, rel_tol=1e-7)
    assert math.isclose(got.f_stat, f, rel_tol=1e-6)
    assert 0.0 <= got.p_value <= 1.0


def test_approximate_median_is_within_rank_bound(spark):
    t = Tables(spark, data_dir("sf0.1"))
    scored = S.scored_posts(t.post_store, S.latest_post_scores(t.post_scores, t.score_runs))
    approx = S.sentiment_bars(scored, None, S.approx_median(1000)).select(*S.SENTIMENT_KEY, "sentiment_median")
    values = scored.groupBy(*S.SENTIMENT_KEY).agg(F.sort_array(F.collect_list("compound")).alias("v"))
    for r in approx.join(values, S.SENTIMENT_KEY).collect():
        v, n = r.v, len(r.v)
        allowed = math.ceil(0.01 * n)
        middle = (n - 1) / 2
        ranks = [i for i, x in enumerate(v) if x == r.sentiment_median]
        assert ranks and min(abs(i - middle) for i in ranks) <= allowed + 0.5


def test_failed_rows_get_null_scores(spark):
    class Flaky:
        """A stand-in model: fails on texts containing 'boom', else fixed probabilities."""

        def predict_proba(self, texts):
            if any("boom" in t for t in texts):
                raise RuntimeError("model failure")
            return np.tile([0.2, 0.3, 0.5], (len(texts), 1))

    posts = spark.createDataFrame(
        [("reddit", "a", "fine text"), ("reddit", "b", "boom goes the model"), ("reddit", "c", None)],
        "platform string, post_id string, text_body string",
    )
    rows = {r.post_id: r for r in score_with_model(posts, Flaky, "run", 1).collect()}
    assert rows["b"].compound is None and rows["b"].score_positive is None
    assert rows["a"].compound == pytest.approx(0.3)
    assert rows["c"].score_neutral == pytest.approx(0.3)


def test_model_scoring_job_matches_the_model_run_locally(spark):
    from marketpanel import jobs
    from marketpanel.operators.model_scoring import ValenceSoftmaxModel

    d = data_dir("sf0.01")
    t = Tables(spark, d)
    got = {(r.platform, r.post_id): r for r in jobs.score_posts_with_model(spark, d).collect()}
    lexicon = {r.word: r.valence for r in t.valence_words.collect()}
    posts = S.unscored_posts(t.post_store, t.post_scores, t.score_runs, "lexicon-softmax").collect()
    assert len(got) == len(posts)
    found = [[lexicon.get(w, 0.0) for w in p.text_body.lower().split()] for p in posts]
    probs = ValenceSoftmaxModel().predict_proba([(-sum(v for v in f if v < 0), sum(v for v in f if v > 0)) for f in found])
    for p, (neg, neu, pos) in zip(posts, probs):
        r = got[(p.platform, p.post_id)]
        assert r.score_negative == pytest.approx(neg) and r.score_neutral == pytest.approx(neu)
        assert r.compound == pytest.approx(pos - neg)


def test_group_median_matches_spark_median_with_a_hot_group(spark):
    from marketpanel.functions.median import group_median

    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.integers(0, 50, size=20001)]
    rows += [("even", 1.0), ("even", 2.0), ("one", 5.0), ("nulls", None)]
    rows += [("wide", float(v)) for v in rng.random(999)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.median for r in group_median(df, ["g"], "v").collect()}
    expected = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert got == expected and got["even"] == 1.5 and "nulls" not in got
