"""Per-asset statistics over the research panel: OLS fit, correlations by
horizon and a Granger test.

All reduce the panel to per-asset moment sums with ordinary Spark aggregates
(partial aggregation, one small row per asset), so no asset's history passes
through Python. Only the Granger test solves its tiny normal equations in
pandas, over those one-row-per-asset moment sums.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.config import BAR_SECONDS


def _varies(column: Column) -> Column:
    """Whether a group has two different values. Merged partial variances of a
    constant can come out slightly above 0, so the variance can't tell."""
    return F.min(column) < F.max(column)


def sentiment_return_regression(panel: DataFrame) -> DataFrame:
    """Per asset: least squares of ``ret_1bar`` on ``sentiment_mean``.

    Uses rows with both values; assets with fewer than 3 rows or a constant
    sentiment are left out. ``r2`` is NULL when the return is constant.
    """
    x, y = F.col("sentiment_mean"), F.col("ret_1bar")
    data = panel.filter(x.isNotNull() & y.isNotNull())
    m = data.groupBy("asset").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"),
        _varies(x).alias("x_varies"), _varies(y).alias("y_varies"),
    )
    fit = m.filter((F.col("n") >= 3) & F.col("x_varies") & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    return fit.select(
        "asset", "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("y_varies") & (F.col("vy") > 0), F.lit(1.0) - (F.col("vy") - slope * F.col("cxy")) / F.col("vy")).alias("r2"),
    )


def sentiment_return_correlation(panel: DataFrame, horizons: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """Per asset and horizon k: Pearson correlation of a bar's mean sentiment
    with its forward k-bar return, over rows where both are present. One
    grouped aggregate; each horizon's pairs are counted separately. NULL when
    either side is constant."""
    aggs = []
    for k in horizons:
        r = F.col(f"ret_{k}bar")
        both = F.col("sentiment_mean").isNotNull() & r.isNotNull()
        x, y = F.when(both, F.col("sentiment_mean")), F.when(both, r)
        correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs += [
            F.count(F.when(both, 1)).alias(f"n_{k}"),
            F.when(_varies(x) & _varies(y), correlation).alias(f"corr_{k}"),
        ]
    wide = panel.groupBy("asset").agg(*aggs)
    stack = ", ".join(f"{k}, n_{k}, corr_{k}" for k in horizons)
    long = wide.selectExpr("asset", f"stack({len(horizons)}, {stack}) AS (horizon, n, correlation)")
    return long.select(
        "asset", F.col("horizon").cast("int").alias("horizon"), F.col("n").cast("long").alias("n"),
        F.when(F.col("n") >= 3, F.col("correlation")).alias("correlation"),
    )


# ── Granger causality ──────────────────────────────────────────────────────


def _lag_at(col: str, k: int, w) -> Column:
    """``col`` at exactly k bars earlier in time (NULL if that bar is absent)."""
    return F.max(col).over(w.rangeBetween(-k * BAR_SECONDS, -k * BAR_SECONDS))


def granger_design(panel: DataFrame, lags: int) -> tuple[DataFrame, list[str], list[str]]:
    """Rows (asset, y, ylag_i, slag_i) with y the next return and regressors
    the ``lags`` previous next-returns and the ``lags`` latest sentiment means
    (sentiment of bar t is known when bar t closes, before ``ret_1bar``)."""
    w = Window.partitionBy("asset").orderBy("ts_open")
    ylags = [f"ylag_{i}" for i in range(1, lags + 1)]
    slags = [f"slag_{i}" for i in range(1, lags + 1)]
    cols = {f"ylag_{i}": _lag_at("ret_1bar", i, w) for i in range(1, lags + 1)}
    cols.update({"slag_1": F.col("sentiment_mean")})
    cols.update({f"slag_{i}": _lag_at("sentiment_mean", i - 1, w) for i in range(2, lags + 1)})
    rows = panel.withColumns(cols).withColumn("y", F.col("ret_1bar"))
    needed = ["y", *ylags, *slags]
    for c in needed:
        rows = rows.filter(F.col(c).isNotNull())
    return rows.select("asset", *needed), ylags, slags


def _moments(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per asset: n and the sums of every product of [1, regressors..., y]."""
    aggs = [F.count(F.lit(1)).alias("n"), _varies(F.col("slag_1")).alias("varies")]
    terms = ["one", *names]
    with_one = rows.withColumn("one", F.lit(1.0))
    for i, a in enumerate(terms):
        for b in terms[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"m__{a}__{b}"))
    return with_one.groupBy("asset").agg(*aggs)


def f_test_p_value(f_stat: float, d1: int, d2: int) -> float:
    """Upper-tail probability of an F(d1, d2) statistic.

    With t = d2 / (d2 + d1 F) = sin(angle)^2, the tail is the integral of
    sin^(d2-1) cos^(d1-1) from 0 to the statistic's angle, which is smooth. Most
    of it lies close to the upper end, where the intervals get ever shorter.
    """
    if not np.isfinite(f_stat) or f_stat < 0:
        return float("nan")
    top = math.atan2(math.sqrt(d2), math.sqrt(d1 * f_stat))
    edges = top * np.append(1 - 0.5 ** np.arange(48), 1.0)
    nodes, weights = np.polynomial.legendre.leggauss(40)
    half = np.diff(edges)[:, None] / 2
    angle = edges[:-1, None] + half * (1 + nodes)
    scale = math.log(2) + math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2)
    density = np.exp(scale + (d2 - 1) * np.log(np.sin(angle)) + (d1 - 1) * np.log(np.maximum(np.cos(angle), 1e-300)))
    return float(min(1.0, (half * weights * density).sum()))


GRANGER_SCHEMA = (
    "asset string, n long, lags int, rss_restricted double, rss_unrestricted double, "
    "f_stat double, p_value double"
)


def _solve_rss(moments: pd.Series, regressors: list[str]) -> float:
    terms = ["one", *regressors]

    def m(a: str, b: str) -> float:
        key = f"m__{a}__{b}" if f"m__{a}__{b}" in moments.index else f"m__{b}__{a}"
        return float(moments[key])

    xtx = np.array([[m(a, b) for b in terms] for a in terms])
    xty = np.array([m(a, "y") for a in terms])
    beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return max(m("y", "y") - float(beta @ xty), 0.0)


def sentiment_granger_test(panel: DataFrame, lags: int = 1) -> DataFrame:
    """Per asset: does past mean sentiment improve the prediction of the next
    return beyond past returns? An F test of the restricted model (constant
    and ``lags`` past returns) against the unrestricted one (plus ``lags``
    sentiment means). Assets with too few rows for the test, or with a constant
    sentiment, are left out."""
    rows, ylags, slags = granger_design(panel, lags)
    moments = _moments(rows, [*ylags, *slags, "y"])
    k_u = 1 + len(ylags) + len(slags)

    def test(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                n = int(r["n"])
                if n <= k_u or not r["varies"]:
                    continue
                rss_r = _solve_rss(r, ylags)
                rss_u = _solve_rss(r, [*ylags, *slags])
                d1, d2 = lags, n - k_u
                f = ((rss_r - rss_u) / d1) / (rss_u / d2) if rss_u > 0 else float("nan")
                out.append((r["asset"], n, lags, rss_r, rss_u, f, f_test_p_value(f, d1, d2)))
            yield pd.DataFrame(out, columns=["asset", "n", "lags", "rss_restricted", "rss_unrestricted",
                                             "f_stat", "p_value"])

    return moments.mapInPandas(test, GRANGER_SCHEMA)
