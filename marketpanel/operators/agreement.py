"""How far sentiment models agree on the posts that both have scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.config import BEAR_THRESHOLD, BULL_THRESHOLD


def _class(compound: Column) -> Column:
    return F.when(compound >= BULL_THRESHOLD, 1).when(compound <= BEAR_THRESHOLD, -1).otherwise(0)


def model_agreement(latest: DataFrame) -> DataFrame:
    """Per pair of models: posts that both scored, mean difference, correlation and share put in the same class.

    ``latest`` has one score per post and model. Pairs are formed inside each
    post's few scores, so the scores are grouped once and never joined with
    themselves. The correlation is null if either model scores all posts alike.
    """
    scores = latest.groupBy("platform", "post_id").agg(F.sort_array(F.collect_list(F.struct("model_name", "compound"))).alias("scores"))
    pairs = F.flatten(
        F.transform(
            "scores",
            lambda a: F.transform(
                F.filter("scores", lambda b: b["model_name"] > a["model_name"]), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    paired = scores.select(F.explode(pairs).alias("pair")).select(
        F.col("pair.a.model_name").alias("model_a"), F.col("pair.b.model_name").alias("model_b"),
        F.col("pair.a.compound").alias("x"), F.col("pair.b.compound").alias("y"),
    )
    x, y = F.col("x"), F.col("y")
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return paired.groupBy("model_a", "model_b").agg(
        F.count("*").alias("posts"),
        F.avg(x - y).alias("mean_difference"),
        F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("correlation"),
        F.avg((_class(x) == _class(y)).cast("double")).alias("same_class"),
    )
