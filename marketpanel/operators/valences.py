"""Word valences learned from posts that a model has scored.

A post's score is fitted by a constant plus the valences of its distinct words,
with the sum of squared valences as penalty. Preconditioned conjugate gradients
solve the normal equations. Posts are packed into blocks, each with the list of
its words, so one step sends every block one number per word of it and gets one
back: a word that most posts use costs one row per block, not one per post.

The words that most posts use hold up convergence. Tasks count in how many posts
any two of them meet, and the driver inverts their part of the equations, whose
size is bounded. With no other words, a step or two settle any number of posts.
The bound sets the number of steps only, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import tokens
from marketpanel.sources import new_location

#: Words whose part of the equations the driver inverts.
FREQUENT_WORDS = 4096
#: Valences are wrong by no more than the length of the residual, as the penalty adds one to every eigenvalue.
TOLERANCE = 1e-7
MAX_STEPS = 2000

BLOCKS = "block long, words array<string>, places array<int>, ends array<int>"


def word_sets(posts: DataFrame, latest: DataFrame, model_name: str) -> DataFrame:
    """Posts scored by ``model_name``, with their distinct lower-case words and their score ``y``."""
    scores = latest.where(F.col("model_name") == model_name).select("platform", "post_id", F.col("compound").alias("y"))
    words = F.array_distinct(tokens(F.lower("text_body")))
    return posts.join(scores, ["platform", "post_id"]).select("platform", "post_id", "y", words.alias("words"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        lists = batch.column(0)
        coded = lists.flatten().dictionary_encode()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int32)
        row = {"block": [block], "words": [coded.dictionary.to_pylist()], "places": [coded.indices.to_numpy()], "ends": [ends]}
        kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row.values(), kinds, strict=True)], list(row))
        block += 1


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, the sum over its posts of each word's presence times the post's sum of ``p``."""
    for batch in batches:
        products = []
        for row in range(batch.num_rows):
            places, ends, at, p = (batch.column(c)[row].values.to_numpy() for c in ("places", "ends", "at", "p"))
            values = np.zeros(len(p))
            values[at] = p
            post = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            sums = np.bincount(post, values[places], minlength=len(ends))
            products.append(np.bincount(places, sums[post], minlength=len(p)))
        columns = [batch.column("words"), pa.array(products, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["words", "products"])


def _posts_together(blocks: DataFrame, words: list[str]) -> np.ndarray:
    """For any two of ``words``, the number of posts that hold both; for a word with itself, those that hold it."""
    size = len(words)
    shared = blocks.sparkSession.sparkContext.broadcast({word: i for i, word in enumerate(words)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, together = shared.value, np.zeros(size * size, np.int32)
        for batch in batches:
            for row in range(batch.num_rows):
                places, ends = (batch.column(c)[row].values.to_numpy() for c in ("places", "ends"))
                word = np.array([known.get(w, -1) for w in batch.column("words")[row].as_py()], np.int64)[places]
                post = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[word >= 0]
                word = word[word >= 0]
                end = np.cumsum(np.bincount(post, minlength=len(ends)))[post]
                # Every word with itself, then with the next one of its post, with the second next, and so on.
                at, step = np.arange(len(word)), 0
                while len(at := at[at + step < end[at]]):
                    x, y = word[at], word[at + step]
                    np.add.at(together, np.minimum(x, y) * size + np.maximum(x, y), 1)
                    step += 1
        for place, counts in enumerate(together.reshape(size, size)):
            if counts[place]:
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([counts[place:]])], ["place", "counts"])

    def total(rows: pa.Table) -> pa.Table:
        counts = np.sum([c.values.to_numpy() for c in rows.column("counts")], axis=0, dtype=np.int64)
        return pa.table({"place": rows.column("place")[:1], "counts": pa.array([counts])})

    counted = blocks.select("words", "places", "ends").mapInArrow(count, "place int, counts array<int>")
    summed = counted.groupBy("place").applyInArrow(total, "place int, counts array<long>").toArrow()
    together = np.zeros((size, size))
    for place, counts in zip(summed.column("place").to_pylist(), summed.column("counts"), strict=True):
        together[place, place:] = together[place:, place] = counts.values.to_numpy()
    return together


def _frequent_inverse(blocks: DataFrame, words: list[str], n: int) -> np.ndarray:
    """The inverse of the equations of ``words`` over all ``n`` posts."""
    equations = _posts_together(blocks, words)
    alone = equations.diagonal().copy()
    equations -= np.outer(alone, alone / n)
    equations[np.diag_indices(len(words))] += 1
    return np.linalg.inv(equations)


def learn_word_valences(posts: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``word``, ``posts`` (how many hold it) and ``valence``, learned from ``posts`` as :func:`word_sets` gives them."""
    spark = posts.sparkSession
    root = new_location(spark, "word_valences")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    posts = saved(posts, "posts")
    n, mean = posts.agg(F.count("*"), F.avg("y")).first()
    blocks = saved(posts.select("words").mapInArrow(_pack, BLOCKS), "blocks")
    members = blocks.select("block", F.posexplode("words").alias("at", "word"))

    counts = posts.select("y", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("posts"), F.sum("y").alias("r"))
    counts = saved(counts.withColumn("r", F.col("r") - F.col("posts") * F.lit(mean)), "counts")
    words = [row.word for row in counts.orderBy(F.desc("posts"), "word").limit(frequent_words).select("word").collect()]
    if not words:
        return counts.select("word", "posts", F.lit(0.0).alias("valence"))
    inverse = _frequent_inverse(blocks, words, n)
    places = spark.createDataFrame(list(zip(words, range(len(words)), strict=True)), "word string, place int")
    own = F.col("posts") * (1 - F.col("posts") / n) + 1
    zero = F.lit(0.0)
    state = saved(counts.join(F.broadcast(places), "word", "left").select("word", "posts", "place", zero.alias("v"), "r", zero.alias("p")), "start")

    before = None
    for step in range(MAX_STEPS):
        rare = F.when(F.col("place").isNull(), F.col("r") * F.col("r") / own)
        length, across = state.agg(F.sqrt(F.sum(F.col("r") * F.col("r"))), F.coalesce(F.sum(rare), zero)).first()
        if length <= TOLERANCE:
            return state.select("word", "posts", F.col("v").alias("valence"))
        residual = np.zeros(len(words))
        for place, r in state.where("place IS NOT NULL").select("place", "r").collect():
            residual[place] = r
        solved = inverse @ residual
        across += float(residual @ solved)
        turn = across / before if before else 0.0
        before = across

        steps = spark.createDataFrame(list(enumerate(solved.tolist())), "place int, z double")
        direction = F.coalesce("z", F.col("r") / own) + F.col("p") * turn
        state = saved(state.join(F.broadcast(steps), "place", "left").select("word", "posts", "place", "v", "r", direction.alias("p")), f"direction-{step}")
        shift = state.agg(F.sum(F.col("p") * F.col("posts"))).first()[0] / n
        values = members.join(state.select("word", "p"), "word").groupBy("block").agg(F.collect_list(F.struct("at", "p")).alias("values"))
        whole = blocks.join(values, "block").select("words", "places", "ends", F.col("values.at").alias("at"), F.col("values.p").alias("p"))
        products = (
            whole.mapInArrow(_multiply, "words array<string>, products array<double>")
            .select(F.explode(F.arrays_zip("words", "products")).alias("of"))
            .groupBy(F.col("of.words").alias("word")).agg(F.sum("of.products").alias("q"))
        )
        q = F.col("q") - F.col("posts") * shift + F.col("p")
        state = saved(state.join(products, "word").withColumn("q", q), f"product-{step}")
        size = before / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.select("word", "posts", "place", (F.col("v") + F.col("p") * size).alias("v"), (F.col("r") - F.col("q") * size).alias("r"), "p")
    raise ArithmeticError(f"word valences did not settle in {MAX_STEPS} steps")
