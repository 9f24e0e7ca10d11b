"""Log-likelihood of whole texts under a unigram and a gated recurrent model.

Words are counted over all training texts. The recurrent model knows the most
frequent words; a rarer one is first predicted as some word with its ending,
then, within that kind, in proportion to its count. Words never seen in
training get the share that words seen once have, the usual estimate for new ones.

The model starts from a few texts that one task reads several times. Then every task
learns from its own share of all training texts, and the models are averaged
by the words they read. Tasks look up the ``FREQUENT`` commonest words in
memory; rarer ones meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm import gated_model as gated
from marketpanel.llm.storage import saved
from marketpanel.llm.tokens import TextBlock, text_blocks

#: Commonest words whose counts every task holds (16 bytes each).
FREQUENT = 400_000
#: About how many texts, picked by digest, make the model that all tasks start from, and how often they are read.
START_TEXTS, START_PASSES = 2000, 3
#: Texts that one task reads at a time; bounds its memory.
TEXTS_AT_ONCE = 10_000
RATE, LATER_RATE = 0.1, 0.03


@dataclass
class Vocabulary:
    """Digests of the commonest words in order, their counts and their token numbers."""

    digests: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray

    def __post_init__(self) -> None:
        # Where the digests with the same leading bits begin: about one digest to each such value.
        bits = max(1, len(self.digests).bit_length())
        self.shift = np.uint64(64 - bits)
        self.begins = np.searchsorted(self.digests, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word, and whether the vocabulary has it."""
        if len(self.digests) == 0:
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        last = len(self.digests) - 1
        at = np.minimum(self.begins[words >> self.shift], last)
        behind = np.flatnonzero(self.digests[at] < words)
        while len(behind):
            at[behind] = np.minimum(at[behind] + 1, last)
            behind = behind[(self.digests[at[behind]] < words[behind]) & (at[behind] < last)]
        return at, self.digests[at] == words

    def number(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token number, training count and kind of ending of every word; the count is 0 where unknown here."""
        kinds = (block.endings() % np.uint64(gated.ENDINGS)).astype(np.int64)
        at, known = self.find(block.digests)
        if not len(self.digests):
            return gated.WORDS + kinds, np.zeros(len(kinds), np.int64), kinds
        tokens = np.where(known & (self.tokens[at] > 0), self.tokens[at], gated.WORDS + kinds)
        return tokens, np.where(known, self.counts[at], 0), kinds


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (digest), ``kind`` (of its ending) and ``n`` over a table with one column of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [(b.digests, b.endings() % np.uint64(gated.ENDINGS)) for b in text_blocks(batch.column(0))]
            if not sum(len(d) for d, _ in blocks):
                continue
            digests = np.concatenate([d for d, _ in blocks])
            found, at, counts = np.unique(digests, return_index=True, return_counts=True)
            kinds = np.concatenate([k for _, k in blocks])[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(kinds.astype(np.int32)), pa.array(counts)], ["word", "kind", "n"]
            )

    return texts.mapInArrow(count, "word long, kind int, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow()
    words = top.column(0).to_numpy().astype(np.int64).view(np.uint64)
    numbers = np.arange(1, len(words) + 1)
    numbers[gated.WORDS - 1 :] = 0
    order = np.argsort(words)
    return Vocabulary(words[order], top.column(1).to_numpy()[order].astype(np.int64), numbers[order])


def _numbered(column: pa.Array, vocabulary: Vocabulary) -> list[np.ndarray]:
    """The token numbers of each text, its end included."""
    texts = []
    for block in text_blocks(column):
        tokens, _, _ = vocabulary.number(block)
        texts += [np.append(tokens[a:b], gated.END) for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
    return texts


def _trained(texts: DataFrame, vocabulary: Vocabulary, start: np.ndarray, rate: float, passes: int = 1) -> np.ndarray:
    """The average, by words read, of the models that the tasks make from ``start``."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, start))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        reader = gated.Reader(model.copy())
        memory, read = np.full(gated.SIZE, 1e-8, np.float32), 0
        for batch in batches:
            for top in range(0, batch.num_rows, TEXTS_AT_ONCE):
                numbered = _numbered(batch.column(0).slice(top, TEXTS_AT_ONCE), words)
                for _ in range(passes):
                    reader.learn(numbered, memory, rate)
                read += sum(map(len, numbered))
        if read:
            weights = pa.array([reader.flat * np.float64(read)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array([read], pa.int64()), weights], ["read", "weights"])

    summed = (
        texts.mapInArrow(learn, "read long, weights array<double>")
        .select("read", F.posexplode("weights"))
        .groupBy("pos")
        .agg((F.sum("col") / F.sum("read")).alias("weight"))
        .toArrow()
    )
    model = start.copy()
    model[summed.column(0).to_numpy()] = summed.column(1).to_numpy()
    return model


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with its scores under models learned from ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (unigram, add 0.1) and ``score`` (recurrent
    model), both as log10 of the chance of the whole text. ``training`` has one
    column of texts. Null texts count as empty: only their end is scored. With
    no training texts, both scores are still finite. Every row is kept, repeated
    ones too; columns with the names of the new ones are replaced.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "_row", "_rare")
    kept = [c for c in docs.columns if c != text and c not in added]
    column = training.columns[0]
    counts = saved(count_words(training), "word_counts")
    ends = training.count()
    kinds = {
        r["kind"]: r
        for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.sum((F.col("n") == 1).cast("long")).alias("once"), F.count("*").alias("words")).collect()
    }
    total = sum(r["n"] for r in kinds.values()) + ends
    distinct = sum(r["words"] for r in kinds.values()) + (ends > 0)
    base_total = np.log10(total + 0.1 * (distinct + 1))

    vocabulary = _vocabulary(counts)
    # Copies of a picked text count once, so that one text that fills the table isn't sent to the task over and over.
    first = training.where(F.pmod(F.xxhash64(column), F.lit(max(1, ends // START_TEXTS))) == 0).distinct().repartition(1)
    model = _trained(first, vocabulary, gated.new_model(), RATE, START_PASSES)
    model = _trained(training, vocabulary, model, LATER_RATE)

    # Of each kind, what the words with their own token leave: their number, and how many occur once.
    own = np.zeros(gated.ENDINGS)
    frequent = counts.orderBy(F.desc("n"), "word").limit(gated.WORDS - 1)
    for r in frequent.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        own[r["kind"]] = r["n"]
    rest = np.array([max(kinds[k]["n"] - own[k], 0) if k in kinds else 0 for k in range(gated.ENDINGS)], dtype=float)
    once = np.array([kinds[k]["once"] if k in kinds else 0 for k in range(gated.ENDINGS)], dtype=float)
    new = np.clip((once + 0.5) / (rest + 1.0), 1e-6, 0.99)
    log_new, log_seen = np.log10(new), np.log10(1 - new) - np.log10(np.maximum(rest, 1.0))

    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = shared.value
        reader = gated.Reader(weights)
        for whole in batches:
            for top in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(top, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *measure(batch.column(text), words, reader)], names)

    def measure(column: pa.Array, words: Vocabulary, reader: gated.Reader) -> list[pa.Array]:
        """Counts and scores as far as known here, and the words that need the full table."""
        texts, sizes, known, base, inner, rare, rare_kinds, rare_sizes = [], [], [], [], [], [], [], []
        for block in text_blocks(column):
            tokens, seen, kinds = words.number(block)
            rows = np.repeat(np.arange(block.rows), block.counts)
            found = seen > 0
            sizes.append(block.counts + 1)
            known.append(np.bincount(rows[found], minlength=block.rows) + (ends > 0))
            base.append(np.bincount(rows[found], np.log10(seen[found] + 0.1), block.rows))
            tail = found & (tokens >= gated.WORDS)
            inner.append(np.bincount(rows[tail], np.log10(seen[tail]) + log_seen[kinds[tail]], block.rows))
            rare.append(block.digests[~found])
            rare_kinds.append(kinds[~found])
            rare_sizes.append(np.bincount(rows[~found], minlength=block.rows))
            texts += [np.append(tokens[a:b], gated.END) for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
        sizes, known, base, inner = (np.concatenate(x) for x in (sizes, known, base, inner))
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(rare_sizes))]).astype(np.int32))
        pairs = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(rare).view(np.int64)), pa.array(np.concatenate(rare_kinds).astype(np.int32))], ["word", "kind"]
        )
        return [
            pa.array(sizes.astype(np.int64)),
            pa.array(known.astype(np.int64)),
            pa.array(base + np.log10(ends + 0.1) - sizes * base_total),
            pa.array(inner + reader.score(texts) / np.log(10)),
            pa.ListArray.from_arrays(offsets, pairs),
        ]

    names = [*kept, "n_tokens", "n_known", "base_score", "score", "_rare"]
    schema = (
        docs.select(*kept)
        .withColumns({"n_tokens": F.lit(0).cast("long"), "n_known": F.lit(0).cast("long"), "base_score": F.lit(0.0), "score": F.lit(0.0)})
        .withColumn("_rare", F.lit(None).cast("array<struct<word:long,kind:int>>"))
        .schema
    )
    read_once = docs.select(*kept, text).mapInArrow(read, schema).withColumn("_row", F.monotonically_increasing_id())
    scored = saved(read_once, "text_scores")

    def of_kind(values: np.ndarray) -> Column:
        return F.element_at(F.array(*(F.lit(float(v)) for v in values)), F.col("kind") + 1)

    seen = F.col("n").isNotNull()
    late = (
        scored.select("_row", F.inline("_rare"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("_row")
        .agg(
            F.count("n").alias("_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("_base"),
            F.sum(F.when(seen, F.log10("n") + of_kind(log_seen)).otherwise(of_kind(log_new))).alias("_inner"),
        )
    )

    def plus(column: str, more: str) -> Column:
        return F.col(column) + F.coalesce(more, F.lit(0))

    return scored.drop("_rare").join(late, "_row", "left").select(
        *kept,
        "n_tokens",
        plus("n_known", "_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "_base").alias("base_score"),
        plus("score", "_inner").alias("score"),
    )
