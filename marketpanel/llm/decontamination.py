"""Benchmark passages in texts, also when their parts are reordered.

A text and a benchmark item that share a run of five words are compared by
greedy string tiling: the longest run of words that both hold and that no
earlier tile covers becomes a tile, again and again. The share of the item's
words under tiles is its coverage, which does not depend on the order in which
the text holds the parts. Runs are found by Karp-Rabin digests of five words;
equal digests at consecutive places make a longer run.

Case and ASCII punctuation are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.bit_filter import bit_filter, in_filter
from marketpanel.llm.storage import saved
from marketpanel.llm.tokens import text_blocks

#: Words of the shortest tile.
SEED_WORDS = 5
#: Share of an item's words that a text must hold to count as a leak.
MIN_COVERAGE = 0.6


def _runs(texts: DataFrame) -> DataFrame:
    """``item_id``, ``place`` and ``run`` of every run of five words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), plain=True):
                runs, bounds = block.shingles(SEED_WORDS)
                rows = np.repeat(np.arange(block.rows), np.diff(bounds))
                place = np.arange(len(runs)) - bounds[rows]
                words = block.counts[rows]
                ids = batch.column(0).take(pa.array(rows + block.first))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(place, pa.int64()), pa.array(runs.view(np.int64)), pa.array(words, pa.int64())],
                    ["item_id", "place", "run", "words"],
                )

    kind = texts.schema["item_id"].dataType.simpleString()
    return texts.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, place long, run long, words long")


def tile_words(places: np.ndarray, shortest: int = SEED_WORDS) -> int:
    """Words of the item that greedy tiling covers.

    ``places`` has one row (place in the item, place in the text) for each run
    of ``shortest`` words that both hold.
    """
    places = np.unique(places, axis=0)
    places = places[np.lexsort((places[:, 0], places[:, 1] - places[:, 0]))]
    breaks = np.flatnonzero((np.diff(places[:, 0]) != 1) | (np.diff(places[:, 1]) != 1)) + 1
    queue = []
    for part in np.split(places, breaks):
        queue.append((-(len(part) + shortest - 1), int(part[0, 0]), int(part[0, 1])))
    heapq.heapify(queue)
    item, text = set(), set()
    while queue:
        length, i, j = heapq.heappop(queue)
        free = [k for k in range(-length) if i + k not in item and j + k not in text]
        if len(free) == -length:
            item.update(range(i, i - length))
            text.update(range(j, j - length))
            continue
        # Earlier tiles cover part of the match; what they leave is tried again by its own length.
        start = 0
        for at in range(1, len(free) + 1):
            if at == len(free) or free[at] != free[at - 1] + 1:
                if at - start >= shortest:
                    heapq.heappush(queue, (-(at - start), i + free[start], j + free[start]))
                start = at
    return len(item)


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", least: float = MIN_COVERAGE) -> DataFrame:
    """``text_digest``, ``item_id`` and ``coverage`` of each leaked item.

    ``text_digest`` is ``xxhash64`` of a text in ``docs``, so equal texts share
    their rows and rows without an id need none. ``benchmark`` has ``item_id``
    and ``text``. Items and texts that are null or without words match nothing;
    an item of fewer than five words only matches a text of the same words.
    Items that share an id are judged as one.
    """
    runs = saved(_runs(benchmark), "benchmark_runs")
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(runs, "run"))

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), plain=True):
                found, bounds = block.shingles(SEED_WORDS)
                hits = np.flatnonzero(in_filter(shared.value, found))
                rows = np.searchsorted(bounds, hits, side="right") - 1
                digests = batch.column(0).take(pa.array(rows + block.first))
                yield pa.RecordBatch.from_arrays(
                    [digests, pa.array(hits - bounds[rows], pa.int64()), pa.array(found[hits].view(np.int64))],
                    ["text_digest", "at", "run"],
                )

    hits = docs.select(F.xxhash64(text), text).mapInArrow(seek, "text_digest long, at long, run long")
    pairs = (
        hits.join(runs, "run")
        .groupBy("text_digest", "item_id")
        .agg(F.max("words").alias("words"), F.collect_set(F.struct("place", "at")).alias("places"))
    )

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = [
                min(1.0, tile_words(np.column_stack([np.asarray(x) for x in places.values.flatten()])) / words.as_py())
                if words.as_py() >= SEED_WORDS
                else 1.0
                for words, places in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(covered, pa.float64())], ["text_digest", "item_id", "coverage"]
            )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return pairs.mapInArrow(tile, f"text_digest long, item_id {kind}, coverage double").where(F.col("coverage") >= least)
