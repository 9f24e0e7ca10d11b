"""Streams equal their batch counterparts, whatever the micro-batch split,
across a stop and restart, and when a micro-batch runs twice."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from conftest import data_dir
from marketpanel.operators import sentiment as S
from marketpanel.sources import Tables
from marketpanel.streaming import bars
from marketpanel.streaming.sentiment import stream_sentiment

SF = "sf0.01"


def split_table(src: str, out_dir: str, name: str, parts: int, order: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` files in ``out_dir``, in ``order``, with
    increasing modification times so the file source reads them in turn."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by(order)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _collect(df):
    return df.collect(), df.columns


def test_sentiment_stream_ignores_older_scores_arriving_late(spark, scratch):
    t = Tables(spark, data_dir(SF))
    landed = os.path.join(scratch, "landed")
    # Newest scores first, so older scores of the same post arrive later.
    table = pq.read_table(f"{data_dir(SF)}/post_scores.parquet").sort_by([("scored_at", "descending")])
    os.makedirs(os.path.join(scratch, "all"))
    src = os.path.join(scratch, "all", "scores.parquet")
    pq.write_table(table, src)
    paths = split_table(src, os.path.join(scratch, "parts"), "scores", 4)
    os.makedirs(landed)
    for p in paths:
        os.link(p, os.path.join(landed, os.path.basename(p)))
    result = stream_sentiment(
        spark, t.post_store, t.score_runs, landed, f"{scratch}/state", f"{scratch}/bars", f"{scratch}/ckpt",
        file_pattern="scores-*", max_files_per_trigger=1,
    )
    latest = S.latest_post_scores(t.post_scores, t.score_runs)
    expected = S.sentiment_bars(S.scored_posts(t.post_store, latest), None).select(*result.columns)
    got, cols = _collect(result)
    assert_same_rows(got, cols, expected.columns, expected.collect(), "sentiment stream")


def _reversed(name: str, folder: str) -> None:
    """Land ``name`` as five files, the records that arrived last first."""
    table = pq.read_table(f"{data_dir(SF)}/{name}.parquet").sort_by([("arrival_seq", "descending")])
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}-sorted.parquet")
    split_table(f"{folder}-sorted.parquet", folder, name, 5)
