"""The streamed panel equals the panel of the final tables, in any order of records and after stops."""

from __future__ import annotations

import pytest
from conftest import data_dir
from marketpanel.jobs import SNAPSHOT_NOW
from marketpanel.operators.sentiment import (
    latest_post_scores, scored_posts, sentiment_all_platforms, with_sentiment_velocity,
)
from marketpanel.sources import Tables
from marketpanel.streaming import panel


def test_a_late_bar_leaves_distant_days_alone(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    landed = {name: (f"{scratch}/{name}", "*.parquet") for name in ("bar_feed", "post_scores")}
    t.post_scores.limit(0).write.parquet(landed["post_scores"][0])
    one = t.bar_feed.where("exchange = 'binance' AND interval = '4h' AND size(bar) = 6").orderBy("arrival_seq").limit(1)
    one.write.parquet(landed["bar_feed"][0])
    panel.stream_panel(spark, t.bar_store, t.post_store, t.score_runs, landed, f"{scratch}/run", SNAPSHOT_NOW, "finbert")
    before, after = (panel.current_days(spark, f"{scratch}/run/panel", batch) for batch in (0, 1))
    changed = [day for day in after if after[day] != before.get(day)]
    assert 1 <= len(changed) <= 9 < len(before)
