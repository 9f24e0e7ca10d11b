"""Reusable column expressions and row-selection helpers (all built-in Spark)."""

from marketpanel.functions.numbers import (
    bar_open, epoch_seconds, log_ratio, plain_decimal, positive_log, round_half_up, utc_date,
)
from marketpanel.functions.ranking import first_per_key, newest_k, top_k
from marketpanel.functions.text import cut, keyword_assets, strip_white_space, tag_asset, tokens

__all__ = [
    "bar_open", "cut", "epoch_seconds", "first_per_key", "keyword_assets", "log_ratio", "newest_k",
    "plain_decimal", "positive_log", "round_half_up", "strip_white_space", "tag_asset",
    "tokens", "top_k", "utc_date",
]
