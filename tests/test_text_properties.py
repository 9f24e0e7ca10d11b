"""Tagging and keyword matching against plain Python implementations of the
same rules, on random texts built for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from marketpanel.config import ASSETS
from marketpanel.functions.text import WHITE_SPACE_CHARS, keyword_assets, strip_white_space, tag_asset

PIECES = [
    "BTC", "btc", "Eth", "sol", "SOLANA", "ton", "dot", "DOGE", "link", "uni", "ICP", "xlm", "fil",
    "$", "#", "_", "-", "1", "x", "é", "ß", " ", "  ", "\t", "\n", "　", "​", ".", ",", "wbtc",
]


def python_tag(text: str):
    """First asset in list order mentioned as $S, #S, or S with no word
    character (letter, digit, underscore of any script) on either side."""
    for a in ASSETS:
        if re.search(rf"[$#]{a}|(?<!\w){a}(?!\w)", text, re.IGNORECASE):
            return a
    return None


def python_keywords(text: str):
    tokens = {t.lower() for t in text.split()}
    return [a for a in ASSETS if {f"#{a}".lower(), f"${a}".lower(), a.lower()} & tokens]


def _texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_tagging_matches_python_rules(spark):
    texts = _texts(3000, 17)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.tag for r in df.select("i", tag_asset(F.col("t")).alias("tag")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_tag(t), repr(t)


def test_keyword_tokens_match_python_split(spark):
    texts = _texts(3000, 23)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.kw for r in df.select("i", keyword_assets(F.col("t")).alias("kw")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_keywords(t), repr(t)


def test_strip_matches_python_strip(spark):
    texts = _texts(2000, 29) + [WHITE_SPACE_CHARS + "a" + WHITE_SPACE_CHARS, "​ a ​"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.s for r in df.select("i", strip_white_space(F.col("t")).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == t.strip(), repr(t)


def test_plain_decimal_matches_python_shortest_digits(spark):
    from decimal import Decimal

    from marketpanel.functions import plain_decimal

    rng = random.Random(41)
    values = [0.0, -0.0, 37500.0, 0.1, 1e-05, 12345678.5, -2.5e-06, 1e15]
    values += [float(f"{rng.random():.{rng.randint(1, 17)}f}") * 10 ** rng.randint(-12, 14) for _ in range(5000)]

    def shortest_plain(x: float) -> str:
        text = format(Decimal(repr(x)), "f")
        if "." not in text:
            text += ".0"
        text = text.rstrip("0")
        return text + "0" if text.endswith(".") else text

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v double")
    got = {r.i: r.p for r in df.select("i", plain_decimal(F.col("v")).alias("p")).collect()}
    for i, v in enumerate(values):
        assert got[i] == shortest_plain(v), v
