"""Fill-in-the-middle texts against cutting each text by hand."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm.fill_in_middle import fill_in_middle, restored
from marketpanel.llm.wavelet_matrix import WaveletMatrix

UNITS = {"line": r"[^\n]*\n|[^\n]+", "word": r"^[ \t\n]*[^ \t\n]*[ \t\n]*|[^ \t\n]+[ \t\n]*", "character": r"(?s)."}


def expected(key, text: str, unit: str) -> tuple:
    units = [u for u in re.findall(UNITS[unit], text) if u]
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("unit", list(UNITS))
def test_cuts_equal_those_made_by_hand(spark, unit):
    letters = random.Random(3)
    texts = ["", None, "\n", "\n\n", "a", "no end\nof line", "ends\n", "é\nüü ß\n漢字 \n😀", "<P>", "a <M> b\n", "<\nS\n>", " \n x ", "<S\n<"]
    texts += ["".join(letters.choices("ab é漢😀\n <S", k=letters.randrange(60))) for _ in range(150)]
    texts += ["".join(letters.choices("ab é漢\n", k=300_000))]
    rows = [*enumerate(texts), (None, "a\nb\nc"), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, n int")
    made = fill_in_middle(docs, unit=unit).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(((r.doc_id is None, r.doc_id), *r[1:6]) for r in made) == sorted(
        ((i is None, i), *expected(i, t or "", unit)) for i, t in rows
    )
    assert sorted(r.back for r in made) == sorted(t or "" for _, t in rows)


def test_rate_leaves_texts_as_they_are(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle(docs, rate=30, suffix_first=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 80 < forms["psm"] < 160
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 1000])
def test_wavelet_matrix_counts_and_finds(length):
    symbols = np.random.default_rng(length).integers(0, 6, length).astype(np.uint8)
    matrix, ends = WaveletMatrix(symbols, 3), np.arange(length + 1)
    for symbol in range(7):
        true = np.concatenate(([0], np.cumsum(symbols == symbol)))
        assert (matrix.rank(symbol, ends) == true).all()
        counts = np.arange(1, true[-1] + 1)
        assert (matrix.place([symbol], counts) == np.searchsorted(true, counts)).all()
