"""The filter audit against running the filters one after another on small made-up texts."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from marketpanel.llm.filter_audit import audit_filters, maybe_repeated

LONG = " ".join(f"word{i}" for i in range(60))


def fails(text: str) -> set[str]:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return {letter for letter, failed in tests.items() if failed}


def expected(docs, labels) -> dict:
    """Every order run filter by filter."""
    texts = [(i, t or "", p or "") for i, t, p, _ in docs]
    smallest = {t: min((i for i, u, _ in texts if u == t and i is not None), default=None) for _, t, _ in texts}
    failed = [fails(t) | ({"E"} if i is not None and i > smallest[t] else set()) for i, t, _ in texts]
    out, gone = {}, {}
    for part in {p for _, _, p in texts}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [k for k, (_, _, p) in enumerate(texts) if p == part]
            own = list(left)
            for step, letter in enumerate(order, 1):
                removed = [k for k in left if letter in failed[k]]
                redundant = sum(letter in failed[k] for k in own) - len(removed)
                left = [k for k in left if letter not in failed[k]]
                unique = sum(failed[k] == {letter} for k in own)
                lost = [sum(labels.get(texts[k][0], (0, 0))[i] == 1 for k in removed) for i in (0, 1)]
                out[part, order, step] = [len(left), len(removed), redundant, unique, *lost]
                gone[part, letter] = gone.get((part, letter), 0) + len(removed)
    return {k: (*v, gone[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_running_the_filters(spark):
    docs = [(1, LONG, "a"), (2, LONG, "a"), (2, LONG, "a"), (3, LONG + " $", "a"), (4, "short", "b"), (5, "short", None)]
    docs += [(6, None, ""), (7, "", "b"), (None, LONG, "b"), (8, "Ab " * 80, "b"), (9, "X" + LONG * 3, "b"), (10, "A #b", "a")]
    docs = [(*d, "clash") for d in docs + [(20 + i, "again and again", "hot") for i in range(30)]]
    labels = {2: (1, 0), 4: (0, 1), 8: (1, 1), 25: (1, None)}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, mask string")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = audit_filters(table, marks).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in rows}
    assert len(got) == len(rows) and got == expected(docs, labels)
    assert audit_filters(table.limit(0), marks).count() == 0


def test_sketch_never_clears_a_repeated_text(spark):
    digests = spark.range(20_000).select(F.xxhash64(F.when(F.col("id") < 500, F.col("id") % 100).otherwise(F.col("id"))).alias("digest"), "id")
    looked_up = maybe_repeated(digests)
    assert looked_up.where("id < 500 AND NOT repeated").count() == 0
    assert looked_up.where("id >= 500 AND repeated").count() < 200
