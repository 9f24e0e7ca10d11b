"""The corpus pipeline on a few hundred made-up documents, odd ones and clashing columns included."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in "aeiou" for c in ("ld", "n", "rt", "sk", "th")]
CLASHES = ["whole", "rest", "size", "copies", "n_words", "secrets", "document", "text_digest", "target", "failed"]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


def test_stages_keep_what_they_should(spark, scratch):
    passage = prose(999, 60)
    texts = {i: prose(i, 80) for i in range(60)}
    near = texts[7].split()
    near[40] = "changed"
    rows = [(i, t, "web") for i, t in texts.items()]
    rows += [(100, texts[7], "web"), (101, " ".join(near), "web"), (102, f"{prose(102, 40)} {passage}", "web")]
    # A made-up key, to be removed from the text.
    rows += [(103, f"{prose(103, 80)} password = Zx81kQ02mmTr9 {prose(104, 5)}", None), (104, None, "web"), (105, "", "b"), (106, "too short", "b")]
    # Two texts under one id, of which one is a copy of another document's.
    rows += [(8, texts[3], "web"), (None, prose(107, 80), "b"), (9, texts[9], "web")]
    schema = "doc_id long, text string, source string, n_chars long, lang string, " + ", ".join(f"{c} string" for c in CLASHES)
    docs = spark.createDataFrame([(i, t, s, len(t or ""), "en", *CLASHES) for i, t, s in rows], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = docs
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        seen.append({(r.doc_id, r.text) for r in kept.collect()})
        assert all(r[c] == c for r in kept.collect() for c in CLASHES)
    rules, single, clean, redacted = seen
    assert {i for i, _ in rules} == {i for i, _, _ in rows} - {104, 105, 106}
    assert {i for i, _ in single} == {*range(60), 102, 103, None} and (8, texts[8]) in single and (8, texts[3]) not in single
    assert {i for i, _ in clean} == {i for i, _ in single} - {102}
    assert len(redacted) == len(clean) and not any("Zx81kQ02mmTr9" in t for _, t in redacted)
    assert {(i, t) for i, t in redacted if i != 103} == {(i, t) for i, t in clean if i != 103}

    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == [c for c in docs.columns if c != "copies"] + ["copies"]
    taken = mixed.collect()
    assert taken and {(r.doc_id, r.text) for r in taken} <= redacted and all(1 <= r.copies <= 3 for r in taken)


def test_empty_tables(spark, scratch):
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], docs).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
