"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketpanel.llm import (
    decontamination, gated_model, html_extraction, jaccard_join, license_scan, lm_scoring, quality_classifier,
    quality_rules, secret_scan, source_mixing, url_filter,
)
from marketpanel.llm.components import components
from marketpanel.llm.tokens import text_blocks

WORDS = [f"w{i}x" for i in range(400)]
DOCS = "doc_id long, text string, source string, n_words string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_docs(spark):
    """Null and empty texts, a null id, a repeated row and a long text; ``n_words`` clashes with a new column."""
    rows = [(1, None, "a", "x"), (2, "", None, "x"), (3, " \t\n", "a", "x"), (None, prose(1, 60), "b", "x")]
    rows += [(4, prose(2, 60), "b", "x")] * 2 + [(5, prose(3, 20_000), "a", "x"), (6, "One", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_word_digests_agree_with_split():
    texts = ["A b a", None, "", "x\x0by  É é e\n", "a  B", "abcdefgh" * 50]
    seen: dict[bytes, int] = {}
    for size in (1, 10_000):
        for block in text_blocks(pa.array(texts), size):
            for i in range(block.rows):
                own = (texts[block.first + i] or "").encode().lower().split()
                digests = block.digests[block.bounds[i] : block.bounds[i + 1]].tolist()
                assert len(own) == len(digests)
                assert all(seen.setdefault(w, d) == d for w, d in zip(own, digests, strict=True))
    assert len(set(seen.values())) == len(seen)


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "http://m.example.com/en/", "http://example.com?x", "nothing", None, "ftp://a.net/fr/?q"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, urls[0]])], "page_id int, url string, rule string")
    rules = spark.createDataFrame(
        [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr/")],
        "verdict string, host string, path string",
    )
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert found == {
        0: ("www.example.com", "www.example.com/en/", "allow"), 1: ("m.example.com", "example.com/en/", "block"),
        2: ("example.com", None, "allow"), 3: ("", None, "allow"), 4: ("", None, "allow"), 5: ("a.net", "net/fr/", "block"),
        6: ("www.example.com", "www.example.com/en/", "allow"),
    }
    assert {r.verdict for r in url_filter.filter_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_quality_measurements_and_ablation(spark):
    part = prose(5, 12)
    texts = [f"{part} {prose(6, 30)} {part}", "a b\na b\n\nc #$ D", "z " * 40, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    ledger = quality_rules.quality_ledger(docs)
    for r in ledger.collect():
        words = (r.text or "").split()
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(covered), sum(map(len, words)))
    assert ledger.where("doc_id = 1").select("n_dup_lines", "n_symbols").first() == (1, 2)
    counts = {(r.policy, r.rule): (r.fails, r.fails_alone) for r in quality_rules.ablation(ledger).collect()}
    assert counts[("base", "few_words")] == (2, 2) and counts[("base", "repeated_passages")][0] == 2
    assert quality_rules.quality_ledger(odd_docs(spark)).count() == 8


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, None, rng.choice("aab"), rng.randint(0, 90)) for i in range(600)] + [(9000, None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_mixing.source_targets(source_mixing.cyclic_weights(sources, (5.0, 2.0, 1.0)))
    goal = {r.source: r.target for r in targets.collect()}
    total = sum(r[3] for r in rows)
    assert abs(sum(goal.values()) - total) < 1e-6 and goal[None] == 21
    named = docs.where("source is not null and size > 0")
    runs = [
        sorted(tuple(r) for r in source_mixing.mix_sources(named.repartition(n), targets).select("doc_id", "source", "size", "copies").collect())
        for n in (2, 5)
    ]
    assert runs[0] == runs[1] and max(r[3] for r in runs[0]) <= 3
    for source in "ab":
        assert abs(sum(r[2] * r[3] for r in runs[0] if r[1] == source) - goal[source]) <= 1
    assert source_mixing.mix_sources(docs, targets).count() == len(rows)


def test_subset_counts_reach_the_budget():
    sizes, counts = np.array([3, 5, 11]), np.array([4, 2, 3])
    sums = {a * 3 + b * 5 + c * 11 for a, b, c in itertools.product(range(5), range(3), range(4))}
    for budget in range(60):
        taken = source_mixing.subset_counts(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert budget - 3 <= (sizes * taken).sum() <= budget or budget not in sums


def test_secrets(spark):
    # Made-up credentials for the test.
    key = "AKIA" + "Q7" * 8
    text = f"é Token = 'abcdefgh1' x secret=short {key} {'0af' * 12} kJ8x2LqZ7vB3nM5tR9wY1cF6hD4sG0pA end"
    plain = "several ordinary readers opened the morning newspaper before another quiet breakfast " * 40
    docs = odd_docs(spark).unionByName(spark.createDataFrame([(50, text, "a", "x"), (51, plain, "a", "x")], DOCS))
    ratios = secret_scan.train(secret_scan.labelled_samples(docs.select("doc_id", "text")))
    found = secret_scan.find_secrets(docs, ratios)
    rows = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.secrets] for r in found.collect()}
    assert [k for k, _ in rows[50]] == ["assign", "access", "hex", "random"]
    assert rows[50][0][1] == "Token = 'abcdefgh1" and rows[50][1][1] == key
    assert not any(v for k, v in rows.items() if k != 50) and found.count() == 10
    clean = secret_scan.redact(docs, ratios)
    assert clean.columns == docs.columns
    assert clean.where("doc_id = 50").first().text == "é [secret]' x secret=short [secret] [secret] [secret] end"


def test_secrets_beside_known_spans_and_short_ones(spark):
    # Made-up credentials for the test.
    key, secret = "AKIA" + "Q7" * 8, "kJ8x2LqZ7vB3nM5tR9wY1cF6hD4sG0pAuE3iX7oV"
    text = f"use {key}/{secret} or xQ7vZk2LpW9rTb4G or qXvZkJwLpWgRtBhGzK now"
    plain = "several ordinary readers opened the morning newspaper before another quiet breakfast " * 40
    docs = spark.createDataFrame([(1, text), (2, plain)], "doc_id long, text string")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs.where("doc_id = 2")))
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, ratios).collect()}
    assert clean == {1: "use [secret][secret] or [secret] or [secret] now", 2: plain}


def test_licences(spark):
    whole = "(c) 2020 Somebody\nRELEASED under the MIT  Licence"
    docs = spark.createDataFrame([(1, whole), (2, f"text\n{license_scan.LICENSES[0][1]}"), (3, None), (4, "")], "doc_id int, text string")
    found = {r.doc_id: (r.license, r.notices) for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, [])}


def test_licences_of_rows_that_share_or_lack_an_id(spark):
    mit = (license_scan.TEXTS / "MIT.txt").read_text()
    one_line = "MIT License Copyright (c) 2020 Jo Doe " + " ".join(mit.split())
    rows = [(1, "hello"), (1, mit), (1, mit), (None, mit), (None, "hello"), (2, one_line), (3, one_line.removeprefix("MIT License "))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, license string")
    found = license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()
    assert Counter((r.doc_id, r.license) for r in found) == Counter((i, None if t == "hello" else "MIT") for i, t in rows)
    assert license_scan.scan_licenses(docs.limit(0), license_scan.known_licenses(spark)).count() == 0


def test_full_licence_texts_and_their_headings(spark):
    body = {path.stem: path.read_text() for path in license_scan.TEXTS.glob("*.txt")}
    bsd = body["BSD-3-Clause"].replace("the University", "Example Inc.").replace("THE REGENTS", "EXAMPLE INC.")
    texts = [(license, text) for license, text in body.items()] + [
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) Example Corporation.\n\n{body['MIT']}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\n{bsd}"),
        ("Apache-2.0", body["Apache-2.0"].split("APPENDIX")[0]),
        ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
        ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
        (None, f"{body['MIT']} One more condition."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.license for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert found == {i: license for i, (license, _) in enumerate(texts)}


def test_page_text(spark):
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav>
      <div class="box">Same on all pages</div><article><h1>Head &amp; line {0}</h1><p><b>One
      two<br>three<p>Four</p><div class="comments">Nice!</div></article><footer>&copy;</footer></bo"""
    rows = [(i, f"http://a.example/{i}", page.replace("{0}", str(i))) for i in range(4)] + [(9, None, None), (10, "x", "")]
    texts = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert texts == {i: f"Head & line {i}\n\nOne two three\n\nFour" for i in range(4)} | {9: "", 10: ""}


def test_copied_pages_keep_their_text(spark):
    def page(text, extra=""):
        return f"<body><div class='box'>Same on all pages</div><div id='content'><p>{text}</p>{extra}</div></body>"

    rows = [(i, "http://copies.example/", page("Copied")) for i in range(60)]
    rows += [(i, "http://copies.example/", page(f"Unique {i}")) for i in range(60, 100)]
    rows += [(i, "http://twice.example/", page("Twice")) for i in (100, 101)]
    rows += [(i, "http://quote.example/", page("Quoted", f"<h2>{i}</h2>")) for i in (102, 103)]
    texts = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert {texts[i] for i in range(60)} == {"Copied"}
    assert all(texts[i] == f"Unique {i}" for i in range(60, 100))
    assert texts[100] == texts[101] == "Same on all pages\n\nTwice"
    assert all(texts[i].endswith(f"Quoted\n\n{i}") for i in (102, 103))


def test_wrappers_around_main_text_are_kept():
    def text(html):
        return [text for _, _, aside, text in html_extraction.page_blocks(f"<body>{html}</body>") if not aside]

    story = "<article><h1>Head</h1><p>The story</p></article>"
    comments = "<div class='comments'><article>One</article><article>Two</article></div>"
    assert text(f"<div class='site has-sidebar'>{story}{comments}</div>") == ["Head", "The story"]
    assert text(f"<div class='site sidebar'><nav>Menu</nav>{story}{comments}</div>") == ["Head", "The story"]
    assert text("<div class='entry-content no-comments'><p>The story</p></div>") == ["The story"]
    assert text(f"<form id='page'><div class='menu'>Menu</div>{story}</form>") == ["Head", "The story"]
    assert text("<form id='page'><div class='menu'>Menu</div><p>The story</p></form>") == ["The story"]
    assert text("<form>Search</form><p>The story</p>") == ["The story"]
    assert text(f"{story}<aside><article>Teaser</article></aside>") == ["Head", "The story"]


@pytest.mark.parametrize("tag", ["div", "nav", "form"])
def test_deeply_nested_page_takes_little_memory(tag):
    html = "<article><p>Main</p></article>" + f"<{tag} class='a b'>x" * 20_000 + "</section>" * 20_000
    tracemalloc.start()
    found = html_extraction.page_blocks(html)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 20_001 and found[0][3] == "Main" and peak < 50_000_000


def test_reordered_benchmark_passage(spark):
    parts = [prose(20 + i, 12) for i in range(3)]
    item = " ".join(parts)
    docs = spark.createDataFrame(
        [(1, f"{prose(30, 50)} {parts[2].upper()}, {parts[0]}! {prose(31, 5)} {parts[1]}"), (2, prose(32, 500)), (3, parts[1]), (4, None)],
        "doc_id int, text string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    found = decontamination.leaks(docs, benchmark).join(docs.select("doc_id", F.xxhash64("text").alias("text_digest")), "text_digest")
    assert [(r.doc_id, r.item_id, r.coverage) for r in found.collect()] == [(1, 7, 1.0)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_groups_equal_brute_force(spark):
    rng, texts = random.Random(8), []
    for base in range(12):
        words = prose(100 + base, rng.randint(3, 160)).split()
        for _ in range(rng.randint(1, 9)):
            copy = [rng.choice(WORDS) if rng.random() < 0.02 else w for w in words]
            texts.append(" ".join(copy))
    texts += [None, "", texts[0], "one two", "ONE two"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_pairs_tried_first_connect_all_groups_and_are_fewer_than_those():
    pairs = np.array([(a, b) for a, b in itertools.combinations(range(-30, 30), 2) if (a < 0) == (b < 0)]).T
    shares = np.where(np.diff(pairs, axis=0)[0] == 1, 900_000, 800_000 + np.arange(pairs.shape[1]))
    found = jaccard_join._likeliest_links(np.vstack([pairs, shares, pairs]))
    assert sorted(map(tuple, found[:2].T.tolist())) == [(a, a + 1) for a in range(-30, 29) if a != -1]


def test_long_texts_with_signatures_of_unequal_length(spark):
    words = [f"w{i}" for i in range(2100)]
    texts = [words, words[:1900], words[:1500] + [f"x{i}" for i in range(600)]]
    assert len(jaccard_join._long_signature(np.arange(2096, dtype=np.uint64))) == 2 * len(
        jaccard_join._long_signature(np.arange(1896, dtype=np.uint64))
    )
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.near_groups(docs).collect()} == {0: 0, 1: 0, 2: 2}


def test_quality_scores_of_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(f"{w}***" for w in prose(i, 60).split()), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    measured = quality_classifier.with_statistics(docs)
    model = quality_classifier.fit(measured.where("doc_id < 200").withColumn("part", F.col("doc_id") % 5))
    wrong = quality_classifier.score(measured, model).where("doc_id >= 200 and (score >= 0.5) != (label = 1)")
    assert wrong.count() <= 3
    assert quality_classifier.score(quality_classifier.with_statistics(odd_docs(spark)), model).where("score between 0 and 1").count() == 8
    assert quality_classifier.fit(measured.limit(0).withColumn("part", F.lit(1))).score(np.zeros((1, 14)))[0] == 0.5


def test_gated_model_gradient_and_carried_state():
    rng = np.random.default_rng(0)
    reader = gated_model.Reader(gated_model.new_model().astype(np.float64))
    texts = [rng.integers(0, gated_model.TOKENS, n) for n in (5, 9, 60)]
    assert np.allclose(reader.score(texts), [reader.score([t])[0] for t in texts])
    for trace, targets, owner, inputs in reader.windows(texts[:2]):
        live, flat = owner >= 0, np.zeros(gated_model.SIZE)
        grad, errors = gated_model.parts(flat), np.zeros(trace["new"].shape)
        errors[live] = reader.outputs(trace["new"][live], targets[live], grad)[1]
        reader.back(trace, errors, inputs, grad)
    for i in rng.choice(np.flatnonzero(abs(flat) > 1e-3), 5):
        scores = []
        for step in (1e-3, -2e-3):
            reader.flat[i] += step
            scores.append(reader.score(texts[:2]).sum())
        reader.flat[i] += 1e-3
        assert (scores[1] - scores[0]) / 2e-3 == pytest.approx(flat[i], rel=1e-3)


def test_one_long_text_takes_no_room_in_other_lanes():
    texts = [np.zeros(200_000, np.int64)] + [np.full(3, 5)] * 700
    tracemalloc.start()
    windows = gated_model.Reader(gated_model.new_model()).windows(texts)
    shapes = [next(windows)[1].shape for _ in range(3)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shapes == [(gated_model.WINDOW, 701), (gated_model.WINDOW, 1), (gated_model.WINDOW, 1)] and peak < 50_000_000


def test_scoring_takes_long_texts_in_few_windows(monkeypatch):
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, gated_model.TOKENS, n) for n in (30_000, 3, 40)]
    reader, widths, steps = gated_model.Reader(gated_model.new_model()), [], gated_model.Reader.steps
    expected = np.zeros(3)
    for trace, targets, owner, _ in reader.windows(texts):
        live = owner >= 0
        expected += np.bincount(owner[live], reader.outputs(trace["new"][live], targets[live])[0], 3)
    monkeypatch.setattr(gated_model.Reader, "steps", lambda self, inputs, *more: widths.append(inputs.size) or steps(self, inputs, *more))
    assert np.allclose(reader.score(texts), expected, rtol=1e-5)
    assert len(widths) <= 6 and max(widths) <= gated_model.LANES * gated_model.WINDOW


def test_large_weights_keep_chances_finite():
    reader = gated_model.Reader(gated_model.new_model())
    reader.model["kind"][-1, :2] = 900, 1000
    logs, _ = reader.outputs(np.zeros((2, gated_model.HIDDEN), np.float32), np.array([0, gated_model.IN_CLASS]))
    assert np.allclose(logs - logs[1], [-100, 0], atol=1) and logs[1] > -5


def test_vocabulary_finds_every_word_and_no_other():
    most = np.iinfo(np.uint64).max
    edges = np.array([0, 1, 2, 3, most], np.uint64)
    digests = np.unique(np.append(np.random.default_rng(0).integers(0, most, 3000, np.uint64), edges))
    for held in (digests, digests[:1], digests[-1:], digests[::2]):
        words = lm_scoring.Vocabulary(held, np.ones(len(held), np.int64), np.ones(len(held), np.int64))
        at, known = words.find(digests)
        assert np.array_equal(known, np.isin(digests, held)) and np.array_equal(held[at[known]], digests[known])


def test_language_model_base_counts(spark):
    docs = odd_docs(spark)
    scored = lm_scoring.score_texts(docs, docs.where("doc_id = 4").select("text"))
    assert scored.count() == 8 and scored.where("score is null or isnan(score) or base_score >= 0").isEmpty()
    words = Counter(prose(2, 60).split() * 2) + Counter({None: 2})
    total, kinds = sum(words.values()), len(words)
    row = scored.where("doc_id = 4").first()
    expected = sum(n / 2 * np.log10((n + 0.1) / (total + 0.1 * (kinds + 1))) for n in words.values())
    assert (row.n_tokens, row.n_known, row.train_tokens) == (61, 61, total) and row.base_score == pytest.approx(expected)
    assert lm_scoring.score_texts(docs, docs.limit(0).select("text")).where("isnan(score)").isEmpty()
