"""Secrets in texts: known patterns, and strings that look random.

Patterns find assignments to secret-like names, access keys and long hex
strings. Other strings are judged by two Markov models of characters, one of
random strings and one of ordinary identifiers: a candidate is a secret if the
first explains it better by more than ``MIN_RATIO`` natural-log units.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans in the order in which ties at one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Evidence, in natural-log units, that makes a candidate a secret.
MIN_RATIO = 12.0
#: In shorter strings one or two rare pairs of an ordinary word outweigh the rest.
MIN_LENGTH = 14
_LETTER = re.compile(r"[A-Za-z]")

_CODE = np.zeros(256, dtype=np.int64)
_CODE[list(ALPHABET.encode())] = np.arange(1, len(ALPHABET) + 1)
_WIDTH = len(ALPHABET) + 1


def _codes(text: str) -> np.ndarray:
    """The place of each character in the alphabet, from 1; 0 for any other character."""
    return _CODE[np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)]


def _pairs(codes: np.ndarray) -> np.ndarray:
    """Each character with the one before it, as one number; 0 stands for the start and any other character."""
    return np.concatenate(([0], codes[:-1])) * _WIDTH + codes if len(codes) else codes


def train(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of every character pair, from labelled strings.

    ``samples`` has ``text`` and ``random`` (boolean). Rows with a null are left
    out; without samples every ratio is 0 and nothing looks random. Only the
    pair counts, at most two per pair of characters, reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, group in batch.groupby("random"):
                found = np.bincount(np.concatenate([_pairs(_codes(t)) for t in group["text"]]), minlength=_WIDTH**2)
                at = np.flatnonzero(found)
                yield pd.DataFrame({"random": bool(label), "pair": at, "n": found[at]})

    counted = (
        samples.select("text", "random")
        .dropna()
        .mapInPandas(count, "random boolean, pair long, n long")
        .groupBy("random", "pair")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    models = np.zeros((2, _WIDTH, _WIDTH))
    for label in (0, 1):
        own = counted[counted["random"] == bool(label)]
        models[label].reshape(-1)[own["pair"].to_numpy("int64")] += own["n"].to_numpy("float64")
    # After a character that was seldom seen, the model falls back on how common the next one is. The fallback keeps a
    # fixed share elsewhere, so that a pair that neither model has seen speaks for neither.
    common = models.sum(axis=1, keepdims=True)
    common = (common / np.maximum(common.sum(axis=2, keepdims=True), 1) + 1e-4) / (1 + 1e-4 * _WIDTH)
    seen = models.sum(axis=2, keepdims=True)
    fallback = 5 + 0.1 * seen
    chances = np.log((models + fallback * common) / (seen + fallback))
    return (chances[1] - chances[0]).reshape(-1)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find, in order of start, then kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def random_spans(text: str, ratios: np.ndarray, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Strings outside the known spans that look random; what is left of a string beside a known span is judged by itself."""
    codes = _codes(text)
    for start, end, _ in known:
        codes[start:end] = 0
    edges = np.flatnonzero(np.diff(codes > 0, prepend=False, append=False))
    sums = np.concatenate(([0.0], np.cumsum(ratios[_pairs(codes)])))
    starts, ends = edges[::2], edges[1::2]
    random = (sums[ends] - sums[starts] > MIN_RATIO) & (ends - starts >= MIN_LENGTH)
    found = zip(starts[random].tolist(), ends[random].tolist(), strict=True)
    return [(start, end, "random") for start, end in found if _LETTER.search(text, start, end)]


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with ``secrets``, an array of (start, end, kind).

    Positions count code points, ends are exclusive. Every row is kept; a null
    or empty text has an empty array. A column named ``secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "secrets")]
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(text):
                value = value.as_py() or ""
                known = pattern_spans(value)
                spans = sorted(
                    known + random_spans(value, shared.value, known), key=lambda s: (s[0], KINDS.index(s[2]))
                )
                rows.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
            columns = [batch.column(c) for c in kept] + [pa.array(rows, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "secrets"])

    schema = docs.select(*kept).withColumn("secrets", F.lit(None).cast("array<struct<start:long,end:long,kind:string>>"))
    return docs.select(*kept, text).mapInArrow(scan, schema.schema)


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def labelled_samples(docs: DataFrame, most_docs: int = 4000) -> DataFrame:
    """Strings to train on: digests of ids in three spellings, and words of the texts.

    Words come from about ``most_docs`` documents, picked by hash; fewer documents
    give more digests each. Some are
    in capitals, joined in pairs, or carry a number, as identifiers do. Words that a pattern
    takes for a secret are left out.
    """
    total = docs.count()
    share, rounds = max(1, total // most_docs), max(1, most_docs // max(total, 1))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("doc_id", "text")

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                for turn in range(rounds):
                    digest = hashlib.sha512(f"{key} {turn}".encode()).digest()
                    symbols = "".join(ALPHABET[b % 62] for b in digest)
                    rows += [(digest.hex()[:40], True), (symbols[:32], True), (symbols[32:].upper(), True)]
                plain = re.findall(r"[A-Za-z]{3,}", text or "")
                plain = [w for w in plain if not HEX.search(w) and not ACCESS.search(w)]
                rows += [(w, False) for w in plain]
                rows += [(w.upper(), False) for w in plain[::4]]
                rows += [(f"{a}{b.title()}", False) for a, b in zip(plain[::8], plain[1::8])]
                rows += [(f"{a}{join}{b}{n % 100}", False) for n, (a, b) in enumerate(zip(plain[::8], plain[1::8])) for join in "_-"]
            yield pd.DataFrame(rows, columns=["text", "random"])

    return picked.mapInPandas(label, "text string, random boolean")


def redact(docs: DataFrame, ratios: np.ndarray, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping spans become one.

    All rows and columns stay; null texts stay null.
    """
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        known = pattern_spans(value)
        parts, at = [], 0
        for start, end, _ in sorted(known + random_spans(value, shared.value, known)):
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text)
            cleaned = pa.array([clean(v.as_py()) for v in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), cleaned)

    return docs.select(*columns).mapInArrow(scan, docs.schema)
