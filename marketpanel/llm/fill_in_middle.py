"""Rewriting texts so that a model learns to fill in their middle.

Each text is cut twice between lines, words or characters, and its parts are
put in a new order behind marks. The cuts come from a digest of the row's key,
so a rerun gives the same texts. Where they lie is found with a wavelet matrix
over the character classes of many texts at once: ranks of the classes count
the boundaries, and bisection on ranks finds the place of a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.tokens import byte_blocks
from marketpanel.llm.wavelet_matrix import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Classes of the bytes of a text: later bytes of a character have their own.
LETTER, NEWLINE, BLANK, WORD_START, CONTINUED = range(5)
#: What marks a unit, and whether the mark opens the unit or closes it.
UNITS = {
    "line": ((NEWLINE,), False),
    "word": ((WORD_START,), True),
    "character": ((LETTER, NEWLINE, BLANK, WORD_START), True),
}
_CLASS = np.full(256, LETTER, dtype=np.uint8)
_CLASS[[9, 11, 12, 13, 32]] = BLANK
_CLASS[10] = NEWLINE
_CLASS[0x80:0xC0] = CONTINUED


def _classes(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    classes = _CLASS[data]
    after_blank = np.ones(len(data), dtype=bool)
    after_blank[1:] = (classes[:-1] == BLANK) | (classes[:-1] == NEWLINE)
    after_blank[begins[begins < len(data)]] = True
    classes[after_blank & (classes == LETTER)] = WORD_START
    return classes


def cuts(data: np.ndarray, offsets: np.ndarray, choices: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text and the characters before each of its cuts.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Each column of
    ``choices`` holds any number per text; its remainder says after how many
    units, from none to all, that cut lies. Cuts come back in order.
    """
    marks, opens = UNITS[unit]
    matrix = WaveletMatrix(_classes(data, offsets[:-1]), levels=3)
    begin, end = offsets[:-1], offsets[1:]
    known = matrix.count(marks, offsets)
    before, found = known[:-1], np.diff(known)
    if opens:
        units = np.maximum(found, end > begin)
    else:
        closed = np.zeros(len(begin), dtype=bool)
        filled = end > begin
        closed[filled] = np.isin(_CLASS[data[end[filled] - 1]], marks)
        units = found + (filled & ~closed)
    after = np.sort(choices % (units[:, None] + 1), axis=1)
    at = np.empty_like(after)
    for i in range(after.shape[1]):
        inside = (after[:, i] > 0) & (after[:, i] < units)
        at[:, i] = np.where(after[:, i] == 0, begin, end)
        at[inside, i] = matrix.place(marks, (before + after[:, i] + opens)[inside]) - opens
    first = begin - matrix.rank(CONTINUED, begin)
    characters = np.stack([at[:, i] - matrix.rank(CONTINUED, at[:, i]) - first for i in range(after.shape[1])], axis=1)
    return units, characters


def _chances(key: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits from the digest of a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "line", seed: int = 7, rate: int = 100, suffix_first: int = 50
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of 100 texts about ``rate`` are rewritten, and of these ``suffix_first`` as
    ``spm``, with the suffix in front, the others as ``psm``. Texts that are
    null, empty or already hold a mark stay ``plain``, with null lengths. ``n``
    counts the units of the text. Rows with the same key are cut by the same
    chances; a null key counts as an empty one. Other columns are not read.
    """
    chances = _chances(F.col(key), seed)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), *(c.alias(f"h{i}") for i, c in enumerate(chances)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            choices = np.stack([batch.column(i).to_numpy() for i in (2, 3)], axis=1)
            for first, data, offsets in byte_blocks(batch.column(1)):
                part = slice(first, first + len(offsets) - 1)
                units, characters = cuts(data, offsets, choices[part], unit)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(units)).columns, pa.array(units), *map(pa.array, characters.T)],
                    [*batch.schema.names, "n", "cut_1", "cut_2"],
                )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", n long, cut_1 long, cut_2 long"
    known = rows.mapInArrow(cut, schema)
    whole = F.col("text")
    held = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | held | (F.col("h2") % 100 >= rate), "plain").when(F.col("h3") % 100 < suffix_first, "spm").otherwise("psm")
    )
    length = (F.col("cut_2") - F.col("cut_1")).alias("middle_chars")
    one = F.lit(1)
    prefix = F.substring(whole, one, F.col("cut_1"))
    middle = F.substring(whole, F.col("cut_1") + one, length)
    suffix = F.substring(whole, F.col("cut_2") + one, F.length(whole))
    formed = known.withColumn("form", form)
    cut_up = F.col("form") != "plain"
    output = (
        F.when(~cut_up, whole)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return formed.select(
        F.col("key").alias(key),
        "n",
        "form",
        F.when(cut_up, F.col("cut_1")).alias("prefix_chars"),
        F.when(cut_up, length).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    middle, rest = F.substring_index(output, MIDDLE, -1), F.substring_index(output, MIDDLE, 1)
    prefix_first = F.concat(F.substring_index(F.substring(rest, 4, 2**31 - 1), SUFFIX, 1), middle, F.substring_index(rest, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(rest, PREFIX, -1), middle, F.substring_index(F.substring(rest, 4, 2**31 - 1), PREFIX, 1))
    return F.when(form == "plain", output).when(form == "psm", prefix_first).otherwise(suffix_first)
