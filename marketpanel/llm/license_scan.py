"""Licence notices and texts found by the digest of their canonical form.

The canonical form ignores case, punctuation, line breaks, copyright lines and
equivalent spellings, so all common renderings of one licence share a digest.
A document matches where its entire text, or an entire line of it, has the
digest of a known licence.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.storage import saved

#: Spellings that count as equal, after punctuation has become blanks.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "v 2 0": "version 2 0",
    "https": "http",
    "cc by nc": "creative commons attribution noncommercial",
    "cc by": "creative commons attribution",
}

#: Notices in their usual wording.
LICENSES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MIT", "Released under the MIT License."),
    ("reserved", "All rights reserved."),
]

#: Full texts, one file for each licence, named after it.
TEXTS = Path(__file__).with_name("license_texts")

#: Headings that texts carry in some copies and lack in others.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "(The MIT License)", "License: MIT"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "The BSD License", "New BSD License",
        'BSD 3-Clause "New" or "Revised" License', "3-Clause BSD License",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License", "The BSD 2-Clause License", "BSD License", "The BSD License", "Simplified BSD License",
        'BSD 2-Clause "Simplified" License', "2-Clause BSD License",
    ],
}

#: Passages that copies of one text word differently.
WORDINGS = [
    ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
    ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301"),
    ("The above copyright notice and this permission notice shall", "The above copyright notice and this permission notice (including the next paragraph) shall"),
    ("1. Redistributions", "Redistributions"),
    ("All rights reserved.", ""),
]

#: Names by which other notices call a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD": ["BSD License", "BSD"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
} | {
    f"{short}-{version}": [
        name
        for v in {version, version.removesuffix(".0")}
        for name in (f"GNU {long}, version {v}", f"GNU {long} version {v}", f"GNU {long} v{v}", f"{long} v{v}", f"GNU {short} v{v}", f"{short} v{v}", f"{short}v{v}", f"{short} {v}")
    ]
    for short, long, versions in (
        ("GPL", "General Public License", ("2.0", "3.0")),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "Affero General Public License", ("3.0",)),
    )
    for version in versions
} | {
    f"CC-{short}-{version}": [f"CC {short} {version}", f"CC {short} {version} International", f"Creative Commons {long} {version}", f"Creative Commons {long} {version} International"]
    for short, long in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )
    for version in ("2.0", "2.5", "3.0", "4.0")
}

#: How notices begin and end, in canonical form; only the name between tells them apart.
_OPENING = r"^(this \p{L}+ is )?(licensed|released|distributed|available|published) under (the )?(terms of the )?"
_END = r" license$"

#: A copyright line names a year, or has a sign or a name after the word.
_COPYRIGHT_LINE = r"^[^\p{L}\p{N}]*((copyright\b|\(c\)|©).*[0-9]{4}|copyright\s*(\(c\)|©|[\[<{]))"
_COPYRIGHT_NAME = r"^[^\p{L}\p{N}]*Copyright \p{Lu}"
#: Where the licence itself begins, in texts that have it on the line of the copyright notice.
_GRANT = r"(permission is hereby granted|permission to use copy|redistribution and use in)"
#: Whoever gives the software away, between words that all copies share.
_HOLDER = r"(neither the name of|software is provided by|in no event shall|provided as is and) .{1,120}? (nor the names of|as is|be liable|disclaims all)"


def notices() -> list[tuple[str, str]]:
    """Licence and wording of the known notices."""
    named = [(license, f"Licensed under the {name}") for license, names in NAMES.items() for name in names]
    return LICENSES + named + [(license, f"SPDX-License-Identifier: {license}") for license in NAMES]


def texts() -> list[tuple[str, str]]:
    """Licence and wording of the known full texts, in all their variants."""
    bodies = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    whole = bodies["BSD-3-Clause"]
    bodies["BSD-2-Clause"] = whole[: whole.index("3. Neither")] + whole[whole.index("THIS SOFTWARE") :]
    bodies["0BSD"] = re.sub(r", provided that the above.*?copies", "", bodies["ISC"], flags=re.DOTALL)
    found = []
    for license, body in bodies.items():
        variants = {body}
        # Many copies leave out the advice on how to apply the licence.
        for end in ("END OF TERMS AND CONDITIONS", "How to Apply These Terms", "APPENDIX: How to apply"):
            for text in list(variants):
                if end in text:
                    variants |= {text[: text.index(end)], text[: text.index(end)] + end * end.startswith("END")}
        for usual, other in WORDINGS:
            pattern = r"\s+".join(map(re.escape, usual.split()))
            changed = {re.sub(pattern, other, text) for text in variants}
            if usual.startswith("1."):
                changed = {re.sub(r"(?m)^[123]\. ", "", text) for text in changed if text not in variants}
            variants |= changed
        found += [(license, f"{heading}\n{text}") for heading in ("", *HEADINGS.get(license, ())) for text in variants]
    return found


def canonical_line(line: Column) -> Column:
    """One line in canonical form: lower-case words with one blank between; empty for a copyright line.

    Of a line that goes on with the licence after the copyright notice, only the notice is left out.
    """
    lowered = F.lower(line)
    plain = F.concat(F.lit(" "), F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    plain = F.regexp_replace(plain, " +", " ")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return (
        F.when(plain.rlike(f" copyright .*{_GRANT}"), F.trim(F.regexp_replace(plain, f" copyright .*?{_GRANT}", " $1")))
        .when(lowered.rlike(_COPYRIGHT_LINE) | line.rlike(_COPYRIGHT_NAME), F.lit(""))
        .otherwise(F.trim(plain))
    )


def canonical_lines(text: Column) -> Column:
    return F.transform(F.split(F.coalesce(text, F.lit("")), "[\\r\\n]+"), canonical_line)


def canonical_text(lines: Column) -> Column:
    """All lines as one, without the names of those who give the software away."""
    joined = F.array_join(F.array_remove(lines, ""), " ")
    return F.when(joined.contains("in no event shall"), F.regexp_replace(joined, _HOLDER, "$1 $2")).otherwise(joined)


def digest(canonical: Column) -> Column:
    """The digest of a canonical text; notices that name one licence share it."""
    name = F.regexp_replace(F.regexp_replace(canonical, _OPENING, "licensed under "), _END, "")
    return F.sha2(F.when(canonical.rlike(_OPENING), name).otherwise(canonical), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The digests of the known wordings with the names of their licences."""
    known = spark.createDataFrame(notices() + texts(), "license string, text string")
    return known.select("license", digest(canonical_text(canonical_lines(F.col("text")))).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``license`` and ``notices``.

    ``license`` names the licence that is the entire text, else null. ``notices``
    lists, sorted, the licences of which an entire line is a notice or text.
    Findings belong to a row's key and text together, so rows that share a key,
    or have none, are told apart. Null and empty texts have no findings.
    """
    # The few known digests are written first: Spark then knows their size and sends them to the texts, not the reverse.
    known = saved(known, "known_licenses")
    lines = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("of"), canonical_lines(F.col(text)).alias("lines"))
    digests = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), digest(canonical_text(F.col("lines"))).alias("digest"))),
        F.transform(
            F.array_distinct(F.array_remove("lines", "")),
            lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest")),
        ),
    )
    found = (
        lines.select("key", "of", F.inline(digests))
        .join(known, "digest")
        .groupBy("key", "of")
        .agg(
            F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
        )
    )
    rows = docs.select(F.col(key).alias("row_key"), F.xxhash64(text).alias("row_of"))
    same = F.col("row_key").eqNullSafe(F.col("key")) & (F.col("row_of") == F.col("of"))
    notices = F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    return rows.join(found, same, "left").select(F.col("row_key").alias(key), "license", notices)
