"""Column expressions for post text: white space, length, tokens and asset tags.

All are built-in Spark expressions (JVM side, inside whole-stage codegen); no
Python runs per row. Lengths and cuts count Unicode code points, which is what
Spark's ``length`` and ``substring`` count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.config import ASSETS

# Characters treated as white space: the Unicode White_Space property plus the
# separators U+001C-U+001F, i.e. what Python's str.strip() and str.split()
# remove. Zero-width characters such as U+200B are not white space.
WHITE_SPACE_CODE_POINTS: tuple[int, ...] = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)
WHITE_SPACE_RUN = "[" + "".join(f"\\u{c:04X}" for c in WHITE_SPACE_CODE_POINTS) + "]+"


def strip_white_space(text: Column) -> Column:
    """Remove white space at both ends (linear ``btrim``, not a regex)."""
    return F.btrim(text, F.lit(WHITE_SPACE_CHARS))


def cut(text: Column, max_chars: int) -> Column:
    """The first ``max_chars`` code points."""
    return F.substring(text, 1, max_chars)


def tokens(text: Column) -> Column:
    """White-space-separated tokens, empty pieces dropped."""
    return F.filter(F.split(text, WHITE_SPACE_RUN), lambda t: t != F.lit(""))


def mention_pattern(assets: Sequence[str] = ASSETS) -> str:
    """One regex that finds every mention of any asset.

    A mention of symbol S is ``$S`` or ``#S`` (no right boundary, so ``#solana``
    mentions SOL), or S with no letter, digit or underscore of any script on
    either side. Case is ignored.
    """
    alternatives = "|".join(assets)
    word = r"[\p{L}\p{N}_]"
    return f"(?iu)[$#](?:{alternatives})|(?<!{word})(?:{alternatives})(?!{word})"


def tag_asset(text: Column, assets: Sequence[str] = ASSETS) -> Column:
    """The first asset in list order that the text mentions, else NULL.

    List order decides, not the position or form of the mention: "$ETH beats
    btc" is BTC. The text is scanned once: every mention is extracted in one
    regex pass, mapped to its list position, and the smallest position wins.
    No symbol is a prefix of another, so the left-to-right scan of
    non-overlapping matches finds every mentioned symbol.
    """
    order = F.array(*[F.lit(a) for a in assets])
    found = F.regexp_extract_all(text, F.lit(mention_pattern(assets)), 0)
    positions = F.transform(
        found,
        lambda m: F.array_position(order, F.upper(F.lower(F.regexp_replace(m, r"^[$#]", "")))),
    )
    first = F.array_min(F.filter(positions, lambda p: p > 0))
    # try_element_at yields NULL for a NULL position (no mention), so no
    # CASE around it repeats the regex. Plain element_at returns the last
    # element there when the position comes from array_min of an empty array.
    return F.try_element_at(order, first.cast("int"))


def keyword_assets(text: Column, assets: Sequence[str] = ASSETS) -> Column:
    """Assets whose keyword (``#S``, ``$S`` or ``S``) equals a whole token, ignoring case.

    Returns a distinct array of symbols, in list order. The text is split once;
    ``array_intersect`` keeps the first array's order.
    """
    order = F.array(*[F.lit(a) for a in assets])
    symbols = F.transform(
        tokens(text),
        lambda t: F.upper(F.lower(F.when(t.rlike(r"^[$#]"), F.substring(t, 2, 1 << 30)).otherwise(t))),
    )
    return F.array_intersect(order, symbols)
