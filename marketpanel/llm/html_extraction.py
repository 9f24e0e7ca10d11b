"""Main text of web pages, found by comparing the pages of each site.

All pages of a host are merged into one tree of styles: a node is a path of
tags with their classes, and it records how often each text appears below it.
Text that many pages repeat says little about any of them; text of one page
only is its own. A text's importance in its node is one minus the logarithm of
its pages over that of the node's pages. Texts of low importance are removed,
each by itself, so a node that also holds unique text keeps that. Pages with
equal content count once: copies of a page don't make its text a template.

Branches whose tag or class says that they are no content (menus, footers,
adverts, forms, comments) are removed too. Inside an ``article`` or ``main``
element only the latter go, since copied articles repeat too. A branch is kept,
whatever its tag or class says, where it is a wrapper around the page's article
or a form around the whole page.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.storage import saved
from marketpanel.llm.url_filter import url_host

#: Texts below this importance are removed.
MIN_IMPORTANCE = 0.5
#: Different pages that must share a text before it counts as part of a template: two may as well quote each other.
MIN_PAGES = 3

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
#: Elements that never hold main text, even around an article.
HIDDEN_TAGS = frozenset("button iframe noscript object script select style svg template textarea title".split())
#: Elements that hold no main text unless they are wrappers.
ASIDE_TAGS = frozenset("aside dialog footer form head header menu nav".split())
#: Classes, ids and roles that mark a branch as no main text unless it is a wrapper.
ASIDE_NAMES = frozenset(
    "ad ads adv advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login menu nav navbar navigation newsletter notice popup promo related replies search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper adsbygoogle comment-form comment-list comment-respond comments-area "
    "comments-section complementary contentinfo cookie-banner cookie-consent cookie-notice disqus_thread footer-widgets "
    "left-sidebar main-menu main-nav main-navigation nav-links nav-menu newsletter-signup page-footer page-header "
    "post-comments post-navigation related-articles related-posts right-sidebar search-form share-buttons sidebar-left "
    "sidebar-right site-footer site-header site-navigation social-links social-share top-bar widget-area".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the second kind ends where one of the first begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH_SEARCH = BLOCKS - {"p"}
_SPACE = re.compile(r"\s+")
_CUT_TAG = re.compile(r"<(?:[a-zA-Z/!][^<>]*)?\Z")


def _digest(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class PageBlocks(HTMLParser):
    """Collects a page's text blocks and tells which of them lie in branches without main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Digest of the style path, inside an article, article below the last set-aside branch, hidden, innermost
        # set-aside branch, text. Articles and branches go by number; 0 is none.
        self.found: list[tuple[str, bool, int, bool, int, str]] = []
        # Tag, then as above.
        self.open: list[tuple[str, str, bool, int, bool, int]] = [("", "", False, 0, False, 0)]
        self.open_tags: Counter[str] = Counter()
        self.elements = 0
        # The branch around each branch, and those that only forms lie around.
        self.around: dict[int, int] = {}
        self.forms = {0}
        self.text: list[str] = []

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        self.text.clear()
        if text:
            self.found.append((*self.open[-1][1:], text))

    def wrapper(self) -> int:
        """The branch around the page's article, if it is longer than those outside such branches, or around all its text."""
        free = in_articles = 0
        articles: Counter[tuple[int, int]] = Counter()
        forms: Counter[int] = Counter()
        for _, inside, article, hidden, branch, text in self.found:
            if hidden:
                continue
            if not branch:
                free += len(text)
                in_articles += len(text) * inside
            elif article:
                articles[branch, article] += len(text)
            elif branch in self.forms:
                forms[branch] += len(text)
        for (branch, _), size in articles.most_common(1):
            if size > in_articles:
                return branch
        for branch, size in forms.most_common(1):
            if size > free:
                return branch
        return 0

    def blocks(self) -> list[tuple[str, bool, bool, str]]:
        """Style path, whether inside an article, whether set aside, and text of each block."""
        kept, branch = {0}, self.wrapper()
        while branch:
            kept.add(branch)
            branch = self.around[branch]
        return [(path, inside, hidden or branch not in kept, text) for path, inside, _, hidden, branch, text in self.found]

    def close_to(self, tags: set[str], until: frozenset[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self.open_tags.subtract(o[0] for o in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.close_to({"p"}, ENDS_PARAGRAPH_SEARCH)
            if tag in CLOSED_BY:
                self.close_to(CLOSED_BY[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        names = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        _, path, inside, article, hidden, branch = self.open[-1]
        self.elements += 1
        if tag in ("article", "main"):
            inside, article = True, article or self.elements
        elif tag in HIDDEN_TAGS:
            hidden = True
        elif tag not in ("html", "body") and (
            (tag in ASIDE_TAGS and not (inside and tag == "header")) or not ASIDE_NAMES.isdisjoint(names.split())
        ):
            if tag == "form" and branch in self.forms:
                self.forms.add(self.elements)
            self.around[self.elements] = branch
            article, branch = 0, self.elements
        if tag in BLOCKS or hidden or branch:
            style = re.sub(r"[\d\s]+", " ", names).strip()
            path = f"{_digest(path, tag, style):x}"
        self.open.append((tag, path, inside, article, hidden, branch))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag] > 0:
            if tag in BLOCKS:
                self.end_block()
            self.close_to({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] not in ("script", "style"):
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, bool, bool, str]]:
    """The text blocks of a page in order; a tag cut off at the end of the page is dropped."""
    parser = PageBlocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks()


def repeated_texts(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """``host`` and ``text``, the digest of style path and text, of what each site's pages repeat outside their articles."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blocks = [(path, inside, text) for path, inside, aside, text in page_blocks(page.as_py()) if not aside]
                outside = {(path, text) for path, inside, text in blocks if not inside}
                if outside:
                    content = _digest(*(text for _, _, text in blocks))
                    rows += [(site, _digest(path), _digest(path, text), content) for path, text in outside]
                    rows += [(site, _digest(path), None, content) for path in {path for path, _ in outside}]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "style", "text", "content"])

    counted = saved(
        pages.select(host, html)
        .mapInArrow(texts, "host string, style long, text long, content long")
        .distinct()
        .groupBy("host", "style", "text")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= MIN_PAGES),
        "text_pages",
    )
    nodes = counted.where("text is null").select("host", "style", F.col("pages").alias("node_pages"))
    importance = 1 - F.log("pages") / F.log("node_pages")
    return counted.where("text is not null").join(nodes, ["host", "style"]).where(importance < MIN_IMPORTANCE).select("host", "text")


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without ``html`` but with ``text``, the blocks of main text joined by empty lines.

    Every row is kept; a null or empty page has an empty text. Pages whose URL
    has no host form a site of their own. A column named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    sited = pages.withColumn("_host", url_host(F.col(url)))
    repeated = saved(repeated_texts(sited, "_host", html), "repeated_texts")
    by_host = repeated.groupBy(F.col("host").alias("_host")).agg(F.collect_list("text").alias("_repeated"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, digests in zip(batch.column(html), batch.column("_repeated"), strict=True):
                dropped = frozenset(digests.as_py() or ())
                texts.append(
                    "\n\n".join(
                        text
                        for path, inside, aside, text in page_blocks(page.as_py())
                        if not aside and (inside or not dropped or _digest(path, text) not in dropped)
                    )
                )
            columns = [batch.column(c) for c in kept] + [pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text"])

    schema = pages.select(*kept).withColumn("text", F.lit("")).schema
    return sited.join(by_host, "_host", "left").select(*kept, html, "_repeated").mapInArrow(extract, schema)
