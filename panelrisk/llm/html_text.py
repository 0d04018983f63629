"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element with text becomes a line, and
elements that never hold article text (menus, adverts, forms, scripts, comments
...) are left out.  Summed over a sliding window of lines, the text length,
links not counted, surges where running text starts and dives to nothing where
several lines of links follow each other, as in a menu without any name.  The
text between a surge and the next dive is one stretch.  The longest stretch is
the article's, with all others of the same article element or of some length.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
NESTED_WRAPPERS = 5  # elements around each other that are named like a sidebar and yet hold the page's text
SHORT_STRETCH = 0.2  # of the longest stretch; shorter ones outside the article element are slogans, notices and the like

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                  r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=(?:\s*(?:\"[^\"]*\"|'[^']*'))?)*+)>|<[!?][^>]*>", re.S | re.I)  # quotes count after an equals sign only
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
_LEGAL = re.compile(r"\s*(?:©|\(c\)\s|copyright\b)", re.I)
_BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
                    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NEVER_TEXT = frozenset("nav footer aside form button select menu dialog".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Class names that hold one of these words, but not those that only say what the element has, such as "has-sidebar".
_NOT_ARTICLE = re.compile(r"(?:^|\s)(?!(?:has|have|with|without|no|is|not)[_-])(?:[^\s_-]+[_-]+)*?(?:ads?|adverts?|advertisement|advertorial|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|"
                          r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|site-header|toolbar|share|sharing|social|related|recommended|widget|"
                          r"comments?|comment-list|replies|disqus|respond|search|login|pagination|pager|contentinfo|complementary|skip-link)(?=$|[\s_-])", re.I)


class _Page:
    """The lines of a page, the text length of each without links, and the article element it lies in (0: none)."""

    def __init__(self, html: str, kept: frozenset[int] = frozenset()):
        """``kept`` has the places of elements that are not left out by their name."""
        self.lines: list[str] = []
        self.weights: list[int] = []
        self.articles: list[int] = []
        self.left_out: dict[int, int] = {}  # text lengths of the elements left out by their name
        text: list[str] = []
        weight = at = seen = 0
        skipped: list[str] = []  # open elements from the outermost left-out one inwards
        named_at = None
        article = link = heading = 0

        def end_line():
            nonlocal text, weight
            line = " ".join(unescape("".join(text)).split())
            if line:
                self.lines.append(line)
                self.weights.append(weight)
                self.articles.append(seen if article else 0)
            text, weight = [], 0

        def add(piece: str):
            nonlocal weight
            length = 0 if link and not heading else len(piece.strip())  # titles often link to their page
            if skipped:
                if named_at is not None:
                    self.left_out[named_at] += length
            elif piece:
                text.append(piece)
                weight += length

        end = html.rfind(">") + 1  # no tag ends behind it
        m = None
        for m in _TAG.finditer(html, 0, end):
            add(html[at:m.start()])
            at = m.end()
            closing, tag = m[2], (m[3] or "").lower()
            if not tag:
                continue
            if tag == "a":
                link = 0 if closing else 1
            if skipped:
                if closing and tag in skipped:
                    del skipped[len(skipped) - 1 - skipped[::-1].index(tag):]
                elif not closing and tag == skipped[0]:
                    skipped.append(tag)
                continue
            if tag in _BLOCKS:
                end_line()
            elif tag == "br":
                text.append(" ")
            if tag in _HEADINGS:
                heading = 0 if closing else 1
            elif tag in ("article", "main"):
                article = max(0, article + (-1 if closing else 1))
                seen += article == 1 and not closing
            if closing or tag in _EMPTY:
                continue
            named = tag not in ("html", "body", "article", "main") and m.start() not in kept and any(_NOT_ARTICLE.search(x.strip("\"'")) for x in _NAMED.findall(m[4]))
            if tag in _NEVER_TEXT or named or tag == "header" and not article:
                end_line()
                skipped.append(tag)
                named_at = m.start() if named and tag not in _NEVER_TEXT else None
                if named_at is not None:
                    self.left_out[named_at] = 0
        open_end = m is not None and m.end() == end and (m[0].startswith("<!--") and not m[0].endswith("-->") or m[1] and not re.search(r"</\w+\s*>\Z", m[0]))
        if not open_end:  # of a comment or script
            rest = _CUT_OFF.search(html, max(at, end))
            add(html[at:rest.start() if rest else len(html)])
        end_line()


def main_text(html: str) -> str:
    """The article of one page: its blocks in page order, joined by an empty line; empty if there is none."""
    page, kept = _Page(html), frozenset()
    # without an article element, one that holds most of the page's text is its content, whatever it is called
    for _ in range(NESTED_WRAPPERS):
        large = {at for at, size in page.left_out.items() if size > 2 * (sum(page.weights) + sum(page.left_out.values()) - size)}
        if any(page.articles) or not large:
            break
        kept |= large
        page = _Page(html, kept)
    weights = np.array(page.weights, np.int64)
    if not weights.any():
        return ""
    window = np.convolve(weights, np.ones(WINDOW_LINES, np.int64))  # of the lines up to each one
    dives = np.flatnonzero(window[WINDOW_LINES - 1:len(weights)] == 0)
    links = np.zeros(len(weights), bool)
    links[(dives[:, None] + np.arange(WINDOW_LINES)).ravel()] = True
    stretch = np.cumsum(np.r_[True, links[1:] != links[:-1]]) - 1
    sizes = np.bincount(stretch, weights)
    articles = np.array(page.articles)
    longest = int(sizes.argmax())
    own = set(articles[stretch == longest].tolist()) - {0}
    chosen = np.flatnonzero((sizes[stretch] >= max(1, SHORT_STRETCH * sizes[longest])) | np.isin(articles, list(own)))
    chosen = chosen[weights[chosen] > 0]
    first, last = int(chosen[0]), int(chosen[-1])
    while last > first and _LEGAL.match(page.lines[last]) and not articles[last]:
        last -= 1
    return "\n\n".join(page.lines[first:last + 1])


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of each page and its length in code points as ``n_chars``.

    Null and empty pages, and pages without running text, give an empty string.  The whole page is read,
    whatever its length.  Existing columns of these names are replaced.
    """
    pages = pages.drop(*({text_column, "n_chars"} - {html_column}))

    @F.pandas_udf("string")
    def extract(html):
        return html.map(lambda x: main_text(x) if x else "")

    return pages.withColumn(text_column, extract(F.col(html_column))).withColumn("n_chars", F.length(text_column).cast("long"))
