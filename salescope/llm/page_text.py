"""Main text of web pages by the ratios of their tag paths.

Every text block belongs to the path of tags from the page's root to it.  Blocks
with the same path look alike on the page, so the path is judged, not the
block.  A page's paths get

* their ratios: characters and punctuation marks per block, links not counted;
* smoothed, by the mean over the path and the containers around it, so that a
  short heading or list counts with the article that it stands in;
* fused into one score: characters plus ``MARK_WEIGHT`` for each mark, lowered
  outside of ``article`` and ``main`` if the page has one;
* a threshold: paths with at least ``keep`` times the best score are content.

Tags, classes and roles that name menus, headers, footers, sidebars, notices,
adverts, forms or comments take everything inside them out, scripts and styles
included.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("template object svg math canvas audio video map select option button".split())
ASIDE = set("nav footer aside form dialog menu".split())
MAIN = {"article", "main"}
TEXT = set("p h1 h2 h3 h4 h5 h6 li pre blockquote".split())
# Start tags that end an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in a class, id or role that name something beside the main text.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
HEADER_WORDS = {"header", "masthead", "topbar"}
# A comment, an element whose content is no markup, a declaration or a tag.  One that
# never ends runs to the end of the page, so that no page is read more than once.
_REST = r"""(?P<rest%s>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|iframe)\b" + _REST % "_raw" + r".*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)" + _REST % "" + r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""(?P<name>[^\s=/]++)(?:\s*+=\s*+(?:(?P<mark>["'])(?P<quoted>.*?)(?P=mark)|(?P<plain>[^\s"']++)))?+""", re.S)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MARKS = re.compile(r"[,.;:!?、。，،]")
MARK_WEIGHT = 10
OUTSIDE = 0.1


class Page:
    """Text blocks of a page with their tag paths; paths are numbered, parents first."""

    def __init__(self, html: str):
        self.paths: dict[tuple, int] = {}
        self.parents, self.labels, self.silent = [0], [""], [False]
        self.stack = [("", 0)]
        self.open = Counter()
        self.blocks: list[tuple[int, str, int]] = []
        self.words: list[str] = []
        self.linked, self.in_link = 0, False
        done = 0
        for found in TOKEN.finditer(html):
            if found.start() > done:
                self._text(html[done : found.start()])
            done = found.end()
            if tag := found["tag"]:
                tag = tag.lower()
                if tag in INLINE:
                    self.in_link = not found["end"] if tag == "a" else self.in_link
                    continue
                self._end_block()
                if found["end"]:
                    self._end_tag(tag)
                elif tag not in VOID:
                    self._start_tag(tag, found["rest"])
        self._text(html[done:])
        self._end_block()

    def _text(self, data: str) -> None:
        if not self.silent[self.stack[-1][1]]:
            data = unescape(data)
            self.words.append(data)
            self.linked += len(data) if self.in_link else 0

    def _end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self.blocks.append((self.stack[-1][1], text, self.linked))
            self.words = []
        self.linked, self.in_link = 0, False

    def _pop(self) -> None:
        self.open[self.stack.pop()[0]] -= 1

    def _in_main(self) -> bool:
        return self.open["article"] > 0 or self.open["main"] > 0

    def _beside(self, tag: str, rest: str) -> bool:
        """Whether a tag or its names say that it holds no main text."""
        if tag in SILENT or tag in ASIDE or tag == "header" and not self._in_main():
            return True
        if not rest or tag in MAIN or tag in ("html", "body"):
            return False
        given = {a["name"].lower(): a["quoted"] or a["plain"] or "" for a in ATTRIBUTE.finditer(rest)}
        names = {w.lower() for key in ("class", "id", "role") for w in NAME.findall(given.get(key, ""))}
        return "hidden" in given or bool(names & ASIDE_WORDS) or bool(names & HEADER_WORDS) and not self._in_main()

    def _start_tag(self, tag: str, rest: str) -> None:
        while self.stack[-1][0] == "p" or self.stack[-1][0] in ENDS.get(tag, ()):
            self._pop()
        above = self.stack[-1][1]
        beside = self.silent[above] or self._beside(tag, rest)
        at = self.paths.setdefault((above, tag, beside, rest if tag not in TEXT else ""), len(self.parents))
        if at == len(self.parents):
            self.parents.append(above)
            self.labels.append(tag)
            self.silent.append(beside)
        self.stack.append((tag, at))
        self.open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self.open[tag] > 0:
            while self.stack[-1][0] != tag:
                self._pop()
            self._pop()


def main_text(html: str, keep: float = 0.2) -> str:
    """The main text of a page: blocks of its content paths in page order, one space between them."""
    page = Page(html)
    n = len(page.parents)
    own = [[0, 0] for _ in range(n)]  # score and blocks of each path
    for at, text, linked in page.blocks:
        own[at][0] += max(0, len(text) - linked) + MARK_WEIGHT * len(MARKS.findall(text))
        own[at][1] += 1
    whole = [list(o) for o in own]  # the same with everything inside it
    for at in range(n - 1, 0, -1):
        for k in (0, 1):
            whole[page.parents[at]][k] += whole[at][k]
    # Text that stands right in the page's body counts together, too.
    outer = [at == 0 or page.labels[at] in ("html", "body") for at in range(n)]
    loose = [at for at in range(n) if not outer[at] and outer[page.parents[at]] and page.labels[at] in TEXT]
    body = sum(own[at][0] for at in loose) / max(1, sum(own[at][1] for at in loose))
    main = [False] * n
    around = [(0.0, 0)] * n  # sum and number of the ratios of the containers down to here
    for at in range(1, n):
        above = page.parents[at]
        main[at] = main[above] or page.labels[at] in MAIN
        if not outer[at]:
            around[at] = (around[above][0] + whole[at][0] / max(1, whole[at][1]), around[above][1] + 1)
    has_main = any(main[at] for at, _, _ in page.blocks)
    scores = {}
    for at in {at for at, _, _ in page.blocks}:
        total, count = around[page.parents[at]]
        if not count and page.labels[at] in TEXT:
            total, count = body, 1
        scores[at] = (own[at][0] / own[at][1] + total) / (count + 1) * (OUTSIDE if has_main and not main[at] else 1)
    least = keep * max(scores.values(), default=0)
    return " ".join(text for at, text, _ in page.blocks if scores[at] >= least)


def extract_text(pages: DataFrame, keep: float = 0.2) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    Every row is read by itself and whole.  A null or empty page, and one
    without content, gives an empty text; repeated rows and null ids stay as
    they are; an empty table gives an empty result.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", keep) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(each, "page_id long, url string, text string, n_chars long")
