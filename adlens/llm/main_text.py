"""Extract the main text of web pages.

The standard library's streaming parser turns a page into lines, one for each block of
text. A line's text-to-tag ratio, smoothed over its neighbours with a Gaussian, is high
inside an article and low in menus and link lists. Lines above a threshold form clusters,
and the article or main element that holds nearly all clustered text is the content region,
or else the innermost container that holds all of it.
The region keeps its short lines too; what its markup names as a menu, notice, advert,
form or reader comment is left out, unless that element wraps the content itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that can be the content region.
CONTAINERS = frozenset("article body center div html main section table td".split())
#: Elements whose text is never content.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer head iframe math menu nav noscript object script search "
    "select style svg template textarea title video".split()
)
#: Elements that end an open element of the same group.
ENDS_OPEN = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id or role that mark what surrounds an article.
MARKS = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice notices notification overlay pager pagination paywall popup promo promoted "
    "promotion recommended related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription teaser toolbar widget".split()
)
#: Words that leave the meaning of a mark beside them: a comment list is comments, but a page with a sidebar is none.
NEUTRAL = frozenset("area bar block body box container form group inner items links list outer section thread title wrap wrapper".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class _Mark:
    """An element whose markup names it as no content, which it may still wrap."""

    containers: tuple[int, ...]  # those around it
    plain: bool = False  # a name has no other meaning
    titled: bool = False  # it is or holds an article, main or h1 element, not counting those of plain ones in it


@dataclass
class _Line:
    """A block's text in parts, each with the numbers of the marked elements around it."""

    parts: list[tuple[tuple[int, ...], str]]
    tags: int
    containers: tuple[int, ...]
    heading: bool

    def text(self, opened: set[int]) -> str:
        """The text that stands in no marked element but those ``opened``."""
        return " ".join("".join(text for marks, text in self.parts if opened.issuperset(marks)).split())


class _Lines(HTMLParser):
    """Collects lines, marked elements and containers."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.text: list[tuple[tuple[int, ...], str]] = []
        self.tags = 0
        self.open: list[tuple[str, bool, bool]] = []  # name, and whether it began a skipped part or is marked
        self.marked: list[_Mark] = []
        self.marks: tuple[int, ...] = ()
        self.skipping = 0
        self.articles = 0
        self.containers: tuple[int, ...] = ()
        self.made = 0
        self.whole: set[int] = set()  # containers that are an article or main element

    def end_line(self) -> None:
        if any(text and not text.isspace() for _, text in self.text):
            heading = bool(self.open) and self.open[-1][0] in HEADINGS
            self.lines.append(_Line(self.text, self.tags, self.containers, heading))
            self.tags = 0
        self.text = []

    def skips(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED or tag == "header" and not self.articles:
            return True
        if tag in ("html", "body", "main"):
            return False
        return any(
            name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and value and _HIDDEN.search(value)
            for name, value in attrs
        )

    def mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Mark | None:
        """The mark of an element, if its name or attributes give it one."""
        if tag in ("html", "body", "main"):
            return None
        found = _Mark(self.containers) if tag == "form" else None
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for token in value.split():
                    words = {x.lower() for x in _WORDS.findall(token)}
                    named = {x for x in words if x in MARKS or x == "header" and not self.articles}
                    if named:
                        found = found or _Mark(self.containers)
                        found.plain |= words - named <= NEUTRAL
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(((), " "))
        if tag in VOID:
            return
        if tag in ENDS_OPEN:
            self.close_open(tag)
        skipped = self.skips(tag, attrs)
        mark = None if skipped or self.skipping else self.mark(tag, attrs)
        if mark:
            self.marks += (len(self.marked),)
            self.marked.append(mark)
        if tag in ("article", "h1", "main") and not (skipped or self.skipping or mark and mark.plain):
            for m in reversed(self.marks):
                self.marked[m].titled = True
                if self.marked[m].plain:
                    break
        self.open.append((tag, skipped, mark is not None))
        self.skipping += skipped
        self.articles += tag == "article"
        if tag in CONTAINERS:
            self.made += 1
            self.containers += (self.made,)
            if tag in ("article", "main"):
                self.whole.add(self.made)

    def close_open(self, tag: str) -> None:
        """End an open element that ``tag`` can't stand in, up to the nearest container or list."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in ENDS_OPEN[tag]:
                self.pop(i)
                return
            if name in CONTAINERS and name != "td" or name in ("ul", "ol", "dl", "blockquote", "select"):
                return

    def pop(self, at: int) -> None:
        for tag, skipped, marked in self.open[at:]:
            self.skipping -= skipped
            if marked:
                self.marks = self.marks[:-1]
            self.articles -= tag == "article"
            if tag in CONTAINERS:
                self.containers = self.containers[:-1]
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.pop(i)
                return
            if self.open[i][0] in CONTAINERS and tag not in BLOCKS:
                return  # a stray inline end tag

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append((self.marks, data))


def smoothed(ratios: list[float], sigma: float) -> list[float]:
    """Ratios averaged over their neighbours with Gaussian weights."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-((k / sigma) ** 2) / 2) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(ratios)):
        near = range(max(0, i - reach), min(len(ratios), i + reach + 1))
        total = sum(weights[j - i + reach] for j in near)
        out.append(sum(ratios[j] * weights[j - i + reach] for j in near) / total)
    return out


def clusters(lines: list[tuple[str, int]], sigma: float, threshold: float) -> list[bool]:
    """Whether each line (text, tags) is dense enough to belong to a cluster."""
    ratios = smoothed([len(text) / max(tags, 1) for text, tags in lines], sigma)
    least = threshold * sum(ratios) / max(len(ratios), 1)
    return [ratio >= least for ratio in ratios]


def wrappers(page: _Lines, sigma: float, threshold: float, share: float) -> set[int]:
    """Numbers of the marked elements that wrap the content.

    Three signs tell a wrapper from comments or notices: it has an article, main or h1 element,
    its name says more than the mark, and no article elsewhere has clustered text. With two of
    them it must hold at least ``share`` of the clustered text, headings and other marked
    elements aside, and with all three half of it.
    """
    opened: set[int] = set()
    if not page.marked:
        return opened
    every = set(range(len(page.marked)))
    texts = [line.text(every) for line in page.lines]
    dense = clusters([(text, line.tags) for text, line in zip(texts, page.lines, strict=True)], sigma, threshold)
    while True:
        free, held, articles = 0, dict.fromkeys(every - opened, 0), set()
        for line, is_dense in zip(page.lines, dense, strict=True):
            if is_dense and not line.heading:
                for marks, text in line.parts:
                    closed = next((m for m in marks if m not in opened), None)
                    if closed is not None:
                        held[closed] += len(text)
                    elif not text.isspace():
                        free += len(text)
                        articles |= page.whole.intersection(line.containers)
        fit = []
        for m, size in held.items():
            mark = page.marked[m]
            signs = mark.titled + (not mark.plain) + articles.issubset(mark.containers)
            if size and signs >= 2 and size >= (share if signs == 2 else 0.5) * (size + free):
                fit.append((signs, size, m))
        if not fit:
            return opened
        opened.add(max(fit)[2])


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 0.5, share: float = 0.8) -> str:
    """The main text of one page, its blocks separated by an empty line.

    Lines with a smoothed ratio of at least ``threshold`` times the page's mean are
    clustered. The outermost article or main element that holds at least ``share`` of their
    text is the content region; without one, it is the innermost container that holds all of
    it. A page without text gives an empty string.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    opened = wrappers(page, sigma, threshold, share)
    lines, tags = [], 0
    for line in page.lines:
        tags += line.tags
        if text := line.text(opened):
            lines.append((text, tags, line.containers))
            tags = 0
    held: dict[int, int] = {}
    total = 0
    for (text, _, containers), is_dense in zip(lines, clusters([x[:2] for x in lines], sigma, threshold), strict=True):
        if is_dense:
            total += len(text)
            for c in containers:
                held[c] = held.get(c, 0) + len(text)
    # Containers are numbered as they open: the first is the outermost, the last the innermost.
    region = min((c for c in page.whole if held.get(c, 0) >= share * total), default=None)
    if region is None:
        region = max((c for c, size in held.items() if size == total), default=None)
    return "\n\n".join(text for text, _, containers in lines if region is None or region in containers)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text (empty if none) and n_chars.

    A null html is an empty page. Repeated rows are extracted each, and other columns are
    left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
