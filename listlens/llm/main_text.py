"""The main text of web pages, found by the text and punctuation of their tag paths.

The blocks of a page (paragraphs, headings, list items and so on) are grouped by their
path of enclosing tags. Paths whose blocks hold much unlinked, punctuated text are
content, and the element that holds most of it is the article. Tags and class names only
help to choose: an element named after a sidebar is left out where there is text elsewhere,
and an <article> is chosen with less text than another element needs.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))*+)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "button", "object", "math", "canvas", "head"}
_RAW_TEXT = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end a block and begin another.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
    "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that hold what surrounds an article.
BOILERPLATE = {"nav", "aside", "footer", "form", "menu", "dialog"}
#: Words in class, id or role that mark what surrounds an article.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disclaimer disqus footer gdpr legal login menu modal nav navbar navigation newsletter notice notices pagination pager "
    "popup promo promoted promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription toolbar widget widgets".split())
_CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
_SPACE = re.compile(r"\s+")

#: Share of the best path's score that a path needs.
THRESHOLD = 0.1
SMOOTHING = 1
#: Share of its text that an element must hold outside parts with names of boilerplate.
LEAST_OUTSIDE = 0.02
#: Share of the surrounding element's text that an element needs to be the article.
SHARE_OF_ARTICLE, SHARE_OF_OTHERS = 0.3, 0.85


@dataclass(slots=True)
class _Element:
    """A block element, or an inline one, which shares its block's place."""

    tag: str
    place: int
    skipped: bool


@dataclass(slots=True)
class _Place:
    """A block element's place in the page: the numbers of the elements and of the path that it lies in."""

    tag: str
    parent: int
    path: int
    named: int
    "The innermost element around or at this one that is named or tagged as boilerplate; 0 for none."
    in_article: bool


@dataclass(slots=True)
class _Block:
    place: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    weight: float = 0


def _marked(attributes: str) -> bool:
    names = " ".join(m[1].strip("\"'") for m in _NAMES.finditer(attributes))
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    return not BOILERPLATE_NAMES.isdisjoint(words) or bool(_HIDDEN.search(attributes))


class _Page:
    """The blocks of a page with text, in page order, and the elements that they lie in.

    Every step looks at few open elements, so deeply nested pages take no longer.
    """

    def __init__(self, page: str) -> None:
        self.places = [_Place("", 0, 0, 0, False)]
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[_Block] = []
        self.stack = [_Element("", 0, False)]
        self.links = at = 0
        self.starts_block = True
        while found := _TOKEN.search(page, at):
            self._add(page[at : found.start()])
            at, tag = found.end(), (found["tag"] or "").lower()
            if found["cdata"]:
                self._add(found["cdata"])
            self.starts_block |= tag in BLOCKS
            if tag in ("br", "img", "input"):
                self._add(" ")
            if not tag or tag in VOID:
                continue
            if found["close"]:
                self._close(tag)
                continue
            self._open(tag, found["attributes"])
            if tag in _RAW_TEXT:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
        self._add(page[at:])
        for block in self.blocks:
            block.text = _SPACE.sub(" ", "".join(block.parts)).strip()
            block.linked = min(block.linked, len(block.text))
            block.weight = (len(block.text) - block.linked) * (1 + len(_PUNCTUATION.findall(block.text)))
        self.blocks = [b for b in self.blocks if b.text]

    def _add(self, text: str) -> None:
        top = self.stack[-1]
        if text and not top.skipped:
            text = html.unescape(text)
            if self.starts_block:
                self.blocks.append(_Block(top.place))
                self.starts_block = False
            self.blocks[-1].parts.append(text)
            self.blocks[-1].linked += len(text.strip()) if self.links else 0

    def _cut(self, size: int) -> None:
        self.links = max(0, self.links - sum(e.tag == "a" for e in self.stack[size:]))
        del self.stack[size:]

    def _close(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            open_tag = self.stack[i].tag
            if open_tag == tag:
                return self._cut(i)
            # An inline tag closed late doesn't close the blocks opened since.
            if tag not in BLOCKS and open_tag in BLOCKS:
                self.links -= tag == "a" and self.links > 0
                return None
            # Nor does a stray end tag within a table's cell, or that of a paragraph.
            if tag == "p" and open_tag in BLOCKS or open_tag in ("td", "th") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return None
        return None

    def _open(self, tag: str, attributes: str) -> None:
        closing = {"p", "head"} if tag in BLOCKS else set()
        closing |= _CLOSED_BY.get(tag, set())
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in closing:
                self._cut(i)
                break
            if self.stack[i].tag in BLOCKS and self.stack[i].tag not in _CLOSED_BY:
                break
        top = self.stack[-1]
        around, place = self.places[top.place], top.place
        self.links += tag == "a"
        if tag in BLOCKS:
            place = len(self.places)
            is_named = tag in BOILERPLATE or tag == "header" and not around.in_article or tag not in ("html", "body", "article", "main") and _marked(attributes)
            path = self.paths.setdefault((around.path, tag), len(self.paths) + 1)
            self.places.append(_Place(tag, top.place, path, place if is_named else around.named, around.in_article or tag in ("article", "main")))
        self.stack.append(_Element(tag, place, top.skipped or tag in RAW or tag not in BLOCKS and _marked(attributes)))


def _path_scores(page: _Page, blocks: list[_Block]) -> dict[int, float]:
    """Each path's unlinked text per block, times its punctuation, smoothed with its neighbours."""
    weights: dict[int, list[float]] = {}
    for b in blocks:
        weights.setdefault(page.places[b.place].path, []).append(b.weight)
    ratio = {path: sum(w) / len(w) for path, w in weights.items()}
    parent = {path: above for (above, _), path in page.paths.items()} | {0: 0}
    order, smooth = list(ratio), {}
    for i, path in enumerate(order):
        # A path keeps its own ratio where that is higher, and is lifted by neighbours in the same element.
        same = [ratio[n] for n in order[max(0, i - SMOOTHING) : i + SMOOTHING + 1] if parent[n] == parent[path]]
        smooth[path] = max(ratio[path], sum(same) / len(same))
    return smooth


def _sums(page: _Page, own: list[float], above: Callable[[int], int]) -> tuple[list[float], dict[int, int]]:
    """What each element holds with all inside it, and the part inside it that holds most."""
    total, largest = own.copy(), {}
    for i in range(len(own) - 1, 0, -1):
        if total[i] and (outer := above(i)) != i:
            total[outer] += total[i]
            if total[i] >= total[largest.get(outer, i)]:
                largest[outer] = i
    return total, largest


def _without_boilerplate(page: _Page) -> tuple[int, list[_Block]]:
    """The blocks outside elements named as boilerplate, or, if they hold next to nothing, those of the largest such element."""
    places = page.places
    own = [0.0] * len(places)
    for b in page.blocks:
        # Sentences count more than other text, and an article's most, as a short one may have a long sidebar.
        length = len(b.text) - b.linked
        own[places[b.place].named] += length * (10 if places[b.place].in_article else 1) * (1 if b.weight > length else 0.1)
    total, largest = _sums(page, own, lambda i: places[places[i].parent].named)
    region = 0
    while region in largest and own[region] < LEAST_OUTSIDE * total[region] and places[largest[region]].tag not in BOILERPLATE:
        region = largest[region]
    return region, [b for b in page.blocks if places[b.place].named == region]


def extract_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them.

    Menus, headers and footers of the site, sidebars, notices, adverts, forms, scripts,
    comments and markup are left out. Character references are decoded, and white space
    inside a block becomes one space. A page without such text gives an empty text.

    Paths with a share of the best path's score are content. The article is the innermost
    element that holds nearly all of it, and everything in it belongs to the text, short
    list items and links included. Lists of links before and after the content of a page
    without an article element are menus.
    """
    parsed = _Page(page or "")
    places = parsed.places
    element, blocks = _without_boilerplate(parsed)
    scores = _path_scores(parsed, blocks)
    least = THRESHOLD * max(scores.values(), default=0)
    is_content = [b.weight > 0 and scores[places[b.place].path] >= least for b in blocks]
    own = [0.0] * len(places)
    for b, content in zip(blocks, is_content, strict=True):
        own[b.place] += b.weight * content
    total, largest = _sums(parsed, own, lambda i: places[i].parent)
    article, inner = element, element
    while inner in largest:
        outer, inner = inner, largest[inner]
        if places[inner].tag in ("article", "main") and total[inner] >= SHARE_OF_ARTICLE * total[article]:
            article = inner
        elif total[inner] < SHARE_OF_OTHERS * total[outer]:
            break
        elif places[inner].tag in ("div", "section", "td") and not places[article].in_article and own[outer] == 0:
            article = inner
    inside = [False] * len(places)
    inside[article] = True
    for i in range(article + 1, len(places)):
        inside[i] = inside[places[i].parent]
    held = [i for i, b in enumerate(blocks) if inside[b.place]]
    content = [i for i in held if is_content[i]]
    if not places[article].in_article and content:
        held = [i for i in held if content[0] < i < content[-1] or is_content[i] or 2 * blocks[i].linked < len(blocks[i].text)]
    # A heading right before the article belongs to it.
    while held and held[0] and places[blocks[held[0] - 1].place].tag in _HEADINGS:
        held.insert(0, held[0] - 1)
    return "\n\n".join(blocks[i].text for i in held)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            texts = [extract_text(x) for x in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """extract_text() of every page, from its whole html.

    pages: page_id, url, html; other columns are ignored. Returns a row per input row:
    page_id, url, text, n_chars (its characters). A null html is an empty page, whose text
    is empty; nulls in the other columns are kept.
    """
    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint")
