"""Main text of web pages by scoring the element tree.

Paragraphs give points for their length and commas to their parent and, halved,
to the element above; link density discounts them.  The element with most points
holds the article; its neighbours with comparable points belong to it, also
those around the elements it lies in, and so do the paragraphs and headings
between them.  What is boilerplate by its element or by its class is never read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never article text.
SKIPPED = frozenset("script style noscript template head title nav header footer aside form button select option textarea input iframe object svg canvas dialog menu".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Names in class, id or role that mark boilerplate; a name counts as a whole, with the usual words of place and kind around it.
BOILERPLATE = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|article|entry|social|cookie|user)[_-])*"
    r"(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|comments?|disqus|replies|cookies?|consent|notices?|newsletter|subscribe|popup|modal|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|header|footer|masthead|related|share|sharing|social|widget|login|search|complementary|contentinfo)"
    r"(?:[_-](?:area|banner|bar|block|box|buttons?|container|form|items?|left|links?|list|menu|notice|posts?|right|section|signup|slot|thread|top|unit|widget|wrapper|\d+))*(?=$|\s)",
    re.I,
)
#: Discussions may be longer than the article they belong to.
_DISCUSSION = re.compile(r"comment|disqus|replies", re.I)
#: Skipped elements that some pages put around everything.
_WRAPPERS = frozenset("form header footer aside nav dialog menu".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")
_SENTENCE_ENDS = ".!?:…。！？؟।\"'”’»)"
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are text of their own, not parts of a page's layout.
_PROSE = _HEADINGS | frozenset("p pre blockquote ul ol dl table figure".split())


#: Scripts, comments and the like, or a stretch of text long enough for a paragraph.
_STRETCH = re.compile(r"<(script|style|noscript|template|textarea|title|iframe)\b.*?</\1|<!--.*?-->|>([^<>]{40,})", re.S | re.I)
#: Elements whose end tag may be left out: those that end them by starting, and those they lie in.
_IMPLIED = {
    "li": ("li", "ul|ol|menu"), "dd": ("dd|dt", "dl"), "dt": ("dd|dt", "dl"), "option": ("option|optgroup", "select|datalist"),
    "td": ("td|th|tr|tbody|tfoot", "table"), "th": ("td|th|tr|tbody|tfoot", "table"), "tr": ("tr|tbody|tfoot", "table"),
}
_ENDS_P = "|".join(sorted(BLOCKS | SKIPPED & frozenset("nav header footer aside form dialog menu".split()) - {"p"}, key=len, reverse=True))
_HEAD_END = re.compile(r"<(script|style|title|noscript|template)\b.*?</\1[^>]*>|<!--.*?-->|(</head[^>]*>)|(<(?!(?:meta|link|base|script|style|title|noscript|template)\b)[a-z])", re.S | re.I)


class _Stretches:
    """Where a page's long stretches of text are."""

    def __init__(self, html: str) -> None:
        found = [(m.start(2), len(m.group(2))) for m in _STRETCH.finditer(html) if m.group(2)]
        self.starts = [at for at, _ in found]
        self.sums = [0, *accumulate(n for _, n in found)]

    def most_in(self, start: int, end: int) -> bool:
        return 2 * (self.sums[bisect_left(self.starts, end)] - self.sums[bisect_left(self.starts, start)]) > self.sums[-1]


class _Element:
    __slots__ = ("name", "parent", "score", "total", "length", "linked", "ended")

    def __init__(self, name: str, parent: _Element | None) -> None:
        self.name, self.parent = name, parent
        self.score, self.total, self.length, self.linked, self.ended = 0.0, 0.0, 0, 0, False


def _blocks(html: str) -> tuple[list[tuple[_Element, str, int]], list[_Element]]:
    """The page's text blocks in order, each with its element and linked characters, and all elements."""
    root = _Element("#page", None)
    elements, blocks, stack = [root], [], [root]
    text: list[str] = []
    linked, in_link, at = 0, 0, 0
    stretches = None

    def finish() -> None:
        nonlocal linked
        joined = _SPACE.sub(" ", unescape("".join(text))).strip()
        if joined:
            holder = stack[-1]
            while holder.name not in BLOCKS and holder.parent is not None:
                holder = holder.parent
            blocks.append((holder, joined, min(linked, len(joined))))
        text.clear()
        linked = 0

    def close(name: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name == name:
                del stack[depth:]
                return

    while True:
        token = _TOKEN.search(html, at)
        piece = html[at : token.start() if token else len(html)]
        if piece:
            text.append(piece)
            linked += len(piece) if in_link else 0
        if not token:
            break
        at = token.end()
        name = (token.group(2) or "").lower()
        if not name:
            continue
        if token.group(1):
            if name in BLOCKS:
                finish()
            if name == "a":
                in_link = 0
            close(name)
            continue
        attributes = token.group(3)
        marks = [a or b or c for a, b, c in _MARKS.findall(attributes)] if name not in ("html", "body", "article", "main") else []
        skipped, end = name in SKIPPED or any(map(BOILERPLATE.search, marks)), at
        if skipped and name not in VOID and not attributes.endswith("/"):
            end = _end_of(html, name, at)
            if (name in _WRAPPERS or name not in SKIPPED) and not any(map(_DISCUSSION.search, marks)):
                stretches = stretches or _Stretches(html)
                skipped = not stretches.most_in(at, end)
        if skipped:
            if name in BLOCKS or name in SKIPPED:
                finish()
            at = end
            continue
        if name in BLOCKS:
            finish()
            if name in ("p", "li", "td", "th", "tr", "dd", "dt") or name in BLOCKS and stack[-1].name == "p":
                _close_implied(stack, name)
        elif name == "br":
            text.append(" ")
        if name == "a":
            in_link = 1
        if name not in VOID:
            element = _Element(name, stack[-1])
            stack.append(element)
            elements.append(element)
    finish()
    return blocks, elements


def _close_implied(stack: list[_Element], name: str) -> None:
    """End an open paragraph, list item or cell that the new element cannot be inside."""
    limits = {"li": ("ul", "ol"), "td": ("tr", "table"), "th": ("tr", "table"), "tr": ("table",), "dd": ("dl",), "dt": ("dl",)}.get(name, ())
    ended = {"td": ("td", "th"), "th": ("td", "th"), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "li": ("li",), "tr": ("tr",)}.get(name, ("p",))
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].name in ended:
            del stack[depth:]
            return
        if stack[depth].name in limits or name not in ("li", "td", "th", "tr", "dd", "dt") and stack[depth].name in BLOCKS:
            return


def _end_of(html: str, name: str, at: int) -> int:
    """Where the element that starts before ``at`` ends, nested ones of its name included, by an end tag or by what implies it."""
    if name == "head":
        end = next((m for m in _HEAD_END.finditer(html, at) if m.group(2) or m.group(3)), None)
        return len(html) if end is None else end.end() if end.group(2) else end.start()
    if name == "p":
        end = re.compile(rf"(</p\s*>)|</?(?:p|{_ENDS_P})(?=[\s/>])", re.I).search(html, at)
        return len(html) if end is None else end.end() if end.group(1) else end.start()
    if name in _IMPLIED:
        enders, holders = _IMPLIED[name]
        depth = 0
        for tag in re.compile(rf"<(/?)(?:({holders})|({enders}))(?=[\s/>])[^>]*>?", re.I).finditer(html, at):
            if tag.group(2):
                depth += -1 if tag.group(1) else 1
                if depth < 0:
                    return tag.start()
            elif not depth:
                return tag.end() if tag.group(1) and tag.group(3).lower() == name else tag.start()
        return len(html)
    if name in ("script", "style", "textarea", "title", "noscript", "template", "iframe"):
        end = re.compile(rf"</{name}[^>]*>?", re.I).search(html, at)
        return end.end() if end else len(html)
    depth = 1
    for tag in re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>?", re.I).finditer(html, at):
        depth += -1 if tag.group(1) else 1
        if not depth:
            return tag.end()
    return len(html)


def _reads_as_text(length: int, linked: int, ended: bool) -> bool:
    """Whether text is prose by itself: long with few links, or a short sentence without any."""
    return linked < length / 4 if length >= 80 else ended and not linked


def _around(best: _Element, elements: list[_Element], enough: float) -> tuple[set[int], set[int]]:
    """The elements beside ``best`` and beside those it lies in that belong to the article, and those it lies in.

    The article reaches up to the highest element with another part of
    comparable points, or to the parent of ``best``.
    """
    children: dict[int, list[_Element]] = {}
    for element in elements:
        if element.length and element.parent is not None:
            children.setdefault(id(element.parent), []).append(element)
    levels, top, branch = [], 1, best
    while branch.parent is not None:
        beside = [e for e in children[id(branch.parent)] if e is not branch]
        levels.append((branch, beside))
        if any(e.name not in _PROSE and e.total * (1 - e.linked / e.length) >= enough for e in beside):
            top = len(levels)
        branch = branch.parent
    kept, holders = set(), set()
    for branch, beside in levels[:top]:
        holders.add(id(branch.parent))
        for e in beside:
            own = e.name in _PROSE or e.name == branch.name
            if e.total * (1 - e.linked / e.length) >= enough or own and _reads_as_text(e.length, e.linked, e.ended or e.name in _HEADINGS):
                kept.add(id(e))
    return kept, holders


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by single spaces; empty for no text."""
    if not html:
        return ""
    blocks, elements = _blocks(html)
    if not blocks:
        return ""
    for holder, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        share, element = 1.0, holder if holder.name not in ("p", "pre", "td", "li", "h1", "h2", "h3", "h4", "h5", "h6") else holder.parent
        for _ in range(2):
            if element is not None:
                element.score += points * share
                element, share = element.parent, share / 2
        while holder is not None:
            holder.total += points
            holder.length += len(text)
            holder.linked += linked
            holder.ended = text[-1] in _SENTENCE_ENDS
            holder = holder.parent
    density = {id(e): 1 - e.linked / e.length for e in elements if e.length}
    best = max((e for e in elements if e.length), key=lambda e: e.score * density[id(e)])
    enough = best.score * density[id(best)] / 5
    parent = best.parent
    kept, holders = {id(best)}, set()
    whole = best
    while whole is not None and whole.name != "article":
        whole = whole.parent
    if whole is None:
        around, holders = _around(best, elements, enough)
        kept |= around
    else:  # an article is kept whole when the best element is a part of it
        kept |= {id(whole)} | {id(e) for e in elements if parent is not None and e.parent is parent and e.length and e.score * density[id(e)] >= enough}
    out = []
    for holder, text, linked in blocks:
        if id(holder) in holders and _reads_as_text(len(text), linked, text[-1] in _SENTENCE_ENDS):
            out.append(text)
            continue
        element = holder
        while element is not None and id(element) not in kept:
            element = element.parent
        if element is not None:
            out.append(text)
    return " ".join(out)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages`` (page_id, url, html).

    The whole page is read.  NULL and empty pages and pages without text give
    an empty text; unclosed elements end with the page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", F.col("html")).mapInArrow(run, "page_id long, url string, text string, n_chars long")
