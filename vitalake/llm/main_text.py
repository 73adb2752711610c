"""The main text of web pages, by the distribution of text over lines.

Markup is stripped to lines, one per block element, each with the length of its
text outside links. These lengths are summed over a sliding window of lines.
Where the sum surges above half the page's mean a stretch of text begins, where
it dives below a stretch ends; the stretch with most text is the page's core.
The main text is all that the element around the core holds, so its short first
and last lines belong to it, and boxes in its middle do not cut it in two.

Elements that never hold an article (menus, forms, adverts, reader comments, ...)
have lines of length 0 and are left out. Text that a page marks as an article
weighs more than other text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines in the sliding window: shorter gaps do not end a text.
WINDOW = 3
#: How much more a letter counts that stands in an article or main element.
MARKED_WEIGHT = 3

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""", re.DOTALL)
#: Elements whose content is not markup; it ends with their own end tag alone.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_NEVER_MAIN = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "header"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_MAIN = {"article", "main"}
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that may be left out for what their class, id or role says.
_NAMED = {"div", "section", "ul", "ol", "table", "p", "article"}
#: Elements that end where the next of their kind begins.
_ENDS_ITSELF = {"li", "td", "th", "tr", "dt", "dd", "option"}
_STARTS_TEXT = {"div", "section", "article", "main", "p", "h1", "h2", "h3"}
_DIVISIONS = {"div", "section", "td"}
_WHOLE_PAGE = {"", "html", "body"}
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENTS = {"comment", "comments", "disqus", "reply", "replies"}
_BESIDE = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary contentinfo cookie cookies consent footer header login masthead menu modal nav navbar navigation"
    " newsletter notice popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: With these words a name says what is around, below or absent, not what the element is.
_STATES = set("with has have no not without open opened closed enabled disabled allowed".split())
_TITLED = {"post", "article", "entry", "content"}
_HIDDEN = re.compile(r"""\shidden(?:[\s=/]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)


def main_text(html: str) -> Column:
    """The main text of an HTML column, its blocks joined by blank lines.

    Character references are decoded and white space within a block becomes one
    space. A null, empty or text-free page has an empty text; repeated pages each
    have theirs. The time taken grows with the page's length, however broken its
    markup: an element that is never closed ends with the one around it.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([extract_main_text(page.as_py() or "") for page in pages], pa.string())

    return extract(F.col(html).cast("string"))


@dataclass(slots=True)
class Element:
    """An element of a page, in the outermost article (or else main element) ``article``.

    ``kind`` says how it holds main text: see :func:`_kind`.
    """

    name: str
    parent: Element | None
    kind: str = "text"
    article: Element | None = None
    depth: int = 0
    closed: bool = False
    holds_text: bool = True


@dataclass(slots=True)
class Line:
    text: str
    outside_links: int
    element: Element


def extract_main_text(html: str) -> str:
    return "\n\n".join(line.text for line in main_lines(*page_lines(html)))


def page_lines(html: str) -> tuple[list[Line], list[Element]]:
    """The page's text, one line per block, and its elements, each after the one around it."""
    here = Element("", None)
    elements, lines = [here], []
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    at, linked, in_link = 0, 0, False

    def end_line() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            lines.append(Line(text, max(len(text) - linked, 0), here))
        parts.clear()

    while match := _TOKEN.search(html, at):
        if match.start() > at:
            parts.append(html[at : match.start()])
            linked += in_link * len(parts[-1])
        at = match.end()
        name, closing, empty = (match[2] or "").lower(), match[1] == "/", (match[3] or "").endswith("/")
        if name in _RAW:
            if not closing and not empty:
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if not name or name in _INLINE:
            continue
        end_line()
        linked, in_link = 0, False
        if closing and open_names[name]:
            while True:
                open_names[here.name] -= 1
                here.closed = here.name == name or here.name in _ENDS_ITSELF or here.name == "p"
                found, here = here.name == name, here.parent
                if found:
                    break
        elif not closing and not empty and name not in _VOID:
            if here.name == "p" or (here.name == name and name in _ENDS_ITSELF):
                open_names[here.name] -= 1
                here.closed, here = True, here.parent
            here = Element(name, here, _kind(name, match[3], here.article), here.article, here.depth + 1)
            if name in _MAIN and here.kind != "never" and (here.article is None or (name, here.article.name) == ("article", "main")):
                here.article = here
            elements.append(here)
            open_names[name] += 1
    parts.append(html[at:])
    end_line()
    return lines, elements


def _kind(name: str, attributes: str, article: Element | None) -> str:
    """``text``; ``beside`` the main text, unless an article lies within; or ``never`` main text, such as reader comments."""
    if name in _NEVER_MAIN:
        return "beside" if name != "header" or not article else "text"  # an article's own header holds its title
    kind = "text"
    if attributes and name in _NAMED:
        if _HIDDEN.search(attributes):
            return "never"
        for names in _NAMES.findall(attributes):
            for words in ({word.lower() for word in _NAME_WORD.findall(one)} for one in names.strip("\"'").split()):
                if words & _STATES:
                    continue
                if words & _COMMENTS:
                    return "never"
                if words & _BESIDE and not ("header" in words and words & _TITLED):
                    kind = "beside"
    return kind


def main_lines(lines: list[Line], elements: list[Element]) -> list[Line]:
    """The lines of the element that holds the page's core."""
    for element in elements[1:]:
        around = element.parent
        if element.kind == "never" or around.kind == "never":
            element.kind, element.holds_text = "never", False
        elif element.article is element:
            element.holds_text = True
        elif element.kind == "beside":
            element.holds_text = False
        else:  # a menu that is never closed ends where text begins
            left_open = around.kind == "beside" and not around.closed
            element.holds_text = around.holds_text or (left_open and element.name in _STARTS_TEXT)
            if not element.holds_text:
                element.kind, element.closed = around.kind, around.closed

    lengths = [line.outside_links if line.element.holds_text else 0 for line in lines]
    if not any(lengths):  # all there is are links
        lengths = [len(line.text) if line.element.holds_text else 0 for line in lines]
    weights = [length * (MARKED_WEIGHT if line.element.article else 1) for length, line in zip(lengths, lines, strict=True)]
    start, stop = densest_stretch(weights, [id(line.element.article) for line in lines])
    if start == stop:
        return []
    # Short lines at the edges may belong to a menu or an imprint, so that the long ones tell where the text lies.
    enough = sum(weights[start:stop]) / (stop - start)
    long = [place for place in range(start, stop) if weights[place] >= enough]
    core = lines[long[0]].element.article or _around(lines[long[0]].element, lines[long[-1]].element)
    inside, directly = {id(core)}, {id(core)}
    for element in elements:
        if id(element.parent) in inside:
            inside.add(id(element))
            if id(element.parent) in directly and element.name not in _DIVISIONS:
                directly.add(id(element))
    kept = [place for place, line in enumerate(lines) if id(line.element) in inside and line.element.holds_text]
    if core.name in _WHOLE_PAGE:
        # Without an element of its own, the text reaches from its first to its last block that no other division holds.
        own = {place for place in kept if id(lines[place].element) in directly} | set(long)
        first, last = min(own), max(own)
        kept = [place for place in kept if first <= place <= last]
    return [lines[place] for place in kept]


def _around(one: Element, other: Element) -> Element:
    """The innermost division that holds both elements."""
    while one is not other:
        if one.depth >= other.depth:
            one = one.parent
        else:
            other = other.parent
    while one.name not in _WHOLE_PAGE | _DIVISIONS:
        one = one.parent
    return one


def densest_stretch(weights: list[int], articles: list[int]) -> tuple[int, int]:
    """First and last-but-one line of the stretch with most text between a surge and the next dive.

    The window sums text on both sides of a line, but never across the edge of an article.
    """
    sums = []
    for place, article in enumerate(articles):
        near = range(max(place - WINDOW // 2, 0), min(place + WINDOW // 2 + 1, len(weights)))
        sums.append(sum(weights[i] for i in near if articles[i] == article))
    filled = [total for total in sums if total]
    enough = sum(filled) / len(filled) / 2 if filled else 1
    best, most, start, total = (0, 0), 0, 0, 0
    for place, weight in enumerate(weights):
        if place and (sums[place - 1] < enough or articles[place - 1] != articles[place]):
            start, total = place, 0  # a surge, if this line has enough around it
        if sums[place] >= enough:
            total += weight
            if total > most:
                best, most = (start, place + 1), total
    return best
