"""Text blocks of an HTML page with the containers they lie in."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import xxhash

CONTAINERS = frozenset("body main article section div td".split())
_BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr th blockquote pre figure figcaption address hr "
    "header footer nav aside form fieldset details summary html head title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are never part of the text of an article.
_DROPPED = frozenset(
    "head title script style noscript template nav footer aside form fieldset button select textarea iframe svg canvas "
    "object dialog menu".split())
# Names of classes, ids and roles that mark what is not part of an article.
_DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar footer masthead notice notices cookie cookies consent gdpr popup modal overlay "
    "newsletter subscribe signup login search share sharing social related recommended comment comments disqus replies "
    "reply respond pagination pager widget".split())
# Words that may stand beside them in a longer name, as in "site-footer"; any other word gives it another sense.
_PLAIN_NAMES = frozenset("site page main top bottom left right primary secondary list area box bar block buttons links".split())
# These stay apart from the article even if they hold more text or articles of their own.
_REPLIES = frozenset("comment comments disqus replies reply respond".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLES = frozenset(("article", "main"))
_NAME_PART = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")
# What the start of an element ends although its end tag was left out: the elements, and those around them
# beyond which nothing is ended.
_CELLS, _TABLE = ("td", "th"), ("table",)
_ENDED = {tag: (("p",), ("td", "th", "table", "button", "object")) for tag in _BLOCKS - {
    "td", "th", "tr", "thead", "tbody", "html", "head", "body", "title", "figcaption", "summary"}}
_ENDED |= {
    "li": (("li", "p"), ("ul", "ol", "menu", "td", "th", "table")), "dt": (("dt", "dd", "p"), ("dl", "td", "th", "table")),
    "dd": (("dt", "dd", "p"), ("dl", "td", "th", "table")), "td": (_CELLS, ("tr", "table")), "th": (_CELLS, ("tr", "table")),
    "tr": (("tr", *_CELLS), _TABLE), "option": (("option",), ("select",)), "body": (("head",), ())}
_ENDED |= {tag: (("thead", "tbody", "tfoot", "tr", *_CELLS), _TABLE) for tag in ("thead", "tbody", "tfoot")}


@dataclass
class Element:
    tag: str
    # A digest of the generalised tags and classes from the root to the nearest container.
    path: str
    dropped: bool
    parent: Element | None = None
    inside: bool = False
    linked: bool = False
    # Its name says that it is not part of an article, or that it holds replies to one.
    marked: bool = False
    replies: bool = False
    # It or an element around it is marked.
    hidden: bool = False
    # Characters of text inside, and of those the ones in links.
    length: int = 0
    links: int = 0
    # Characters of text outside links, less those in links, near this element.
    weight: float = 0.0


@dataclass
class Block:
    """A run of text and the innermost container around it."""

    text: str
    container: Element | None


def _generalised(tag: str, names: str) -> str:
    classes = sorted(_DIGITS.sub("#", name) for name in names.lower().split())
    return ".".join([tag, *classes])


def _marking(names: str) -> set[str]:
    """Words of the names that mark an element as no part of an article. A name counts
    as a whole: "has-sidebar" and "related-work" mark nothing."""
    found = set()
    for name in names.lower().split():
        words = set(_NAME_PART.findall(name))
        if words - _PLAIN_NAMES <= _DROPPED_NAMES:
            found |= words & _DROPPED_NAMES
    return found


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        # Places of each tag in ``open``.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.elements: list[Element] = []
        self.runs: list[list[tuple[str, Element | None]]] = []
        self.parts: list[tuple[str, Element | None]] = []

    def flush(self) -> None:
        if self.parts:
            self.runs.append(self.parts)
            self.parts = []

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, -1 without any."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def end(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.flush()
        if tag in _ENDED:
            ended, around = _ENDED[tag]
            border = self.last(around)
            # The outermost one goes with all it holds.
            while (place := self.last(ended)) > border:
                self.end(place)
        above = self.open[-1] if self.open else None
        if tag == "br":
            self.parts.append((" ", above))
        if tag in _VOID:
            return
        names = {name: value or "" for name, value in attrs if name in ("class", "id", "role")}
        inside = bool(above and above.inside)
        path = above.path if above else ""
        if tag in CONTAINERS:
            path = xxhash.xxh64_hexdigest(f"{path}/{_generalised(tag, names.get('class', ''))}")
        dropped = bool(above and above.dropped) or tag in _DROPPED or tag == "header" and not inside
        element = Element(tag, path, dropped, above, inside or tag in _ARTICLES, tag == "a" or bool(above and above.linked))
        if names and not dropped and tag not in ("html", "body", "main", "article"):
            # Ids of headings and of sections of an article name their subject, as do all names of its headings.
            if tag in _HEADINGS or tag == "section" and inside:
                names.pop("id", None)
            if tag in _HEADINGS and inside:
                names.clear()
            marking = _marking(" ".join(names.values()))
            element.marked, element.replies = bool(marking), not marking.isdisjoint(_REPLIES)
        self.places[tag].append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.flush()
        place = self.last((tag,))
        # Elements around a table do not end inside its cells.
        if place >= 0 and (tag in ("table", "tbody", "thead", "tfoot", "tr") or place >= self.last(_CELLS)):
            self.end(place)

    def handle_data(self, data: str) -> None:
        above = self.open[-1] if self.open else None
        if not (above and above.dropped):
            self.parts.append((data, above))

    def drop_marked(self) -> None:
        """Drop marked elements, but none that holds the article or, on a page without one, all of the text."""
        if not any(e.marked for e in self.elements):
            return
        # Elements come after those around them.
        for element in self.elements:
            if element.parent:
                element.replies = element.replies or element.parent.replies
                element.hidden = element.parent.hidden
            element.hidden = element.hidden or element.marked
        lengths, plain = defaultdict(int), 0
        for data, element in (part for parts in self.runs for part in parts):
            size = len(data.strip())
            if element and not element.replies:
                lengths[id(element)] += size
            if not (element and (element.hidden or element.linked)):
                plain += size
        for element in reversed(self.elements):
            if element.parent:
                lengths[id(element.parent)] += lengths[id(element)]
        articles = [e for e in self.elements if e.tag in _ARTICLES and not e.replies and not e.dropped]
        holder = max(articles, key=lambda e: lengths[id(e)], default=None)
        alone, holders = not holder and not plain, set()
        while holder:
            holders.add(id(holder))
            holder = holder.parent
        for element in self.elements:
            element.dropped = (element.dropped or bool(element.parent and element.parent.dropped)
                               or element.marked and (element.replies or not alone and id(element) not in holders))

    def page(self) -> Page:
        self.flush()
        self.drop_marked()
        blocks = []
        for parts in self.runs:
            left = [(data, e) for data, e in parts if not (e and e.dropped)]
            text = " ".join("".join(data for data, _ in left).split())
            if text:
                container = _container(left[0][1])
                blocks.append(Block(text, container))
                if container:
                    linked = sum(len(data) for data, e in left if e and e.linked)
                    container.length += len(text)
                    container.links += linked
                    container.weight += len(text) - 2 * linked
                    wider = _container(container.parent)
                    if wider:
                        wider.weight += (len(text) - 2 * linked) / 2
        for element in reversed(self.elements):
            if element.parent:
                element.parent.length += element.length
                element.parent.links += element.links
        return Page(blocks, self.elements)


def _container(element: Element | None) -> Element | None:
    while element and element.tag not in CONTAINERS:
        element = element.parent
    return element


@dataclass(frozen=True)
class Page:
    blocks: list[Block]
    elements: list[Element]

    def best_path(self) -> tuple[str, float] | None:
        """Path and weight of the container with most text of its own, widened to the
        article around it or, without one, as long as that adds text outside links."""
        best = max((e for e in self.elements if e.tag in CONTAINERS and not e.dropped), key=lambda e: e.weight, default=None)
        if not best or best.weight <= 0:
            return None
        around, above = [], best
        while above:
            around.append(above)
            above = above.parent
        whole = next((e for tag in ("article", "main") for e in around if e.tag == tag), None)
        if not whole:
            whole = best
            for wider in around:
                if wider.tag in CONTAINERS and wider.length > whole.length:
                    if 2 * (wider.links - whole.links) > wider.length - whole.length:
                        break
                    whole = wider
        return whole.path, best.weight

    def text(self, path: str | None) -> str:
        """Text inside the containers with this path; without one, or if it
        leads nowhere on this page, inside the page's own best container. A page
        with text but no such container gives all of it."""
        inside = self.inside(path)
        if not any(id(block.container) in inside for block in self.blocks):
            own = self.best_path()
            if not own:
                return " ".join(block.text for block in self.blocks)
            inside = self.inside(own[0])
        return " ".join(block.text for block in self.blocks if id(block.container) in inside)

    def inside(self, path: str | None) -> set[int]:
        """Ids of the elements in containers with this path."""
        found = set()
        for element in self.elements:
            if element.path == path or id(element.parent) in found:
                found.add(id(element))
        return found


def read_page(html: str | None) -> Page:
    """Parse a page; markup that is cut off or badly nested is read as far as
    it goes."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.page()
