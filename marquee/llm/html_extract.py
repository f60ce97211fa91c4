"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is read into blocks of text with their place in the element tree. Tag,
class, link and text features give each block a cost for being called
boilerplate and one for being called content; these are the capacities from the
source and to the sink. Names such as ``sidebar`` and form tags weigh less the more of
the page's text they hold, for then they name a wrapper of the whole page. An article
or main element ends what it would inherit, except in comments and asides. Blocks that follow each other are joined by smoothness
edges, stronger the closer they stand in the tree. The minimum cut separates
content from boilerplate at the least total cost.

A null or empty page gives an empty text; so does one without content. Unclosed
elements and tags end where the next block or the page ends; only a script, style,
title, text area or inline frame without an end tag takes in the rest of the page,
as it does in browsers. Pages of any length
are labelled whole, in time that grows with the number of blocks. Repeated rows
give repeated results, an empty table an empty one. Extra columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    # A quote opens a value only right after the equals sign.
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup: it ends at the first end tag of theirs.
RAW_TEXT = frozenset("script style title textarea iframe".split())
#: Elements whose content is markup, but no text of the page.
UNREAD = frozenset("noscript template object svg math select option".split())
#: Elements in which ``/>`` ends a tag's element.
DRAWINGS = frozenset(("svg", "math"))
#: Unread elements that hold no blocks, so that a block ends them.
WITHOUT_BLOCKS = DRAWINGS | {"select", "option"}
#: Parts of drawings that hold blocks all the same.
BLOCKS_IN_DRAWINGS = frozenset(("foreignobject", "annotation-xml"))
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strong sub sup time tt u var wbr".split()
)
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split()
)
#: An opening tag closes an open element of the same group.
SIBLINGS = {t: g for g in (("li",), ("dt", "dd"), ("tr",), ("td", "th")) for t in g}

BOILERPLATE_TAGS = frozenset("nav aside footer button menu dialog".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising adsense sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar aside "
    "footer comment comments commentlist reply replies respond discussion disqus cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription "
    "signup login share sharing social related recommended recommendations widget search form "
    "copyright contentinfo complementary hidden".split()
)
#: Those among them that hold articles which are not the page's own.
BESIDE_NAMES = frozenset(
    "aside comment comments commentlist reply replies respond discussion disqus sidebar related "
    "recommended recommendations".split()
)
#: Class names that tell what else the page has or how a box is cut off, not what it holds.
LAYOUT_NAMES = re.compile(r"\b(?:has|with|no|without|overflow(?:-[xy])?)[-_][\w-]+")
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_NAMES = frozenset("article content post story entry main body text".split())
CERTAIN = 50.0
#: Cost of calling text content in spite of a name or form tag, and the share of the page's
#: text outside such an element below which the cost shrinks.
NAMED = 8.0
WRAPPER_REST, BESIDE_REST = 0.5, 0.05


@dataclass(slots=True)
class Element:
    tag: str
    depth: int
    parent: Element | None
    #: Boilerplate for certain, and lying in or being comments or an aside.
    certain: bool = False
    beside: bool = False
    #: What ``NAMED`` shrinks by; 0 without a boilerplate name.
    rest: float = 0.0
    #: Whether it ends the boilerplate cost that it would inherit.
    fresh: bool = False
    boilerplate: float = 0.0
    chars: int = 0
    content: bool = False
    unread: bool = False
    drawing: bool = False
    #: Where a block that starts in here belongs, if not in here.
    outside: Element | None = None
    #: The tags that are open here, a bit each.
    open_tags: int = 0


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_chars: int
    heading: bool


@dataclass
class Page:
    """Collects blocks while the markup is read."""

    top: Element = field(default_factory=lambda: Element("", 0, None))
    #: Elements that hold blocks or could, parents first.
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    tag_bits: dict[str, int] = field(default_factory=dict)

    def flush(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            place = self.top
            while place.tag in INLINE or place.unread:
                place = place.parent
            heading = len(place.tag) == 2 and place.tag[0] == "h"
            self.blocks.append(Block(place, text, self.link_chars, heading))
        self.parts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        if self.top.outside and tag in ENDS_PARAGRAPH and tag != "hr":
            self.top = self.top.outside
        if self.top.unread or tag in UNREAD:
            self.open_unread(tag)
            return
        if tag not in INLINE:
            if tag in ENDS_PARAGRAPH:
                self.close("p", ENDS_PARAGRAPH - {"p"})
            if group := SIBLINGS.get(tag):
                for other in group:
                    self.close(other, frozenset(("ul", "ol", "dl", "table")))
            self.flush()
        if tag in VOID:
            return
        up = self.top
        new = Element(tag, up.depth + 1, up, content=up.content or tag in CONTENT_TAGS)
        new.fresh = tag in CONTENT_TAGS and not up.beside
        new.certain = up.certain and not new.fresh
        new.beside = up.beside or tag == "aside"
        if tag in BOILERPLATE_TAGS or tag == "header" and not up.content:
            new.certain = True
        else:
            names = named(attributes) if attributes and not attributes.isspace() else set()
            inside = "header" in names and not up.content and tag not in ("h1", "body")
            if "not shown" in names and tag not in ("html", "body"):
                new.certain = True
            elif tag not in ("html", "body") and (
                tag == "form"
                or inside
                or names & BOILERPLATE_NAMES
                and not names & {"is article", "is story", "is main"}
            ):
                beside = bool(names & BESIDE_NAMES)
                new.rest = BESIDE_REST if beside else WRAPPER_REST
                new.beside |= beside
            new.content |= bool(names & CONTENT_NAMES)
        self.elements.append(new)
        self.enter(new)

    def enter(self, new: Element) -> None:
        new.open_tags = self.top.open_tags | self.tag_bits.setdefault(new.tag, 1 << len(self.tag_bits))
        self.top = new

    def open_unread(self, tag: str) -> None:
        """Open an element whose text is left out; the text around it stays one block."""
        if tag in VOID:
            return
        if tag == "option":
            self.close(tag, frozenset(("select", "datalist")))
        up = self.top
        new = Element(tag, up.depth + 1, up, unread=True)
        if tag not in BLOCKS_IN_DRAWINGS:
            new.drawing = up.drawing or tag in DRAWINGS
            new.outside = up.outside or (up if tag in WITHOUT_BLOCKS else None)
        self.enter(new)

    def close(self, tag: str, barriers: frozenset[str] = frozenset()) -> None:
        """End the nearest open ``tag`` and all inside it, unless a barrier stands between."""
        if not self.top.open_tags & self.tag_bits.get(tag, 0):
            return
        found = self.top
        while found.tag != tag:
            if found.parent is None or found.tag in barriers:
                return
            found = found.parent
        if tag not in INLINE and not found.unread:
            self.flush()
        self.top = found.parent


def named(attributes: str) -> set[str]:
    """The words in an element's class, id and role; ``not shown`` if it is hidden.

    The last word of a name says what the element is: ``main-footer`` gives ``is footer``.
    """
    words: set[str] = set()
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            value = LAYOUT_NAMES.sub(" ", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower())
            for part in value.split():
                found = re.findall(r"[a-z]+", part)
                words.update(found, [f"is {w}" for w in found[-1:]])
        elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            words.add("not shown")
    return words


def read_blocks(page: str) -> list[Block]:
    found, at = Page(), 0
    last_end: dict[str, int] = {}

    def ends_later(tag: str) -> bool:
        if tag not in last_end:
            ends = re.finditer(rf"</{tag}\b", page, re.I)
            last_end[tag] = max((m.start() for m in ends), default=-1)
        return last_end[tag] >= at

    while m := MARKUP.search(page, at):
        text = page[at : m.start()]
        if not found.top.unread:
            found.parts.append(text)
        at = m.end()
        tag = (m[2] or "").lower()
        in_link = found.top.tag == "a" and not found.top.unread
        if in_link:
            found.link_chars += len(text)
        if not tag:
            continue
        if m[1]:
            found.close(tag)
        elif found.top.drawing or tag in DRAWINGS:
            if not m[3].endswith("/") and (found.top.drawing or ends_later(tag)):
                found.open(tag, m[3])
        elif tag in RAW_TEXT:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in UNREAD or tag == "option" or ends_later(tag):
            # Other unread elements that nothing ends are taken as empty.
            found.open(tag, m[3])
    if not found.top.unread:
        found.parts.append(page[at:])
    found.flush()
    weigh_elements(found)
    return found.blocks


def weigh_elements(page: Page) -> None:
    """Set each element's boilerplate cost from its names and its share of the page's text."""
    total = 0
    for block in page.blocks:
        if not block.element.certain:
            size = max(0, len(block.text) - block.link_chars)
            block.element.chars += size
            total += size
    for element in reversed(page.elements):
        element.parent.chars += element.chars
    for element in page.elements:
        inherited = 0.0 if element.fresh else element.parent.boilerplate
        own = 0.0
        if element.certain:
            own = CERTAIN
        elif element.rest:
            own = NAMED * min(1.0, (1 - element.chars / max(total, 1)) / element.rest)
        element.boilerplate = max(inherited, own)


def costs(block: Block) -> tuple[float, float]:
    """Cost of calling the block boilerplate, and of calling it content."""
    place, size = block.element, len(block.text)
    content = 4.0 * place.content + 1.0 * (place.tag == "p" or block.heading)
    content += min(size / 100, 2.0) + 0.5 * (block.text[-1] in ".!?:;…\"'”»")
    boilerplate = place.boilerplate + 4.0 * (block.link_chars > size / 2)
    boilerplate += 1.0 * (size < 25) + 1.0 * (place.tag == "li")
    return content, boilerplate


def steps_apart(a: Element, b: Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(
    source: list[float], sink: list[float], edges: list[tuple[int, int, float]]
) -> list[bool]:
    """Whether each node lies on the source's side of a minimum cut.

    Flow goes straight through each node first. Each node with room left towards
    the sink then looks backwards for spare flow; nodes that none can reach are
    on the sink's side for good and are never searched again.
    """
    spare = [s - t for s, t in zip(source, sink, strict=True)]
    links: list[dict[int, float]] = [{} for _ in source]
    for a, b, capacity in edges:
        links[a][b] = links[a].get(b, 0.0) + capacity
        links[b][a] = links[b].get(a, 0.0) + capacity
    cut_off = [False] * len(source)
    for end in range(len(source)):
        while spare[end] < -1e-9 and not cut_off[end]:
            towards, queue, start = {end: end}, deque([end]), None
            while queue and start is None:
                b = queue.popleft()
                for a in links[b]:
                    if a not in towards and not cut_off[a] and links[a][b] > 1e-9:
                        towards[a] = b
                        queue.append(a)
                        if spare[a] > 1e-9:
                            start = a
                            break
            if start is None:
                for a in towards:
                    cut_off[a] = True
                break
            path = [start]
            while path[-1] != end:
                path.append(towards[path[-1]])
            hops = list(zip(path, path[1:], strict=False))
            flow = min(spare[start], -spare[end], *(links[a][b] for a, b in hops))
            for a, b in hops:
                links[a][b] -= flow
                links[b][a] += flow
            spare[start] -= flow
            spare[end] += flow
    return [not c for c in cut_off]


def main_text(page: str | None) -> str:
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    source, sink = zip(*map(costs, blocks), strict=True)
    edges = [
        (i, i + 1, 2.0 / (1 + steps_apart(a.element, b.element)))
        for i, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False))
    ]
    kept = minimum_cut(source, sink, edges)
    return "\n".join(b.text for b, k in zip(blocks, kept, strict=True) if k)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    types = {f.name: f.dataType.simpleString() for f in pages.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    schema = f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
