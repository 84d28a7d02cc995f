"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read as a row of text blocks. Each block has a cost for being called
content and one for being called boilerplate, from its place in the page, its
names, its length and its share of links. Neighbouring blocks, and blocks with
the same parent element, pay when they are told apart, and neighbours under one
parent pay for both. So a link between two paragraphs of an article stays, and
a word between the links of a menu goes. The cheapest labelling
of all blocks together is a minimum cut: the costs become edges to the two
terminals, the bonds edges between blocks, and a maximum flow finds the cut
(after Boykov, Veksler and Zabih, "Fast Approximate Energy Minimization via
Graph Cuts", 2001).
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.llm.batches import add_columns
from policlinica.llm.flow import FlowGraph

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<close2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attributes2>[^>]*+)>|<[!?/][^>]*+>", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role|itemprop|hidden|style|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""",
                   re.IGNORECASE)
WORDS = re.compile(r"[^\W\d_]+")

# Elements whose text is never shown as text of the page.
SKIPPED = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "select", "object", "canvas"}
# Elements that stand in a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "input", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "link", "meta", "param", "source", "track"}
# Elements that hold a run of text and end where the next block begins.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "option", "figcaption"}

# How strongly an element says that its text is content (above 0) or not (below 0).
ELEMENT_COST = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "header": -9.0, "form": -9.0,
                "menu": -9.0, "button": -9.0, "dialog": -9.0, "fieldset": -9.0}
# The same for names in class, id and role. A name of several words counts only if all of them are known, here or
# in PLACES: "cookie-notice" and "post-comments" are boilerplate, while "with-sidebar" and "text-center" say nothing.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
    "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "notification", "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "search", "share",
    "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
CONTENT_NAMES = {"article", "articlebody", "body", "content", "entry", "main", "post", "story", "text"}
PLACES = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "global", "inner", "left", "links",
          "list", "page", "posts", "primary", "right", "secondary", "section", "site", "top", "wrap", "wrapper"}
NAME_COST = {"content": 2.0, "boilerplate": -9.0}

# Bonds between blocks. Those on both sides of a block together outweigh what its length and links say, but never
# what an element's name says.
NEXT_BOND, SIBLING_BOND = 0.6, 0.7


@dataclass
class Block:
    """A run of text with the evidence collected for it."""

    parent: int
    sign: float
    inner_sign: float  # the same if an article counts whatever the elements around it are named
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _signs(tag: str, attributes: str) -> tuple[float, float]:
    """Evidence from an element's tag, class, id and role, and the same if it may enclose a whole page.

    Names of boilerplate then count for nothing, and neither does a form, which some sites put around everything.
    """
    sign, named = ELEMENT_COST.get(tag, 0.0), False
    for name, value in NAMES.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "aria-hidden" and "true" in value or \
                name == "style" and "display:none" in value.replace(" ", "").lower():
            return NAME_COST["boilerplate"], NAME_COST["boilerplate"]
        if name in ("class", "id", "role", "itemprop"):
            for words in (set(WORDS.findall(n)) for n in value.lower().split()):
                if words & BOILERPLATE_NAMES:
                    named |= words <= BOILERPLATE_NAMES | CONTENT_NAMES | PLACES and tag not in ("body", "html")
                elif words & CONTENT_NAMES and words <= CONTENT_NAMES | PLACES and sign >= 0:
                    sign = max(sign, NAME_COST["content"])
    return (NAME_COST["boilerplate"] if named else sign), (0.0 if tag == "form" else sign)


def _inside(own: float, above: float) -> float:
    """A sign against the text holds for all that is inside; one for it adds up no further than its own size."""
    return min(own, above) if min(own, above) < 0 else max(own, above)


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, whatever its markup leaves open."""
    blocks: list[Block] = []
    # Tag, number, and evidence so far: all, with articles freed from names around them, and without such names.
    open_elements: list[tuple[str, int, float, float, float]] = [("", 0, 0.0, 0.0, 0.0)]
    count, linked, at = 0, False, 0
    block: Block | None = None

    def add(text: str) -> None:
        nonlocal block
        if block is None:
            if text.isspace():
                return
            tag, number, sign, inner, _ = open_elements[-1]
            parent = open_elements[-2][1] if tag in LEAVES else number
            block = Block(parent, sign, inner, tag[:1] == "h" and tag in LEAVES)
            blocks.append(block)
        block.parts.append(text)
        if linked:
            block.linked += len(text)

    # No tag ends behind the last ">", so no search for an end runs through the rest of a damaged page.
    last = page.rfind(">") + 1
    while found := TOKEN.search(page, at, last):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            at = len(page)
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        closing = found["close"] or found["close2"]
        if tag in INLINE:
            if tag == "a":
                linked = not closing
            elif tag == "br" and block:
                block.parts.append(" ")
            continue
        if tag in SKIPPED:
            if not closing and not (found["attributes"] or "").endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at, last)
                at = end.end() if end else len(page)
            continue
        block, linked = None, False
        if tag in VOID:
            continue
        if closing:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] == tag:
                    del open_elements[i:]
                    break
        else:
            while open_elements[-1][0] in LEAVES and not (open_elements[-1][0] in ("li", "td", "th", "dd", "tr") and
                                                         tag not in LEAVES):
                open_elements.pop()
            count += 1
            own, unnamed = _signs(tag, found["attributes"] or found["attributes2"] or "")
            _, _, sign, inner, firm = open_elements[-1]
            # Articles inside an article are often comments, so only the outer one is freed.
            if tag in ("article", "main") and all(e[0] != "article" for e in open_elements):
                inner = firm
            open_elements.append((tag, count, _inside(own, sign), _inside(own, inner), _inside(unnamed, firm)))
    if rest := page[at:].partition("<!--")[0]:
        add(rest)
    return blocks


def evidence(block: Block, text: str, framed: bool) -> float:
    """How much the block looks like content (above 0) or boilerplate (below 0).

    ``framed`` says that the page marks its content somewhere; then text outside
    the frame must speak for itself, as a long paragraph without links does.
    """
    length = sum(map(len, block.parts)) or 1
    prose = min(4.0, len(text) * (1 - block.linked / length) / 150) if block.sign == 0 else 0
    base = -1.5 if framed and block.sign <= 0 else 0.3
    return (block.sign + base + prose + 0.25 * math.log10(1 + len(text)) + (0.5 if block.heading else 0)
            - (3.0 * block.linked / length if block.sign <= 0 else 0))


def main_text(page: str | None) -> str:
    """The blocks that the cheapest labelling calls content, in page order, with an empty line between them."""
    blocks = [(b, t) for b in read_blocks(page or "") if (t := b.text())]
    if all(block.sign < ELEMENT_COST["article"] for block, _ in blocks):
        # No article stands clear of elements named like boilerplate, so one inside them is the page's own.
        for block, _ in blocks:
            block.sign = block.inner_sign
    framed = any(block.sign > 0 for block, _ in blocks)
    graph = FlowGraph(2 + len(blocks))
    last_child: dict[int, int] = {}
    for node, (block, text) in enumerate(blocks, 2):
        sign = evidence(block, text, framed)
        if sign > 0:
            graph.add(0, node, sign)
        else:
            graph.add(node, 1, -sign)
        if node > 2:
            graph.add(node - 1, node, NEXT_BOND, NEXT_BOND)
        if sibling := last_child.get(block.parent):
            graph.add(sibling, node, SIBLING_BOND, SIBLING_BOND)
        last_child[block.parent] = node
    graph.push()
    content = graph.source_side()
    return "\n\n".join(text for node, (_, text) in enumerate(blocks, 2) if content[node])


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each whole page and its length ``n_chars`` in code points.

    A null or empty page, or one without content, gives an empty text. Columns
    with these names are replaced; all others stay.
    """
    def make():
        return lambda column: [pa.array([main_text(p) for p in column.to_pylist()], pa.string())]

    return add_columns(pages, [page], f"`{text}` string", make).withColumn("n_chars", F.length(text).cast("bigint"))
