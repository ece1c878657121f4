"""Main text of web pages by composite text density."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
SKIPPED_TAGS = frozenset("head script style noscript template button select textarea iframe object svg".split())
# Elements, roles and names that mark furniture, unless nearly all of the page's text lies in them.
FURNITURE_TAGS = frozenset("nav footer aside form dialog menu".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar masthead footer"
    " cookie cookies consent notice newsletter subscribe popup modal share social related comment comments disqus replies".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header"
    " hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# A start tag closes an open element of these kinds, up to the nearest limit.
CLOSES = {
    "li": ("li", {"ul", "ol", "menu"}),
    "dt": ("dt dd", {"dl"}),
    "dd": ("dt dd", {"dl"}),
    "tr": ("tr", {"table"}),
    "td": ("td th", {"tr", "table"}),
    "th": ("td th", {"tr", "table"}),
    "option": ("option", {"select"}),
}
NEVER_WRAPPERS = frozenset("nav footer aside header menu".split())
# An element with so many times the text of the rest of the page is no furniture.
PAGE_TIMES_REST = 4
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SPACE = re.compile(r"\s+")


class _Node:
    __slots__ = (
        "tag", "parent", "children", "skipped", "furniture", "marked", "held", "chars", "tags", "link_chars", "link_tags",
        "density", "density_sum", "core", "holds_blocks",
    )

    def __init__(self, tag: str, parent: _Node | None, skipped: bool = False, furniture: bool = False):
        self.tag, self.parent, self.skipped, self.furniture, self.children = tag, parent, skipped, furniture, []
        self.marked = tag in ("article", "main") or bool(parent and parent.marked)
        self.held = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0
        self.core: _Node | None = None
        self.holds_blocks = False


class _Tree(HTMLParser):
    """The page's elements in order, and its text pieces with their element and block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = _Node("", None)
        self.nodes, self.pieces, self.block = [self.root], [], 0
        # How many elements of each tag are open, so that none is searched for in vain.
        self.opened = Counter()

    def _close(self, tags: set[str], limits: set[str]) -> None:
        if not any(self.opened[t] for t in tags):
            return
        node = self.open
        while node.parent and node.tag not in limits:
            if node.tag in tags:
                while self.open is not node.parent:
                    self.opened[self.open.tag] -= 1
                    self.open = self.open.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.block += 1
            self._close({"p"}, {"table", "td", "th", "button"})
        if tag in CLOSES:
            kinds, limits = CLOSES[tag]
            self._close(set(kinds.split()), limits)
        if tag in VOID_TAGS:
            self.open.tags += 1
            if tag == "br":
                self.pieces.append((self.open, self.block, " "))
            return
        named = {k: v or "" for k, v in attrs}
        # A header of the page, not of an article, whose own header holds its title.
        furniture = tag in FURNITURE_TAGS or (tag == "header" and not self.open.marked)
        if named and tag not in ("html", "body", "article", "main"):
            marks = re.split(r"[\s_-]+", f"{named.get('class', '')} {named.get('id', '')}".lower())
            furniture = furniture or named.get("role", "").lower() in FURNITURE_ROLES or not FURNITURE_NAMES.isdisjoint(marks)
        node = _Node(tag, self.open, self.open.skipped or tag in SKIPPED_TAGS or "hidden" in named, furniture)
        self.open.children.append(node)
        self.nodes.append(node)
        self.opened[tag] += 1
        self.open = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.block += 1
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.open.skipped:
            self.pieces.append((self.open, self.block, data))


def _skip_furniture(tree: _Tree) -> None:
    """Skip the elements marked as furniture, but for those that hold nearly all of the page's text.

    The text outside all marked elements is the page's own. While the largest
    form or element with a telling name holds several times as much, and an
    article or its title, it is a wrapper with a misleading name: it is opened,
    and the marked elements in it are judged in turn. If there is no other text,
    it needs no title.
    """
    for node, _, data in tree.pieces:
        node.held += len(data) - data.count(" ")
    own = {id(n): n.held for n in tree.nodes}
    titled = {id(n) for n in tree.nodes if n.tag in ("article", "main", "h1")}
    within: dict[int, list[_Node]] = {id(n): [] for n in tree.nodes if n.furniture or n is tree.root}
    for node in reversed(tree.nodes):
        if node.parent:
            node.parent.held += node.held
            if id(node) in titled:
                titled.add(id(node.parent))
            if not node.furniture:
                own[id(node.parent)] += own[id(node)]
    nearest = {id(tree.root): tree.root}
    for node in tree.nodes[1:]:
        above = nearest[id(node.parent)]
        if node.furniture:
            within[id(above)].append(node)
        nearest[id(node)] = node if node.furniture else above

    text = own[id(tree.root)]
    waiting = [(-n.held, id(n), n) for n in within[id(tree.root)]]
    heapq.heapify(waiting)
    while waiting:
        node = heapq.heappop(waiting)[2]
        titled_or_alone = id(node) in titled or not text
        if node.tag not in NEVER_WRAPPERS and titled_or_alone and node.held > PAGE_TIMES_REST * text:
            node.furniture = False
            text += own[id(node)]
            for inner in within[id(node)]:
                heapq.heappush(waiting, (-inner.held, id(inner), inner))
    for node in tree.nodes[1:]:
        node.skipped = node.skipped or node.furniture or node.parent.skipped
    tree.pieces = [piece for piece in tree.pieces if not piece[0].skipped]


def _measure(tree: _Tree) -> None:
    """Characters per tag of every element, lowered by its links; the sum over the blocks and text in it; and its core.

    The core is the block with the largest sum among it and all below it. Inline
    elements are part of their block's text. A block of text alone has no sum,
    so that no single paragraph outweighs the article around it.
    """
    for node, _, data in tree.pieces:
        node.chars += len(data) - data.count(" ")
        node.density_sum = float(node.chars)
    for node in reversed(tree.nodes):  # children come after their parents
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent and not node.skipped:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    whole = tree.root
    link_share = whole.link_chars / max(whole.chars, 1)
    for node in reversed(tree.nodes):
        if node.chars and not node.skipped:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + link_share * node.chars + math.e)
            node.density = node.chars / tags * max(math.log(node.chars / links * tags / link_tags + 1) / max(math.log(base + 1), 1e-9), 0.0)
            if node.parent and node.tag not in BLOCK_TAGS and not node.holds_blocks:
                node.parent.density_sum += node.density_sum
                continue
            if not node.holds_blocks:
                node.density_sum = 0.0
            if node.core is None or node.density_sum >= node.core.density_sum:  # the outermost of equals
                node.core = node
            if node.parent:
                up = node.parent
                up.holds_blocks = True
                up.density_sum += node.density
                if up.core is None or node.core.density_sum >= up.core.density_sum:
                    up.core = node.core


def main_text(html: str | None) -> str:
    """The article text of one page: blocks in page order, one per line.

    Every element's density is its characters per tag, lowered by links. The
    block whose inner blocks have the largest sum of densities is the core of the
    page. The lowest density on its path to the root is the threshold. From
    the root down, every element that reaches it is entered and adds its own
    core to the text, with the headings right before. Lists of links stay
    below the threshold and are left out, also inside a core, unless an article
    or main element holds them. Menus, adverts, forms, comments and other
    furniture are also left out by element, role, class or id, if the page has
    other text. A null or empty page, or one without text, gives "".
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _skip_furniture(tree)
    _measure(tree)
    path = [tree.root.core or tree.root]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    chosen, entered = set(), [tree.root]
    while entered:
        node = entered.pop()
        if node.core and node.density >= threshold:
            chosen.add(id(node.core))
            entered += node.children
    for node in tree.nodes:
        leads = False
        for child in reversed(node.children):
            leads = id(child) in chosen or (leads and child.tag in HEADINGS and not child.skipped)
            if leads:
                chosen.add(id(child))
    inside: dict[int, bool] = {}
    for node in tree.nodes:
        # A list of links; a paragraph of links, and any links within a marked article, belong to the text.
        links = not node.marked and node.tag != "p" and node.density < threshold and node.link_tags > 1 and 2 * node.link_chars > node.chars
        inside[id(node)] = id(node) in chosen or bool(node.parent and inside[id(node.parent)] and not links)
    blocks: dict[int, list[str]] = {}
    for node, block, data in tree.pieces:
        if inside[id(node)]:
            blocks.setdefault(block, []).append(data)
    lines = (SPACE.sub(" ", "".join(b)).strip() for b in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page: the kept columns and `text`, one row per input row.

    Whole pages are read. Null and empty pages give "".
    """
    rows = pages.select(*keep, F.col(html_col).cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(h.as_py()) for h in b.column(len(keep))], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns[: len(keep)], texts], schema=b.schema)

    return rows.mapInArrow(extract, rows.schema)
