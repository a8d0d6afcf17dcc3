"""Main text of web pages by composite text density.

Each node of a page's tree has a density: its characters per tag, lowered the more of them
lie in links. The container whose children's densities sum to the most holds the article. The
least density on the path from the body down to that node is the threshold that other parts
of the page must reach to belong to the text as well. Within the same article, headings and
other parts with few links belong to it however short they are.

Parts that say what they are (navigation, adverts, forms, comments and the like) are left
out before densities are computed, so short articles don't lose to them. A name alone doesn't
drop a part that wraps the article.

Null and empty pages give an empty text. Markup errors never fail: open tags end with their
parents, and stray end tags are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Tags whose start ends an open tag of the given kinds.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
#: An implied end does not reach beyond these.
SCOPES = frozenset("body table ul ol dl select article section div".split())

DROPPED_TAGS = frozenset(
    "aside button canvas footer form head iframe nav noscript object script select style svg template textarea".split()
)
#: Names in a tag's class, id or role that mark parts other than the article.
DROPPED_NAMES = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus menu navbar navigation newsletter notice popup promo related share sidebar social sponsored "
    "subscribe toolbar widget"
).split()
#: Words that may stand before such a name. Others, as in ``has-sidebar``, tell of the page's layout.
QUALIFIERS = "article blog bottom entry footer google header left main page post primary right secondary site top user".split()
#: A whole name, one that goes on after a sign (``sidebar-left``), or one after qualifiers (``user-comments``).
DROPPED_NAME = re.compile(
    rf"(?<!\S)(?:(?:{'|'.join(DROPPED_NAMES)})(?:[^a-z\s]\S*)?|(?:(?:{'|'.join(QUALIFIERS)})[-_]+)+(?:{'|'.join(DROPPED_NAMES)}))(?!\S)"
)
#: Comments can be longer than the article, so their length doesn't speak for them.
COMMENTS = re.compile("comment|disqus")
KEPT_TAGS = frozenset("html body main article h1".split())
#: Tags that can hold an article. Paragraphs and inline tags can't: a long one would win alone.
CONTAINERS = frozenset("article body center div main section table tbody td th tr".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
SPACE = re.compile(r"[ \t\n\r\f\v]+")


class Node:
    """A tag with its children, which are nodes and strings."""

    __slots__ = ("tag", "parent", "children", "dropped", "name", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.name = ""  # one of the dropped names, if the tag has any
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class Tree(HTMLParser):
    """Builds the tree of a page. Parts with dropped tags are parsed but keep nothing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS and tag != "br":
            self._end({"p"})
        if tag in ENDS:
            self._end(ENDS[tag])
        node = Node(tag, self.at, self.at.dropped or self._is_dropped(tag))
        if not node.dropped:
            node.name = _dropped_name(tag, attrs)
            self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.children.append(data)

    def _end(self, tags: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in SCOPES:
            node = node.parent
        if node.parent and node.tag in tags:
            self.at = node.parent

    def _is_dropped(self, tag: str) -> bool:
        return tag in DROPPED_TAGS or tag == "header" and not self._inside("article", "main")

    def _inside(self, *tags: str) -> bool:
        node = self.at
        while node:
            if node.tag in tags:
                return True
            node = node.parent
        return False


def _dropped_name(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    if tag in KEPT_TAGS or tag == "header":
        return ""
    names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
    found = DROPPED_NAME.search(names)
    return found[0] if found else ""


def _in_order(root: Node) -> list[Node]:
    """All nodes, parents before their children; deep trees need no recursion."""
    nodes, left = [], [root]
    while left:
        node = left.pop()
        nodes.append(node)
        left.extend(c for c in reversed(node.children) if isinstance(c, Node))
    return nodes


def drop_named(root: Node) -> None:
    """Removes the parts with dropped names, except those that wrap the article."""
    nodes = _in_order(root)
    if not any(n.name for n in nodes):
        return
    marks = ("main", "article", "h1")
    # Characters outside links, and how many of each mark the node holds, itself included.
    held: dict[Node, list[int]] = {}
    for node in reversed(nodes):
        sums = [0, *(int(node.tag == m) for m in marks)]
        for child in node.children:
            if isinstance(child, str):
                sums[0] += len(SPACE.sub("", child))
            else:
                sums = [a + b for a, b in zip(sums, held[child], strict=True)]
        held[node] = [0, *sums[1:]] if node.tag == "a" else sums
    page = held[root]
    around = {root: [0, 0, 0]}
    for node in nodes[1:]:
        around[node] = [n + (node.parent.tag == m) for n, m in zip(around[node.parent], marks, strict=True)]

    def wraps_article(part: Node) -> bool:
        text, *inside = held[part]
        beside = [a - b - c for a, b, c in zip(page[1:], inside, around[part], strict=True)]
        if inside[0] or any(inside) and not any(beside):
            return True
        most = 2 * text > page[0] and not COMMENTS.search(part.name)
        return most and (any(inside) or not any(beside[:2]))

    for node in nodes:
        node.children = [c for c in node.children if isinstance(c, str) or not c.name or wraps_article(c)]


def measure(root: Node) -> list[Node]:
    """Sets every node's composite density; returns the nodes in page order."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(SPACE.sub("", child))
            else:
                link = child.tag == "a"
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.chars if link else child.link_chars
                node.link_tags += child.link_tags + link
    page_links = root.link_chars / max(1, root.chars)
    for node in nodes:
        chars, tags = node.chars, max(1, node.tags)
        links, link_tags = max(1, node.link_chars), max(1, node.link_tags)
        if chars:
            base = math.log(chars / max(1, chars - node.link_chars) * links + page_links * chars + math.e)
            node.density = chars / tags * max(0.0, math.log(chars / links * tags / link_tags)) / math.log(max(base, 1.001))
    return nodes


def main_text(html: str | None) -> str:
    """Blocks of the page's article, one per line, with single spaces inside."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    drop_named(tree.root)
    nodes = measure(tree.root)
    containers = (n for n in nodes if n.tag in CONTAINERS)
    best = max(containers, key=lambda n: sum(c.density for c in n.children if isinstance(c, Node)))
    path = _upwards(best)
    threshold = min(n.density for n in path)
    article = set(path[: _article(path, nodes) + 1])
    return "\n".join(_lines(tree.root, best, set(path), article, threshold))


def _upwards(node: Node | None) -> list[Node]:
    """The node and all around it, innermost first."""
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path


def _article(path: list[Node], nodes: list[Node]) -> int:
    """Place in ``path`` of the whole article: the next article or main tag, or else what also holds the title.

    Titles are the page's headings of the highest level. Without any, the article is the path's first node.
    """
    for i, node in enumerate(path):
        if node.tag in ("article", "main"):
            return i
    level = min((n.tag for n in nodes if n.tag in HEADINGS), default=None)
    titled: set[Node] = set()
    for title in nodes:
        node = title if title.tag == level else None
        while node and node not in titled:
            titled.add(node)
            node = node.parent
    return next((i for i, node in enumerate(path) if node in titled), 0)


def _lines(root: Node, best: Node, path: set[Node], article: set[Node], threshold: float) -> Iterator[str]:
    """Text of ``best`` and, beside the path to it, of nodes as dense as the threshold.

    Beside the path's nodes in ``article``, those with at most half of their text in links are taken too.
    """
    line: list[str] = []
    left: list[tuple[Node | str | None, bool]] = [(root, root is best)]
    while left:
        node, taken = left.pop()
        if isinstance(node, str):
            line.append(node)
            continue
        if node is None or node.tag in BLOCKS:
            if text := SPACE.sub(" ", "".join(line)).strip(" "):
                yield text
            line = []
        if node is None:
            continue
        if node.tag in BLOCKS:
            left.append((None, False))
        for child in reversed(node.children):
            inside = taken or child is best
            if inside or isinstance(child, str) or child in path or child.density >= threshold or (
                node in article and 2 * child.link_chars <= child.chars
            ):
                left.append((child, inside or not isinstance(child, str) and child not in path))
    if text := SPACE.sub(" ", "".join(line)).strip(" "):
        yield text


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """The pages' other columns as struct ``row``, with their main ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"])

    packed = pages.select(F.struct(*[c for c in pages.columns if c != html]).alias("row"), F.col(html).alias("html"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, text string")
