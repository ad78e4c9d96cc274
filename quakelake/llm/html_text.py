"""Main text of web pages by composite text density.

A page becomes a tree without the elements that are never article text (menus,
scripts, adverts and the like, known by tag, role or class). Every node's
density is its characters per tag, adjusted for how much of it is links. The
subtree whose children have the largest density sum is the heart of the
article. The least density on the path from the body to it is the threshold
for what else belongs to the article: neighbours of the path at least as dense
are kept, others are not. Inside the article or main element around the heart
everything is kept.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.session import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset("head title script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu audio video".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu".split())
#: Class names and ids, or their first words, that mark what surrounds an article.
DROPPED_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments cookie cookies consent notice notices newsletter popup modal share sharing social related disqus".split())
#: A name with "comments" in it marks readers' comments, but not with one of these words.
_ABOUT_COMMENTS = frozenset("no has have with without".split())
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: A start tag ends an open element of these tags, if nothing in ``_SCOPES`` lies between.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("article body div dl main ol section table td th ul".split())


class Node:
    __slots__ = ("tag", "parent", "items", "dropped", "marked", "chars", "link_chars", "tags", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.marked = False
        self.items: list[Node | str] = []


def _is_boilerplate(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    return bool(
        (attributes.get("role") or "").lower() in DROPPED_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or re.search(r"display\s*:\s*none", attributes.get("style") or "")
    )


def _is_marked(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element seems to surround an article: a form, or one whose class name or id says so.

    Readers' comments can be articles of their own."""
    if tag in ("html", "body", "main"):
        return False
    names = [re.findall("[a-z0-9]+", name) for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()]
    if any({"comment", "comments"} & set(words) and not _ABOUT_COMMENTS & set(words) for words in names):
        return True
    return tag == "form" or (tag != "article" and any(words and words[0] in DROPPED_WORDS for words in names))


class _Tree(HTMLParser):
    """Builds the tree of a page; elements that are never closed end where a browser ends them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.depth: dict[str, int] = {}

    def _close(self, tags: frozenset[str] | set[str], scopes: frozenset[str] = frozenset()) -> None:
        if not any(self.depth.get(t) for t in tags):
            return
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in scopes:
                return
            node = node.parent
        while node.parent and self.at is not node.parent:
            self.depth[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.at.items.append("\n" if tag == "hr" else " ")
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
        if tag in _ENDS:
            self._close(_ENDS[tag], _SCOPES - {tag} - _ENDS[tag])
        in_article = bool(self.depth.get("article") or self.depth.get("main"))
        node = Node(tag, self.at, self.at.dropped or _is_boilerplate(tag, dict(attrs), in_article))
        node.marked = _is_marked(tag, dict(attrs))
        if not node.dropped:
            self.at.items.append(node)
        self.at = node
        self.depth[tag] = self.depth.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        # A slash closes only void elements; on any other tag it means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close({tag})

    def handle_data(self, data):
        if not self.at.dropped:
            self.at.items.append(data)


def _in_order(root: Node) -> list[Node]:
    """All nodes, parents first."""
    found = [root]
    for node in found:
        found.extend(x for x in node.items if isinstance(x, Node))
    return found


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        inner = [x for x in node.items if isinstance(x, Node)]
        node.chars = sum(len(x.strip()) for x in node.items if isinstance(x, str)) + sum(x.chars for x in inner)
        node.tags = len(inner) + sum(x.tags for x in inner)
        is_link = node.tag == "a"
        node.link_chars = node.chars if is_link else sum(x.link_chars for x in inner)
        node.link_tags = sum(x.link_tags + (x.tag == "a") for x in inner)
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        chars, tags, links, link_tags = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        plain = max(1, chars - node.link_chars)
        base = math.log(chars / plain * links + share * chars + math.e)
        node.density = chars / tags * math.log(max(1, chars / links * tags / link_tags), base) if chars else 0.0


def _drop_marked(nodes: list[Node]) -> None:
    """Drop marked elements, but none that holds the article or, on a page without one, most of the text."""
    articles = [n for n in nodes if n.tag == "article" and n.chars] or [n for n in nodes if n.tag == "main" and n.chars]
    holding, node = set(), max(articles, key=lambda n: n.chars, default=None)
    while node:
        holding.add(id(node))
        node = node.parent

    def stays(item: Node | str) -> bool:
        return isinstance(item, str) or not item.marked or id(item) in holding or (not articles and 2 * item.chars > nodes[0].chars)

    for node in nodes:
        node.items = [x for x in node.items if stays(x)]


def _is_link_list(node: Node) -> bool:
    return node.tag in BLOCKS and node.link_tags > 1 and 5 * node.link_chars > 4 * node.chars


def _blocks(nodes: list[Node | str]) -> Iterator[str]:
    """The texts of ``nodes`` with ``\\n`` wherever a block starts or ends."""
    stack: list[Node | str] = list(reversed(nodes))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            yield item if item == "\n" else re.sub(r"\s+", " ", item)
        elif item.tag in BLOCKS:
            stack.extend(["\n", *reversed(item.items), "\n"])
        else:
            stack.extend(reversed(item.items))


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space inside a block made single."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    nodes = _in_order(tree.root)
    _measure(nodes)
    if any(n.marked for n in nodes):
        _drop_marked(nodes)
        nodes = _in_order(tree.root)
        _measure(nodes)
    best = max(nodes, key=lambda n: sum(x.density for x in n.items if isinstance(x, Node)))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    article = next((n for tag in ("article", "main") for n in reversed(path) if n.tag == tag), None)
    inside = {id(n) for n in _in_order(article)} if article else set()
    whole = inside | {id(n) for n in path} if article else inside

    def belongs(item: Node | str, on_path: Node) -> bool:
        return isinstance(item, str) or item is on_path or (item.density >= threshold and 2 * item.link_chars < item.chars)

    for child, parent in zip(path, path[1:]):
        if id(parent) not in inside:
            parent.items = [x for x in parent.items if belongs(x, child)]
    for node in nodes:
        if id(node) not in inside:
            node.items = ["\n" if isinstance(x, Node) and id(x) not in whole and _is_link_list(x) else x for x in node.items]
    lines = (re.sub(" +", " ", line).strip() for line in "".join(_blocks([tree.root])).split("\n"))
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null,
    empty or wholly boilerplate page has the text ``""``. Pages may be cut off
    anywhere and leave elements open.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
