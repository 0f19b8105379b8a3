"""The main text of web pages by composite text density.

A node's density is its characters per tag, lowered where much of the text is
links.  The node whose children have the largest sum of densities holds the
article.  The lowest density on the way from it up to the body is the threshold
for what else on that way belongs to the text.

Names of classes only say that a part may be a sidebar, a notice or the like.  A
part that holds most of the page's text is kept whatever it is called, unless it
is called reader comments or stands beside an element marked as the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import slices, texts

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)"""
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol"
    " option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
# Elements that hold no part of an article.
NEVER_TEXT = frozenset(
    "head nav header footer aside form button select menu dialog object audio video canvas".split()
)
# Classes, ids and roles made of these words, at least one of the first list, mark a part as beside the article.
# Any other word in the same name ("no-sidebar", "search-results") says that it is something else.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner"
    " cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe"
    " subscription signup login share sharing social related recommended sidebar widget nav navigation navbar menu breadcrumb breadcrumbs footer"
    " header masthead toolbar pagination pager copyright disclaimer search complementary"
    " contentinfo".split()
)
COMMENTS = frozenset("comment comments disqus replies respond".split())
QUALIFIERS = frozenset(
    "area articles bar block bottom box buttons column container global icons inner left links list"
    " main off page posts primary reader right row secondary section site slot small stories sub top"
    " unit user wrap wrapper".split()
)
# Which open elements a start tag closes.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
# Where the search for an element to close ends.
SCOPE = frozenset("html body table ul ol dl select div article section main".split())


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    beside: bool = False
    comments: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    holds_article: bool = False
    in_article: bool = False
    left_out: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def named(names: list[str], words: frozenset[str]) -> bool:
    """Whether one of the names is made of these words, with or without qualifiers."""
    for name in names:
        found = {word.lower() for word in _NAME_WORD.findall(name)}
        if found & words and found <= words | QUALIFIERS:
            return True
    return False


def parse(html: str) -> tuple[list[Node], list[tuple[int, int, str]]]:
    """The elements in page order, and the texts as (element, block number, text).

    Missing and stray end tags are taken as browsers take them.
    """
    nodes = [Node("html", -1)]
    runs: list[tuple[int, int, str]] = []
    open_nodes, block = [0], 0
    open_tags: Counter[str] = Counter()

    def close(tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for depth in range(len(open_nodes) - 1, 0, -1):
            tag = nodes[open_nodes[depth]].tag
            if tag in tags:
                open_tags.subtract(nodes[i].tag for i in open_nodes[depth:])
                del open_nodes[depth:]
                return
            if tag in within:
                return

    for piece in _PIECE.finditer(html):
        if piece["text"]:
            runs.append((open_nodes[-1], block, piece["text"]))
            continue
        if not piece["tag"]:
            continue
        tag = piece["tag"].lower()
        block += tag in BLOCK
        if piece["end"]:
            close({tag}, frozenset())
        elif tag == "br":
            runs.append((open_nodes[-1], block, " "))
        else:
            if tag in BLOCK:
                close({"p"}, SCOPE)
            if tag in CLOSES:
                close(CLOSES[tag], SCOPE)
            names = " ".join("".join(m) for m in _NAMES.findall(piece["rest"])).split() if "=" in piece["rest"] else []
            nodes.append(Node(tag, open_nodes[-1], named(names, BESIDE), named(names, COMMENTS)))
            if tag not in VOID:
                open_nodes.append(len(nodes) - 1)
                open_tags[tag] += 1
    return nodes, runs


def weigh(nodes: list[Node], runs: list[tuple[int, int, str]]) -> None:
    """Sets what is left out, and the densities of the rest."""
    plain = [0] * len(nodes)
    for i, _, text in runs:
        plain[i] += len(text.strip())
    for i in range(len(nodes) - 1, 0, -1):
        node, above = nodes[i], nodes[i].parent
        nodes[above].holds_article |= node.holds_article or (node.tag in ("article", "main") and not node.comments)
        plain[above] += 0 if node.tag == "a" or node.tag in NEVER_TEXT else plain[i]
    for i, node in enumerate(nodes[1:], 1):
        node.in_article = nodes[node.parent].in_article or node.tag in ("article", "main")
        # Beside an element that is marked as the article, length says nothing.
        most = 2 * plain[i] > plain[0] and (node.in_article or not nodes[0].holds_article)
        beside = node.beside and node.tag not in ("article", "main") and not most
        out = node.tag != "body" and not node.holds_article and (node.comments or beside)
        node.left_out = nodes[node.parent].left_out or node.tag in NEVER_TEXT or out
    for i, _, text in runs:
        nodes[i].chars += len(text.strip())
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent >= 0 and not node.left_out:
            above = nodes[node.parent]
            above.chars += node.chars
            above.link_chars += node.link_chars
            above.tags += node.tags + 1
            above.link_tags += node.link_tags
    page = nodes[0]
    page_links = page.link_chars / max(1, page.chars)
    for node in reversed(nodes):
        if node.left_out or not node.chars:
            continue
        links, tags = max(1, node.link_chars), max(1, node.tags)
        plain = max(1, node.chars - node.link_chars)
        base = log(node.chars / plain * node.link_chars + page_links * node.chars + e)
        ratio = node.chars / links * tags / max(1, node.link_tags)
        node.density = node.chars / tags * log(max(1.0, ratio)) / max(1.0, log(base) if base > 1 else 1.0)
        if node.parent >= 0:
            nodes[node.parent].density_sum += node.density


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one to a line; empty if there is none."""
    nodes, runs = parse(html)
    weigh(nodes, runs)
    # A single paragraph right under the body has no children whose densities could add up.
    best = max(range(len(nodes)), key=lambda i: (not nodes[i].left_out, nodes[i].density_sum, nodes[i].density))
    way = [best]
    while nodes[way[-1]].parent >= 0:
        way.append(nodes[way[-1]].parent)
    articles = [i for i in way if nodes[i].tag in ("article", "main")]
    top = articles[-1] if articles else best
    threshold = min(nodes[i].density for i in way)
    on_way = set(way)
    chosen = [False] * len(nodes)
    for i, node in enumerate(nodes):
        beside = not articles and node.parent in on_way and i not in on_way and node.density >= threshold > 0
        inside = i == top or beside or (node.parent >= 0 and chosen[node.parent])
        chosen[i] = inside and not node.left_out
    blocks: dict[int, list[str]] = {}
    for i, block, text in runs:
        if chosen[i]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    A null or empty html gives an empty text; repeated rows give repeated
    results; other columns are not read.
    """
    source = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array(map(main_text, texts(batch.column(2))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], names=["page_id", "url", "text"])

    return source.mapInArrow(extract, source.select("page_id", "url").schema.add("text", "string"))
