"""Main text of web pages, by their markup and by what the pages of a site have in common.

The pages of a host are merged into a site style tree. Its nodes are places, paths of elements
with their classes. The importance of a node is the entropy of what it says (content) and of how
it is built (presentation) over the host's pages: near 0 where all pages have the same, 1 where
all differ. Markup adds weights, such as a telling class name. A branch whose importance times
weight is low is removed from every page of the host, inside articles too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.tables import stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(?=/?[a-zA-Z])[^>]*+\Z",
    re.S,
)
_NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

#: Elements whose content is not markup.
RAW_ELEMENTS = frozenset(["script", "style", "textarea", "title", "noscript", "iframe", "xmp"])
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Elements that begin and end a block of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that name what follows or surrounds them; they stay or go with the element around them.
LABEL_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption figcaption summary".split())
#: Elements that by their definition never hold main text.
SIDE_ELEMENTS = frozenset(
    "aside audio button canvas datalist dialog footer form head menu nav object select svg template video".split()
) | RAW_ELEMENTS
#: Words in a class, id or role that mark a part beside the main text.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie"
    " cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo"
    " recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe"
    " teaser toolbar widget".split()
)
#: Class names and ids of main text; on an article element they outweigh a name of the other kind.
MAIN_NAMES = frozenset("article content entry main post story".split())
#: What follows these words in a name tells of something else than the element.
_ABOUT_OTHERS = frozenset("category has no tag with without".split())

#: An open element on the left is closed by the start of one on the right.
_CLOSED_BY = {
    "p": BLOCK_ELEMENTS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "tr": frozenset(["tr"]),
}

#: A node is judged if it occurs beside so many different articles of its host.
MIN_PAGES = 8
#: A branch with less importance times weight is removed.
MIN_IMPORTANCE = 0.25
#: The part of a node's importance that its presentation makes up; the rest is its content.
PRESENTATION_PART = 0.2
SIDE_WEIGHT = 0.2

#: The removed places of all hosts are sent to every task up to this size, else joined by host.
BROADCAST_BYTES = 8 << 20
#: So many join keys share the pages of a host.
HOST_KEYS = 64

_U64 = (1 << 64) - 1


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _names(attributes: str) -> list[str]:
    return [name for found in _NAMING.findall(attributes) for name in "".join(found).split()]


def _name_weight(tag: str, names: list[str]) -> float:
    """Below 1 if class names or ids tell of a part beside the main text."""
    side = main = 0
    for name in names:
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        own = parts[: next((i for i, part in enumerate(parts) if part in _ABOUT_OTHERS), len(parts))]
        side += not SIDE_NAMES.isdisjoint(own)
        main += bool(own) and MAIN_NAMES.issuperset(own)
    return SIDE_WEIGHT if side > (main if tag == "article" else 0) and tag not in ("html", "body", "main") else 1.0


@dataclass
class Node:
    """An element that is open or was; ``place`` is a hash of its path."""

    tag: str
    parent: int
    place: int
    weight: float = 1.0
    in_main: bool = False
    holds_main: bool = False
    blocks: list[int] = field(default_factory=lambda: [0, 0])


@dataclass
class Page:
    """The elements of a page, parents first, and its blocks of text, each with the element it lies in."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]

    def main_blocks(self, template: Collection[int] = ()) -> list[int]:
        """The blocks left by markup and without the branches at the places in ``template``."""
        gone = []
        for node in self.nodes:
            low = node.weight < MIN_IMPORTANCE and not (node.holds_main and node.weight)
            gone.append(low or node.place in template or (node.parent >= 0 and gone[node.parent]))
        left = [i for i, (at, _) in enumerate(self.blocks) if not gone[at]]
        inside = [i for i in left if self.nodes[self.blocks[i][0]].in_main]
        size = lambda chosen: sum(len(self.blocks[i][1]) for i in chosen)
        titled = any(node.tag == "h1" and node.in_main and node.weight for node in self.nodes)
        return inside if titled or 2 * size(inside) >= size(left) else left

    def text(self, template: Collection[int] = ()) -> str:
        """The main text; a page of which the template would leave nothing keeps what markup leaves."""
        return "\n".join(self.blocks[i][1] for i in self.main_blocks(template) or self.main_blocks())

    def statistics(self) -> tuple[int, dict[int, tuple[int, int]]]:
        """A hash of the main text, and for each place hashes of what it says and how it is built."""
        chosen = set(self.main_blocks())
        said, built = [0], [0]
        for i, (at, text) in enumerate(self.blocks):
            said.append(said[-1] + (_digest(text) if i in chosen else 0))
            built.append(built[-1] + (self.nodes[at].place if i in chosen else 0))
        places: dict[int, tuple[int, int]] = {}
        for node in self.nodes:
            begin, end = node.blocks
            if said[end] > said[begin] and node.parent >= 0 and node.place != self.nodes[node.parent].place:
                before = places.get(node.place, (0, 0))
                places[node.place] = (before[0] + said[end] - said[begin], before[1] + built[end] - built[begin])
        return said[-1] & _U64, places


def parse_page(page: str) -> Page:
    """The elements and text blocks of a page. Parts that can't hold main text have no blocks."""
    nodes, blocks = [Node("", -1, 0)], []
    stack, pending, is_open = [0], [], Counter()

    def finish() -> None:
        words = html.unescape("".join(pending)).split()
        pending.clear()
        if words:
            blocks.append((stack[-1], " ".join(words)))

    def close(depth: int) -> None:
        if any(nodes[i].tag in BLOCK_ELEMENTS or nodes[i].weight < 1 for i in stack[depth:]):
            finish()
        for i in stack[depth:]:
            nodes[i].blocks[1] = len(blocks)
            is_open[nodes[i].tag] -= 1
        del stack[depth:]

    def mark_ancestors(i: int) -> None:
        while i >= 0 and not nodes[i].holds_main:
            nodes[i].holds_main = True
            i = nodes[i].parent

    at = 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        hidden = nodes[stack[-1]].weight == 0
        if not hidden:
            pending.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at, tag, attributes = found.end(), (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if found[1]:
            if is_open[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if nodes[stack[i]].tag == tag))
            continue
        if tag in VOID_ELEMENTS:
            if tag == "hr":
                finish()
            elif tag == "br" and not hidden:
                pending.append(" ")
            continue
        if tag in RAW_ELEMENTS:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        for i in range(len(stack) - 1, 0, -1):
            if tag in _CLOSED_BY.get(nodes[stack[i]].tag, ()):
                close(i)
                break
            if nodes[stack[i]].tag in BLOCK_ELEMENTS:
                break
        above = nodes[stack[-1]]
        names = _names(attributes)
        beside = tag in SIDE_ELEMENTS or (tag == "header" and not above.in_main)
        weight = 0.0 if beside or above.weight == 0 else _name_weight(tag, names)
        place = above.place
        if tag in BLOCK_ELEMENTS or weight < above.weight:
            finish()
            if tag not in LABEL_ELEMENTS:
                place = _digest(f"{place}/{tag}.{'.'.join(sorted(re.sub(r'[0-9]+', '', n) for n in names))}")
        in_main = above.in_main or tag in ("article", "main")
        nodes.append(Node(tag, stack[-1], place, weight, in_main, False, [len(blocks), 0]))
        stack.append(len(nodes) - 1)
        is_open[tag] += 1
        if weight and tag == "main":
            mark_ancestors(stack[-1])
        elif weight and tag == "h1" and in_main:
            outermost = next(i for i in stack if nodes[i].in_main)
            if nodes[outermost].weight == 1:
                mark_ancestors(outermost)
    finish()
    close(0)
    return Page(nodes, blocks)


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), "html")


def node_statistics(pages: DataFrame) -> DataFrame:
    """``host, article, place, said, built``: one row per page and place with main text, all but the host as hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                article, places = parse_page(page.as_py() or "").statistics()
                rows += [(host, article, place, said & _U64, built & _U64) for place, (said, built) in places.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            hashes = [pa.array(column, pa.uint64()).view(pa.int64()) for column in columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), *hashes], names=["host", "article", "place", "said", "built"]
            )

    found = _with_host(pages).filter("host != ''").select("host", "html")
    return found.mapInArrow(count, "host string, article bigint, place bigint, said bigint, built bigint")


def template_places(statistics: DataFrame) -> DataFrame:
    """``host, places``: the nodes of each site's style tree that have little importance.

    An article counts once, however many pages repeat it, so that its text isn't taken for a template.
    """

    def importance(column: str) -> DataFrame:
        versions = statistics.groupBy("host", "place", column, "article").agg(F.lit(1).alias("one"))
        counts = versions.groupBy("host", "place", column).agg(F.sum("one").alias("count"))
        n, parts = F.sum("count"), F.sum(F.col("count") * F.ln("count"))
        entropy = F.coalesce(F.try_divide(F.ln(n) - parts / n, F.ln(n)), F.lit(1.0))
        return counts.groupBy("host", "place").agg(n.alias(f"n_{column}"), entropy.alias(column))

    places = importance("said").join(importance("built"), ["host", "place"])
    value = (1 - PRESENTATION_PART) * F.col("said") + PRESENTATION_PART * F.col("built")
    low = places.filter((F.least("n_said", "n_built") >= MIN_PAGES) & (value < MIN_IMPORTANCE))
    return low.groupBy("host").agg(F.collect_list("place").alias("places"))


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with the ``places`` to remove; the pages of one host are spread over many tasks."""
    size = templates.agg(F.sum(F.octet_length("host") + 8 * F.size("places") + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return pages.join(F.broadcast(templates), "host", "left")
    keys = F.explode(F.sequence(F.lit(0), F.lit(HOST_KEYS - 1))).alias("part")
    parts = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_KEYS)).cast("int"))
    return parts.join(templates.select("host", "places", keys).hint("merge"), ["host", "part"], "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of each page, its blocks joined by newlines.

    A NULL or empty page has an empty text. Pages without a host are not compared, and repeated
    rows stay. Other columns of ``pages`` are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, places in zip(batch["html"], batch["places"], strict=True):
                template = {place & _U64 for place in places.as_py() or ()}
                texts.append(parse_page(page.as_py() or "").text(template))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    statistics = stored(node_statistics(pages), "page-nodes")
    templates = stored(template_places(statistics), "site-templates")
    joined = _join_templates(_with_host(pages), templates).select("page_id", "url", "html", "places")
    page_id = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {page_id}, url string, text string")
