"""Extract the main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks. Signs such as the surrounding elements,
class names, links and length give each block a cost for being called content
and one for being called boilerplate. Neighbouring blocks, and blocks of one
enclosing element, pay when their labels differ. The labelling of least total cost is a
minimum cut between the two labels, found with maximum flow.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.io import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^>]*\Z|<[/!?]?\Z",
    re.S | re.I,
)
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
# What a page's head may hold. Anything else ends the head, as pages may leave out its end tag.
_HEAD = set("base head link meta noscript script style template title".split())
_BOILERPLATE = set("nav footer aside menu dialog button head iframe".split())
_CONTENT = set("article main".split())
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Names that tell what an element has or is filed under, not what it is.
_ABOUT = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no|category|tag)[_-]\S*", re.I)
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|login|masthead|menu"
    r"|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I
)
_HEADER_NAME = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_ITEMS = set("li dt dd".split())
_CERTAIN = 1000
_SIGN = 60


@dataclass
class Block:
    text: str
    name: str
    content: int  # cost of calling it boilerplate
    boilerplate: int  # cost of calling it content
    parents: tuple[int, int]  # the element that holds it beside others, and the next around that
    zone: tuple[int, ...]  # the elements around it that look like boilerplate


@dataclass
class Element:
    name: str
    number: int
    certain: bool  # boilerplate by its kind, or within such an element
    article: bool  # within an article
    signs: tuple[int, ...]  # elements from the outermost to this one that look like boilerplate


def _looks_like_boilerplate(name: str, attributes: str, article: bool) -> bool:
    if name in _CONTENT or name in ("html", "body"):
        return False
    names = _ABOUT.sub("", " ".join(x for m in _NAMES.findall(attributes) for x in m if x)) if attributes else ""
    # The header of an article holds its title.
    return name == "form" or bool(names and (_BOILERPLATE_NAMES.search(names) or not article and _HEADER_NAME.search(names)))


def _sign_costs(held: list[tuple[tuple[int, ...], int]], forms: set[int]) -> dict[int, int]:
    """What each element that looks like boilerplate adds to the cost of calling its text content.

    ``held`` has the signs and the unlinked length of each block. The cost falls
    as the element holds more of the page's text: a wrapper around nearly all of
    it is not boilerplate, whatever its name.
    """
    own: dict[tuple[int, ...], int] = {}
    for signs, length in held:
        own[signs] = own.get(signs, 0) + length
    inside: dict[int, int] = {}
    around: dict[int, tuple[int, ...]] = {}
    for signs, length in own.items():
        for depth, sign in enumerate(signs):
            inside[sign] = inside.get(sign, 0) + length
            around[sign] = signs[:depth]
    costs = {}
    for sign, outer in around.items():
        # A lone notice on a page without other text stays a notice.
        outside = 5 * sum(own.get(outer[:k], 0) for k in range(len(outer) + 1)) + 100 * (sign not in forms)
        costs[sign] = int(_SIGN * min(1.0, outside / max(1, inside[sign])) ** 2)
    return costs


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page with their costs; markup that is cut off at the end is left out."""
    blocks: list[Block] = []
    held: list[tuple[tuple[int, ...], int]] = []
    path = [Element("", 0, False, False, ())]
    # Elements that look like boilerplate but hold the page's article, and those that are forms.
    cleared: set[int] = set()
    forms: set[int] = set()
    # By element: the one around it, and whether it holds others.
    around, holds = [-1], [True]
    pieces: list[str] = []
    linked = at = count = 0
    in_link = contents = articles = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            inner = path[-1]
            share = min(1.0, linked / len(text))
            keep = 20 * inner.article + min(len(text), 400) // 40 + 3 * (text[-1] in ".!?…\"”»")
            # Headings and list items are short by nature.
            keep += inner.name in _ITEMS
            drop = _CERTAIN if inner.certain else 3 * (inner.name not in _HEADINGS | _ITEMS) + int(25 * share * (1 - 0.8 * inner.article))
            blocks.append(Block(text, inner.name, keep, drop, (inner.number, 0), ()))
            held.append((inner.signs, 0 if inner.certain else int(len(text) * (1 - share))))
        linked = 0

    def end_head() -> None:
        for depth, element in enumerate(path):
            if element.name == "head":
                del path[depth:]
                return

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            if path[-1].name == "head" and not page[at : token.start()].isspace():
                end_head()
            pieces.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in _HEAD and not token[2]:
            end_head()
        if name in _INLINE:
            if name == "a":
                in_link = not token[2]
            elif name == "br":
                pieces.append(" ")
            continue
        close()
        if token[2]:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].name == name:
                    del path[depth:]
                    break
        elif name not in _VOID:
            if path[-1].name == name and name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                path.pop()
            outer = path[-1]
            count += 1
            around.append(outer.number)
            holds.append(False)
            holds[outer.number] = True
            signs = outer.signs
            if name == "main" or name == "article" and (outer.article or not contents) and not articles:
                # Later articles in such elements are comments and teasers.
                cleared.update(signs)
            contents = contents or name in _CONTENT
            articles = articles or name == "article"
            certain = outer.certain or name in _BOILERPLATE or name == "header" and not outer.article
            if not certain and _looks_like_boilerplate(name, token[4], outer.article):
                signs = (*signs, count)
                if name == "form":
                    forms.add(count)
            path.append(Element(name, count, certain, outer.article or name in _CONTENT, signs))
    if path[-1].name == "head" and page[at:].strip():
        end_head()
    pieces.append(page[at:])
    close()
    held = [(tuple(s for s in signs if s not in cleared), length) for signs, length in held]
    costs = _sign_costs(held, forms)
    for block, (signs, _) in zip(blocks, held, strict=True):
        block.boilerplate += max((costs[s] for s in signs), default=0)
        parent = block.parents[0]
        parent = parent if holds[parent] else around[parent]
        block.parents = parent, around[parent]
        block.zone = (-1,) if block.boilerplate >= _CERTAIN else signs
    return blocks


def minimum_cut(content: list[int], boilerplate: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the content side of a minimum cut.

    A node pays ``content`` if it is cut from the content side and
    ``boilerplate`` if it is not; an edge pays its weight if it is cut. Ties
    go to boilerplate.
    """
    n = len(content)
    to: list[int] = []
    room: list[int] = []
    arcs: list[list[int]] = [[] for _ in range(n)]
    for a, b, weight in edges:
        for x, y in ((a, b), (b, a)):  # an arc's opposite has the neighbouring number
            arcs[x].append(len(to))
            to.append(y)
            room.append(weight)
    # What both terminals give a node flows straight through it.
    left = [c - b for c, b in zip(content, boilerplate, strict=True)]
    while True:
        distance = [0 if x > 0 else -1 for x in left]
        queue, open_ends = [k for k in range(n) if left[k] > 0], 0
        for a in queue:
            for arc in arcs[a]:
                b = to[arc]
                if room[arc] and distance[b] < 0:
                    distance[b] = distance[a] + 1
                    open_ends += left[b] < 0
                    queue.append(b)
        if not open_ends:
            return [d >= 0 for d in distance]
        # Fill all shortest ways at once; each arc is given up only once in a pass.
        tried = [0] * n
        for start in range(n):
            way, a = [], start
            while left[start] > 0:
                if left[a] < 0:
                    amount = min(left[start], -left[a], *(room[arc] for arc in way))
                    left[start] -= amount
                    left[a] += amount
                    for arc in way:
                        room[arc] -= amount
                        room[arc ^ 1] += amount
                    full = next((k for k, arc in enumerate(way) if not room[arc]), len(way))
                    if full < len(way):
                        a = to[way[full] ^ 1]
                        del way[full:]
                elif tried[a] < len(arcs[a]):
                    arc = arcs[a][tried[a]]
                    if room[arc] and distance[to[arc]] == distance[a] + 1:
                        way.append(arc)
                        a = to[arc]
                    else:
                        tried[a] += 1
                elif way:
                    a = to[way.pop() ^ 1]
                    tried[a] += 1
                else:
                    break


def main_text(page: str | None) -> str:
    """The page's content blocks in order, one to a line; empty if it has none."""
    blocks = page_blocks(page or "")
    edges, last = [], {}
    for k, block in enumerate(blocks):
        # What looks like boilerplate by its markup says nothing of the text around it.
        for place, weight in ((None, 1), (block.parents[0], 2), (block.parents[1], 2)):
            before = last.get((block.zone, place))
            # A heading belongs to what follows it.
            if before is not None and (place is None or block.name not in _HEADINGS):
                edges.append((before, k, weight))
            last[block.zone, place] = k
    kept = minimum_cut([b.content for b in blocks], [b.boilerplate for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """All pages with their main text in column ``into``; null and empty pages have an empty text."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return pages.withColumn(into, extracted(page))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
