"""The main text of web pages, separated from menus, adverts and other boilerplate by a minimum cut.

A page is cut into text blocks. A logistic classifier over text and container
features prices each block's two possible labels; neighbouring blocks, and blocks
next to each other in the same container, are tied by a price for different
labels that falls with their distance in the document tree. The cheapest
labelling of the whole page is a minimum cut, found by maximum flow.

The classifier starts from fixed expectations and is fitted on a bounded sample
of pages whose mark-up names its article: blocks inside are content, all others
are not. Every example is also shown without its container features, so that pages
without telling mark-up are judged by their text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import sampled_texts
from paddock.tables import load

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Class names such as has-sidebar describe the page's layout and not the element.
LAYOUT = re.compile(r"\b(?:has|with|without|no)[-_][\w-]+", re.I)
#: Elements whose content is no mark-up; it ends at their end tag only.
RAW = frozenset("script style title textarea iframe".split())
#: Elements whose text isn't shown, up to where they or their parent close.
HIDDEN = frozenset("noscript template select option button svg object canvas audio video annotation annotation-xml".split())
#: Start tags that end a drawing left open.
ENDS_SVG = frozenset("article main section p div h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre body".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img"
    " math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup munder mover munderover mmultiscripts mtable mtr mtd".split()
)
#: Elements that may stand inside a sentence.
PHRASING = INLINE | HIDDEN
CLOSED_BY_SIBLING = {"option": {"option"}, "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTENT = frozenset("article main content post entry story articlebody".split())
BOILERPLATE = frozenset(
    "nav navigation menu header footer aside sidebar ad ads advert advertisement promo banner sponsored cookie cookies consent notice"
    " comment comments reply replies discussion related recommended share social subscribe newsletter signup login search form breadcrumb"
    " breadcrumbs widget popup modal copyright legal disclaimer pagination toolbar".split()
)
ARTICLE_TAGS = ("article", "main")


@dataclass(eq=False)
class _Element:
    tag: str
    above: _Element | None = None  # the nearest element that isn't inline
    depth: int = 0
    innermost: int = 0  # 1 below a content container, -1 below a boilerplate one, by the nearest such ancestor
    boilerplate: bool = False
    in_form: bool = False  # a form may also stand around a whole page, so a content container inside it counts
    in_article: bool = False
    hidden: bool = False


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    linked: int
    heading: bool
    holder: _Element
    innermost: int
    boilerplate: bool
    in_article: bool


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in page order, without scripts, styles, comments and form controls."""
    found: list[Block] = []
    stack = [_Element("")]
    parts: list[str] = []
    opened: Counter[str] = Counter()
    linked, heading, at, page = 0, False, 0, page or ""
    last_tag = page.rfind(">")

    def close() -> None:
        nonlocal linked, heading
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            holder = next(e for e in reversed(stack) if e.tag not in INLINE)
            found.append(Block(text, linked, heading, holder, holder.innermost, holder.boilerplate or holder.in_form, holder.in_article))
        parts.clear()
        linked, heading = 0, False

    def say(text: str) -> None:
        nonlocal linked, heading
        if text and not stack[-1].hidden:
            parts.append(text)
            if not text.isspace():
                heading = heading or any(e.tag in ("h1", "h2", "h3", "h4", "h5", "h6") for e in stack[-3:])
                linked += len(text) if any(e.tag == "a" for e in stack[-4:]) else 0

    def leave(depth: int) -> None:
        """Close the elements from ``depth`` on."""
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    while at < len(page):
        # Without this, every unfinished tag would be read to the end of the page.
        tag = TAG.search(page, at) if at <= last_tag else None
        if tag is None:
            say(page[at:].partition("<!--")[0])
            break
        say(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in ("br", "mtr", "mtd"):
            parts.append(" ")
        elif name not in INLINE and not name.startswith("annotation"):
            close()
        if tag[1]:
            for depth in range(len(stack) - 1 if opened[name] else 0, 0, -1):
                if stack[depth].tag == name:
                    leave(depth)
                    break
                if stack[depth].tag not in INLINE and name in INLINE:
                    break
            continue
        if name in RAW and not tag[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID or name in HIDDEN and tag[3].endswith("/"):
            continue
        if name in ENDS_SVG and stack[-1].hidden:
            drawing = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in ("svg", "foreignobject")), 0)
            if stack[drawing].tag == "svg":
                leave(drawing)
        closes = CLOSED_BY_SIBLING.get(name, ())
        while len(stack) > 1 and (stack[-1].tag in closes or name not in PHRASING and (stack[-1].tag in INLINE or stack[-1].tag == "p")):
            leave(len(stack) - 1)
        names = {name}
        if tag[3] and name not in ("html", "body"):
            names |= {w for m in NAMES.finditer(tag[3]) for w in re.split(r"[^a-z]+", LAYOUT.sub("", "".join(filter(None, m.groups()))).lower())}
        above = stack[-1]
        marked = names & BOILERPLATE - ({"header"} if name == "header" and above.in_article else set())
        content = bool(names & CONTENT) and not marked
        block = above if above.tag not in INLINE else above.above
        opened[name] += 1
        stack.append(
            _Element(
                name, block, block.depth + 1, -1 if marked else 1 if content else above.innermost,
                bool(marked - {"form"}) or above.boilerplate and not (content and name == "main"),
                marked == {"form"} or above.in_form and not content,
                above.in_article or name in ARTICLE_TAGS, above.hidden or name in HIDDEN,
            )
        )
    close()
    return found


#: Feature weights before any page has been seen: positive speaks for content.
EXPECTED = np.array([-1.5, 0.6, -3.0, 1.0, 0.5, 3.0, -5.0])


def features(block: Block) -> list[float]:
    """Constant, length, share of linked text, sentences, heading, and the two container features."""
    words = block.text.count(" ") + 1
    return [1.0, np.log1p(words) if words < 60 else 4.1, min(1.0, block.linked / len(block.text)), float(block.text[-1] in ".!?:\"”»"), float(block.heading), float(block.innermost > 0), float(block.boilerplate)]


def fit(rows: np.ndarray, content: np.ndarray, hold: float = 0.01, steps: int = 30) -> np.ndarray:
    """Logistic weights by Newton steps, drawn towards the expected ones with strength ``hold``."""
    bare = rows.copy()
    bare[:, -2:] = 0
    rows, content = np.concatenate([rows, bare]), np.concatenate([content, content]).astype(float)
    weights = EXPECTED.copy()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (content - chance) / len(rows) - hold * (weights - EXPECTED)
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows / len(rows) + hold * np.eye(rows.shape[1])
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _steps(a: _Element, b: _Element) -> int:
    """The number of steps between two elements in the document tree."""
    steps = 0
    while a is not b:
        a, b = (a.above, b) if a.depth >= b.depth else (a, b.above)
        steps += 1
    return steps


def ties(page: list[Block]) -> list[tuple[int, int, float]]:
    """Prices for labelling two neighbouring blocks differently."""
    edges, last_in = [], {}
    for i, block in enumerate(page):
        holder = id(block.holder.above)
        near = {i - 1, last_in.get(holder, i - 1)} - {-1, i} if i else set()
        for j in near:
            edges.append((j, i, 1.0 / (_steps(block.holder, page[j].holder) + 1)))
        last_in[holder] = i
    return edges


def minimum_cut(leaning: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The side of every node in a minimum cut; True is the source side.

    ``leaning`` is a node's capacity from the source (positive) or to the sink
    (negative). Nodes whose own capacity exceeds all their ties take their side in
    every minimum cut; they are settled first and pass their ties on as capacities.
    """
    leaning = list(leaning)
    around: list[dict[int, float]] = [{} for _ in leaning]
    for a, b, price in edges:
        around[a][b] = around[a].get(b, 0.0) + price
        around[b][a] = around[b].get(a, 0.0) + price
    side: list[bool | None] = [None] * len(leaning)
    waiting = deque(range(len(leaning)))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(leaning[i]) >= sum(around[i].values()):
            side[i] = leaning[i] > 0
            for j, price in around[i].items():
                leaning[j] += price if side[i] else -price
                del around[j][i]
                waiting.append(j)
            around[i] = {}
    rest = [i for i, s in enumerate(side) if s is None]
    if rest:
        source, sink = len(leaning), len(leaning) + 1
        spare = {i: dict(around[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            start, end = (source, i) if leaning[i] > 0 else (i, sink)
            spare[start][end] = abs(leaning[i])
            spare[end][start] = 0.0
        while True:
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, room in spare[i].items():
                    if room > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                break
            path, i = [], sink
            while i != source:
                path.append((came[i], i))
                i = came[i]
            flow = min(spare[a][b] for a, b in path)
            for a, b in path:
                spare[a][b] -= flow
                spare[b][a] += flow
        for i in rest:
            side[i] = i in came
    return [bool(s) for s in side]


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, one to a line; empty when there are none."""
    found = blocks(page)
    if not found:
        return ""
    leaning = (np.array([features(b) for b in found]) @ weights).tolist()
    return "\n".join(b.text for b, kept in zip(found, minimum_cut(leaning, ties(found))) if kept)


def train(pages: DataFrame, id_column: str = "page_id", page: str = "html", sample: int = 500) -> np.ndarray:
    """Fit the classifier on up to 100 evenly spaced blocks of each of ``sample`` pages, picked by a hash of the id.

    Pages that name no article teach nothing; without any that do, the expected
    weights stand.
    """

    @F.pandas_udf("array<array<double>>")
    def examples(found: pd.Series) -> pd.Series:
        def of(text: str | None) -> list[list[float]]:
            own = blocks(text)
            if not any(b.in_article for b in own):
                return []
            return [[*features(b), float(b.in_article and not b.boilerplate)] for b in own[:: len(own) // 100 + 1]]

        return found.map(of)

    rows = sampled_texts(pages, id_column, page, sample).select(F.explode(examples(page)).alias("row")).orderBy("row").collect()
    if not rows:
        return EXPECTED
    table = np.array([r.row for r in rows])
    return fit(table[:, :-1], table[:, -1])


def main_text_of(page: str | Column, weights: np.ndarray) -> Column:
    """The main text of an HTML column, as a string that is never null."""

    @F.pandas_udf("string")
    def extract(found: pd.Series) -> pd.Series:
        return found.map(lambda p: main_text(p, weights))

    return extract(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = load(spark, folder, "pages")
    return pages.select("page_id", "url", main_text_of("html", train(pages)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
