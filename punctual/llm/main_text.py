"""Extract the main text of web pages: the article, without what the site wraps around it.

All pages of a host are merged into one *site style tree*.  Its nodes are the
places where elements occur (tag, id and classes of an element and of all around
it), and each node collects how pages fill it: with which child elements, and with
which texts.  A menu or a notice looks and reads the same on page after page, while
an article differs each time.  So a node's importance is the entropy of its layouts
and the variety of its texts, and, for what it holds, the mean importance of its
parts.  Branches without any important part are removed from each page.

Elements can also say what they are.  ``nav`` or ``class="ad"`` counts as a branch of
no importance even on a host's only page, and where a page marks its ``article`` or
``main`` part, its text comes from there.

The tree is built from counts that Spark sums over all pages, and what its nodes
hold is gathered in steps that each reach twice as far up, so no task holds a whole
site, however many pages it has, and no element lies too deep to be judged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.common import keep

# A comment, a declaration, or a tag with its name and attributes.  A quote only counts after an equals sign.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
TELLING = frozenset("id class role itemprop hidden".split())

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
RAW = frozenset("script style title textarea noscript iframe template svg math object".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# A new one of these ends an open one of the same line, up to the element that may hold both.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Any other element ends an open paragraph, unless it stands in a cell or box within that paragraph.
PARAGRAPH = ({"p"}, {"td", "th", "table", "li", "div", "section", "article"})
CLUTTER_TAGS = frozenset("nav footer aside form button select menu dialog".split())
CLUTTER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
CONTENT_NAMES = frozenset("content article post entry story".split())
# Words that name clutter in ids and classes, alone or as the last word before a word for a container.
CLUTTER_NAME = re.compile(
    r"""(?!(?:no|has|with|is|without|hide)[-_])(?:.*[-_])?
    (?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|promotion|banner|nav|navbar|navigation|menu|submenu|breadcrumbs?|sidebar|
    footer|header|masthead|topbar|comments?|disqus|replies|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|
    subscription|signup|login|share|sharing|social|related|recommended|recommendations|widgets?|toolbar|pagination|pager|search|skip)
    (?:[-_]?(?:container|wrapper|wrap|box|area|section|list|block|inner|bar|form|items?|links?|\d+))*""",
    re.X,
)

PAGES, IMPORTANCE, DAMPING = 3, 0.2, 0.9
BROADCAST_NODES = 1_000_000
UNSIGNED = (1 << 64) - 1

RAW_END = {tag: re.compile(rf"</{tag}[\s/>][^>]*+>?", re.I) for tag in RAW}


@dataclass(slots=True)
class Element:
    """An open or closed element of a page.  Inline elements share the ``node`` of the element around them."""

    tag: str
    node: int
    depth: int
    around: Element | None = None
    article: bool = False  # lies in the part that the page marks as its article
    clutter: bool = False  # it or an element around it says that it is clutter
    hidden: bool = False  # inline clutter within other text
    named: int = 0  # 1 or -1 where the element itself says what it is
    parts: list[Element] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


def says_clutter(tag: str, given: dict[str, str], in_article: bool) -> bool:
    """Whether tag, role, id or classes call the element clutter.  An article's own header belongs to it."""
    if "hidden" in given or tag in CLUTTER_TAGS or given.get("role", "").lower() in CLUTTER_ROLES or tag == "header" and not in_article:
        return True
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", f"{given.get('id', '')} {given.get('class', '')}").lower().split()
    if tag in ("html", "body", "article", "main"):
        return tag == "article" and "comment" in names
    if not names or CONTENT_NAMES.intersection(names):
        return False
    return any(CLUTTER_NAME.fullmatch(n) and not (in_article and n.endswith("header")) for n in names)


@lru_cache(maxsize=1 << 14)
def describe(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """The name that equal places share across pages, and whether the element calls itself clutter or the article."""
    given = {k.lower(): b or c or d for k, b, c, d in ATTRIBUTE.findall(attributes) if k.lower() in TELLING}
    marked = tag in ("article", "main") or given.get("role") == "main" or given.get("itemprop") == "articleBody"
    # Longer numbers (post-1234) tell pages apart, short ones (column-2) places.
    name = re.sub(r"\d\d+", "0", f"{tag}#{given.get('id', '')}.{given.get('class', '')}") if given else tag
    return name, says_clutter(tag, given, in_article), marked


@lru_cache(maxsize=1 << 16)
def place_within(node: int, name: str) -> int:
    return xxhash.xxh64_intdigest(name, node)


def child(at: Element, tag: str, attributes: str, removed: frozenset[int]) -> Element:
    """The element that a start tag opens within ``at``."""
    name, clutter, marked = describe(tag, attributes, at.article)
    if tag in INLINE:
        return Element(tag, at.node, at.depth, at, at.article, at.clutter, at.hidden or clutter and not at.clutter)
    new = Element(tag, at.node, at.depth, at, at.article or marked, at.clutter or clutter, False, -1 if clutter else int(marked))
    new.node, new.depth = place_within(at.node, name), at.depth + 1
    at.parts.append(new)
    # Plain paragraphs of a marked article stay even if other articles repeat them.
    new.clutter |= new.node in removed and not marked and (name != tag or not at.article)
    return new


def read(html: str, site: int = 0, removed: frozenset[int] = frozenset()) -> tuple[Element, list[tuple[str, bool]]]:
    """The page's elements as a tree below one root, and its blocks of text outside clutter and ``removed`` nodes, in
    order, each with whether it lies in the marked article."""
    root = at = Element("", site & UNSIGNED, 0)
    found: list[tuple[str, bool]] = []
    pieces: list[str] = []

    def end_block() -> None:
        if not pieces:
            return
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            owner = at
            while owner.tag in INLINE:
                owner = owner.around
            owner.texts.append(text)
            if not owner.clutter:
                found.append((text, owner.article))

    def outward(tags: set[str], until: frozenset[str] | set[str]) -> Element | None:
        """The nearest open element with one of ``tags``, unless one of ``until`` comes first."""
        here = at
        while here.around and here.tag not in tags:
            if here.tag in until:
                return None
            here = here.around
        return here if here.around else None

    place = 0
    while m := MARKUP.search(html, place):
        if m.start() > place and not at.hidden:
            pieces.append(html[place : m.start()])
        place = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in RAW:
            if not m[1] and not (tag in ("svg", "math") and m[3].endswith("/")):
                end = RAW_END[tag].search(html, place)
                place = end.end() if end else len(html)
        elif tag in INLINE:
            if not m[1]:
                at = child(at, tag, m[3], removed)
                continue
            open_ = at
            while open_.tag in INLINE and open_.tag != tag:
                open_ = open_.around
            if open_.tag == tag:
                at = open_.around
        elif tag == "br":
            pieces.append(" ")
        elif tag not in EMPTY:
            if m[1]:
                if open_ := outward({tag}, frozenset()):
                    end_block()
                    at = open_.around
                continue
            end_block()
            if open_ := outward(*CLOSES.get(tag, PARAGRAPH)):
                at = open_.around
            at = child(at, tag, m[3], removed)
        elif tag == "hr":
            end_block()
    if not at.hidden:
        pieces.append(html[place:])
    end_block()
    return root, found


def main_text(html: str | None, site: int = 0, removed: frozenset[int] = frozenset()) -> str:
    """The page's blocks of main text, joined by line ends."""
    found = read(html or "", site, removed)[1]
    marked = any(in_article for _, in_article in found)
    return "\n".join(text for text, in_article in found if in_article or not marked)


def count_places(pages: pd.DataFrame) -> pd.DataFrame:
    """What the pages (site, html) add to the trees of their sites.

    One row for each node (kind 0), each layout of a node (1) and each text in it (2): on how many pages it occurs (for
    layouts, how often) and, summed over its occurrences, its share in what the element around it holds (for layouts,
    that of the node's own text)."""
    about: dict[int, tuple[int, int, int, int]] = {}
    n: Counter[tuple[int, int, int]] = Counter()
    share: Counter[tuple[int, int, int]] = Counter()
    for site, html in zip(pages["site"], pages["html"]):
        seen = set()
        open_ = [read(html or "", site)[0]]
        while open_:
            at = open_.pop()
            held = len(at.parts) + bool(at.texts)
            for part in at.parts:
                about[part.node] = (site, at.node, part.depth, part.named)
                seen.add((part.node, 0, 0))
                share[part.node, 0, 0] += 1 / held
            open_ += at.parts
            if at.depth:
                layout = (at.node, 1, xxhash.xxh64_intdigest(" ".join([str(p.node) for p in at.parts]), bool(at.texts)))
                n[layout] += 1
                share[layout] += bool(at.texts) / max(held, 1)
                seen.update((at.node, 2, xxhash.xxh64_intdigest(re.sub(r"\d+", "0", text))) for text in at.texts)
        n.update(seen)
    rows = [(node, kind, value, count, share[node, kind, value], *about[node]) for (node, kind, value), count in n.items()]
    out = pd.DataFrame(rows, columns=["node", "kind", "value", "n", "share", "site", "parent", "depth", "named"])
    for c in ("node", "value", "parent"):
        out[c] = out[c].astype("uint64").astype("int64")
    return out


def style_tree(pages: DataFrame) -> DataFrame:
    """(site, node, parent, depth, named, pages, share, own, layouts, layout, text) for each node of the sites of
    ``pages`` (site, html): its number of layouts, their entropy and the variety of its texts, both from 0 to 1."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield count_places(batch)

    schema = "node long, kind int, value long, n long, share double, site long, parent long, depth int, named int"
    is_, ln = (lambda kind: F.col("kind") == kind), F.ln("n")
    total = lambda value, kind: F.coalesce(F.sum(F.when(is_(kind), value)), F.lit(0.0))
    return (
        pages.mapInPandas(count, schema)
        .groupBy("node", "kind", "value")
        .agg(F.sum("n").alias("n"), F.sum("share").alias("share"), *[F.max(c).alias(c) for c in ("site", "parent", "depth", "named")])
        .groupBy("node")
        .agg(
            *[F.max(c).alias(c) for c in ("site", "parent", "depth", "named")],
            F.sum(F.when(is_(0), F.col("n"))).alias("pages"),
            total(F.col("share"), 0).alias("share"),
            total(F.col("share"), 1).alias("own"),
            F.count_if(is_(1)).alias("layouts"),
            total(F.col("n"), 1).alias("times"),
            total(F.col("n") * ln, 1).alias("n_ln_n"),
            F.count_if(is_(2)).alias("texts"),
            total(ln, 2).alias("ln_n"),
        )
        .withColumn("layout", F.when(F.col("times") > 1, 1 - F.col("n_ln_n") / F.col("times") / F.ln("times")).otherwise(1.0))
        .withColumn("text", F.when((F.col("pages") > 1) & (F.col("texts") > 0), 1 - F.col("ln_n") / F.col("texts") / F.ln("pages")).otherwise(1.0))
        .drop("times", "n_ln_n", "texts", "ln_n")
    )


def gathered(nodes: DataFrame, rounds: int, gather: Callable[[Column], Column], both: Callable[[Column, Column], Column]) -> DataFrame:
    """(node, value): the ``value`` of each of ``nodes`` (node, parent, factor, value) together with those of all nodes below
    it, each times the factors on its way up.

    Every round doubles the number of levels that a node has heard from, as each then points twice as far up."""
    known = nodes
    for _ in range(rounds):
        low = known.where("parent is not null")
        heard = low.groupBy(F.col("parent").alias("node")).agg(gather(F.col("factor") * F.col("value")).alias("heard"))
        above = known.select(F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("factor").alias("onward"))
        further = low.join(above, "parent").select("node", F.col("next").alias("parent"), (F.col("factor") * F.col("onward")).alias("factor"))
        known = known.select("node", "value").join(heard, "node", "left").join(further, "node", "left")
        known = keep(known.select("node", "parent", "factor", both(F.col("value"), F.col("heard")).alias("value")), "gathered")
    return known.select("node", "value")


def unimportant(tree: DataFrame) -> DataFrame:
    """(site, nodes): for each site the nodes that hold nothing important.

    A node's importance mixes the entropy of its layouts with the mean importance of its parts, its own text being one
    of them; the more layouts it has, the more they count.  So it is a sum over all nodes below it.  What is on fewer than
    ``PAGES`` pages, or says itself what it is, isn't judged by numbers."""
    nodes = keep(tree, "style-tree")
    rounds = max((nodes.agg(F.max("depth")).first()[0] or 0) - 1, 0).bit_length()
    named, damp = F.col("named") != 0, F.pow(F.lit(DAMPING), F.col("layouts"))
    weight = F.coalesce("weight", F.lit(0.0)) + F.col("own")
    # how much the importance of a part adds to that of the node for each unit of its share
    passed = F.when(named, 0.0).otherwise(F.coalesce(F.try_divide(damp, weight), F.lit(0.0)))
    alone = F.when(named, (F.col("named") > 0).cast("double")).otherwise((1 - damp) * F.col("layout") + F.col("passed") * F.col("own") * F.col("text"))
    parts = nodes.where("depth > 1").groupBy(F.col("parent").alias("node")).agg(F.sum("share").alias("weight"))
    each = nodes.join(parts, "node", "left").withColumn("passed", passed).withColumn("value", alone)
    above = each.select(F.col("node").alias("parent"), F.col("passed").alias("to_parent"))
    linked = each.where("depth > 1").join(above, "parent").select("node", "parent", (F.col("share") * F.col("to_parent")).alias("factor"), "value")
    top = each.where("depth = 1").select("node", F.lit(None).cast("long").alias("parent"), F.lit(None).cast("double").alias("factor"), "value")
    links = keep(linked.unionByName(top), "links")
    importance = gathered(links, rounds, F.sum, lambda own, heard: own + F.coalesce(heard, F.lit(0.0)))
    peaks = links.select("node", "parent", F.lit(1.0).alias("factor")).join(importance, "node")
    low = gathered(peaks, rounds, F.max, F.greatest).where(F.col("value") < IMPORTANCE)
    judged = nodes.where((F.col("named") == 0) & (F.col("pages") >= PAGES)).select("site", "node")
    return judged.join(low, "node").groupBy("site").agg(F.collect_set("node").alias("nodes"))


def extract(pages: DataFrame) -> DataFrame:
    """(row, text): every row of ``pages`` (url, html and any more columns), whole, and the main text of its html.

    White space within a block becomes one space; blocks are joined by line ends.  A null or empty page, or one without
    main text, gets an empty text.  Pages whose url names no host are judged by their own elements only.  Equal rows get
    equal texts."""
    host = F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.struct("*").alias("row"), F.when(host != "", F.xxhash64(host)).alias("site"))
    tree = style_tree(rows.where("site is not null and row.html is not null").select("site", F.col("row.html").alias("html")))
    removed = keep(unimportant(tree), "unimportant")
    size = removed.agg(F.sum(F.size("nodes"))).first()[0] or 0

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, site, nodes in batches:
            cut = [frozenset() if x is None else frozenset(int(i) & UNSIGNED for i in x) for x in nodes]
            yield pd.Series([main_text(*page) for page in zip(html, site, cut)], dtype=object)

    found = rows.join(F.broadcast(removed) if size <= BROADCAST_NODES else removed, "site", "left")
    return found.select("row", text("row.html", F.coalesce("site", F.lit(0)), "nodes").alias("text"))
