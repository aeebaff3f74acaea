"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates, one for each layout.  Texts that
recur in some reference pages are candidates; all pages are aligned with them
by simple tree matching and counted.  Leaves with the same text in most pages of
a layout are template, others are slots filled with content.  A page's text is
what its article holds in such slots, without the parts that the markup
itself calls navigation, advertising, forms, comments and the like.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import map_rows, small_batches
from tessera.llm.url_rules import host_of
from tessera.plans.common import persist_table

#: Reference pages per host at most, and pages at least to call a text constant.
REFERENCES, LEAST_PAGES = 32, 4
#: Elements below this depth are attached to their ancestor at it.
DEPTH = 150

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|</?[a-z][^\s/>]*(?:[^>\"']|\"[^\"]*\"|'[^']*')*>|</?[a-z][^>]*>|<[!?/][^>]*>", re.S | re.I)
NAME = re.compile(r"</?([a-z][^\s/>]*)", re.I)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end a block of text where they start and end.
BLOCKS = set("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr
ul""".split())
#: An open element of the first kind ends where one of the others starts.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "head": {"body"}}
#: Elements that never hold the article's text.
APART = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "audio", "video", "canvas", "search"}
#: Elements that no class, id or role sets aside.
KEPT = {"html", "body", "main", "article"}
#: Heads of a site, by element or whole name; the head of an article belongs to it.
HEADS = {"header", "site-header", "page-header", "masthead"}
#: Whole names in class, id or role that set a part aside.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer form login menu modal nav navbar navigation newsletter
notice notices pagination popup promo promoted promotion related search share sharing sidebar signup social sponsor
sponsored subscribe toolbar widget ad-banner ad-container ad-slot ad-wrapper breadcrumb-nav comment-form comment-list
comments-area comments-section cookie-banner cookie-bar cookie-consent cookie-notice footer-nav main-menu main-nav
main-navigation nav-bar nav-links nav-menu newsletter-signup page-footer page-navigation post-comments post-navigation
related-articles related-links related-posts search-form share-buttons side-bar site-footer site-nav site-navigation
social-links social-share top-nav""".split())


class Node:
    """An element, or a stretch of text if ``tag`` is empty."""
    __slots__ = ("tag", "aside", "children", "text", "leaf")

    def __init__(self, tag: str, aside: bool = False, text: str = ""):
        self.tag, self.aside, self.text, self.children = tag, aside, text, []
        self.leaf: list | None = None


def shown(node: Node) -> int:
    """Characters of a tree outside the parts set aside."""
    return len(node.text.strip()) + sum(shown(c) for c in node.children if not c.aside)


def parse(html: str) -> Node:
    """The tree of a page, as forgiving as a browser about what is left open.

    What holds the main part is not set aside.  Nor is what holds articles, if
    none stands elsewhere and they are most of the text; comments and teasers
    are often articles too.
    """
    root = Node("html")
    stack, at = [root], 0
    holders: list[Node] = []
    free = False

    def add_text(raw: str) -> None:
        if raw:
            stack[-1].children.append(Node("", text=unescape(raw)))

    for m in MARKUP.finditer(html, 0, len(html) if "<!--" in html[html.rfind(">") + 1:] else html.rfind(">") + 1):
        add_text(html[at:m.start()])
        at = m.end()
        name = None if m[1] else NAME.match(m[0])
        if not name:
            continue
        tag = name[1].lower()
        if m[0][1] == "/":
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            # The end of an inline element does not reach beyond the block it stands in.
            if depth and (tag in BLOCKS or not any(n.tag in BLOCKS for n in stack[depth + 1:])):
                del stack[depth:]
            continue
        if tag in BLOCKS:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCKS), 0)
            if stack[depth].tag == "p":
                del stack[depth:]
        depth = next((i for i in range(len(stack) - 1, 0, -1)
                      if stack[i].tag in ENDS_AT or stack[i].tag in ("ul", "ol", "dl", "table")), 0)
        if tag in ENDS_AT.get(stack[depth].tag, ()):
            del stack[depth:]
        names = {name for value in ROLE.findall(m[0]) for name in value.strip("\"'").lower().split()}
        head = not HEADS.isdisjoint({tag, *names}) and not any(n.tag in ("main", "article") for n in stack)
        node = Node(tag, tag in APART or tag not in KEPT and (head or not ASIDE_NAMES.isdisjoint(names)))
        if tag in ("main", "article"):
            around = [n for n in stack if n.aside]
            if tag == "main":
                for n in around:
                    n.aside = False
            elif around:
                holders += around
            free = free or tag == "main" or not around
        stack[-1].children.append(node)
        if tag not in VOID and len(stack) < DEPTH:
            stack.append(node)
    add_text(html[at:])
    if holders and not free:
        outside = shown(root)
        for n in holders:
            n.aside = False
        if 2 * outside > shown(root):
            for n in holders:
                n.aside = True
    return root


def outline(node: Node) -> list:
    """A page's tree as nested lists; texts as [hash, length], blank ones and parts set aside left out."""
    out: list = [node.tag]
    for child in node.children:
        if child.tag:
            if not child.aside:
                out.append(outline(child))
        elif text := " ".join(child.text.split()):
            child.leaf = [xxhash.xxh32_intdigest(text), len(text)]
            out.append(child.leaf)
    return out


class Level:
    """All elements of an outline under the same tags, one after another, each as its tag and then its children."""

    def __init__(self, nodes: list[list], starts: dict[int, int]):
        self.row = [part for node in nodes for part in node]
        self.below: dict[str, tuple[np.ndarray, Level]] = {}
        self.starts = starts
        sizes = np.array([len(node) for node in nodes], int)
        self.ends = sizes.cumsum() - 1
        starts.update(zip(map(id, nodes), (self.ends + 1 - sizes).tolist()))
        # Every element counts from a number of its own that no score of those before it reaches.
        self.base = np.repeat(np.arange(len(nodes)) << 32, sizes)
        texts = [i for i, part in enumerate(self.row) if isinstance(part[0], int)]
        self.texts, self.hashes = np.array(texts, int), np.array([self.row[i][0] for i in texts], int)

    def under(self, tag: str) -> tuple[np.ndarray, Level]:
        """The places of the children with a tag, and their own level."""
        if tag not in self.below:
            at = [i for i, part in enumerate(self.row) if isinstance(part, list) and part[0] == tag]
            self.below[tag] = np.array(at, int), Level([self.row[i] for i in at], self.starts)
        return self.below[tag]


def matches(one: list, two: list) -> list[tuple[list, list]]:
    """The aligned leaves of two outlines by simple tree matching: the largest
    set of nodes that agree in tag, parent and order; equal texts count double.

    Each node of ``one`` is scored against all nodes of ``two`` under the same
    tags at once.  The time grows with the product of both sizes; two bits are
    kept for every pair of such nodes."""
    starts: dict[int, int] = {}
    steps: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def scores(a: list, level: Level) -> np.ndarray:
        best, steps[id(a)] = level.base, []
        for child in a[1:]:
            gain = np.zeros(len(best), int)
            if isinstance(child[0], int):
                gain[level.texts] = 1 + (level.hashes == child[0])
            else:
                at, below = level.under(child[0])
                if len(at):
                    gain[at] = scores(child, below)
            paired = gain.copy()
            paired[1:] += best[:-1]
            found = np.maximum.accumulate(np.maximum(best, paired))
            steps[id(a)].append((np.packbits((gain > 0) & (found == paired)), np.packbits(found == best)))
            best = found
        return 1 + best[level.ends] - level.base[level.ends]

    def aligned(a: list, b: list) -> Iterator[tuple[list, list]]:
        i, j = len(a) - 1, len(b) - 1
        while i and j:
            byte, bit = divmod(starts[id(b)] + j, 8)
            pair, skip = (bits[byte] << bit & 128 for bits in steps[id(a)][i - 1])
            if pair:
                if isinstance(a[i][0], int):
                    yield a[i], b[j]
                else:
                    yield from aligned(a[i], b[j])
            if pair or skip:
                i -= 1
            if pair or not skip:
                j -= 1

    one, two = ["page", one], ["page", two]
    scores(one, Level([two], starts))
    return list(aligned(one, two))


def text_length(tree: list) -> int:
    return tree[1] if isinstance(tree[0], int) else sum(map(text_length, tree[1:]))


def leaves(tree: list, path: str = "") -> Iterator[tuple[str, list]]:
    """The texts of an outline, each with the tags above it."""
    if isinstance(tree[0], int):
        yield path, tree
    else:
        for child in tree[1:]:
            yield from leaves(child, f"{path}/{tree[0]}")


def prune(tree: list, kept: set[int]) -> list | None:
    """What is left of an outline with only the texts whose list has its id in ``kept``."""
    if isinstance(tree[0], int):
        return tree if id(tree) in kept else None
    children = [c for c in (prune(child, kept) for child in tree[1:]) if c]
    return [tree[0], *children] if children else None


def candidates(pages: list[list]) -> list[list]:
    """For every layout among some distinct pages, an outline of the texts that recur in others.

    Pages belong to one layout if half of such texts of one are also in the
    other, which has more of them.
    """
    if len(pages) < LEAST_PAGES:
        return []
    texts = [[((path, leaf[0]), id(leaf)) for path, leaf in leaves(p)] for p in pages]
    held = Counter(name for page in texts for name in {name for name, _ in page})
    recurring = [{name for name, _ in page if held[name] > 1} for page in texts]
    found: list[tuple[set, list]] = []
    for i in sorted(range(len(pages)), key=lambda i: (-len(recurring[i]), json.dumps(pages[i]))):
        names = recurring[i]
        if names and not any(2 * len(names & known) >= len(names) for known, _ in found):
            found.append((names, prune(pages[i], {leaf for name, leaf in texts[i] if name in names})))
    return [template for _, template in found]


def shared(templates: list[list], page: list) -> tuple[int, list[tuple[list, list]]]:
    """The template that has most texts in common with a page, by number, and these texts in it and in the page."""
    held = {leaf[0] for _, leaf in leaves(page)}
    same = [[(a, b) for a, b in matches(t, page) if a[0] == b[0]] if any(leaf[0] in held for _, leaf in leaves(t)) else []
            for t in templates]
    best = max(range(len(same)), key=lambda i: len(same[i]))
    return best, same[best]


def tally(templates: list[list], pages: list[list]) -> Counter:
    """On how many pages each text of each template stands, by their numbers; -1 counts the template's pages."""
    places = [{id(leaf): i for i, (_, leaf) in enumerate(leaves(t))} for t in templates]
    counts: Counter = Counter()
    for page in pages:
        layout, same = shared(templates, page)
        if same:
            counts.update([(layout, -1), *((layout, places[layout][id(leaf)]) for leaf, _ in same)])
    return counts


def constant_part(templates: list[list], counts: dict[tuple[int, int], int]) -> list[list] | None:
    """The templates with only the texts that most of their pages have; None if nothing is left."""
    found = []
    for layout, template in enumerate(templates):
        least = max(LEAST_PAGES, counts.get((layout, -1), 0) // 2 + 1)
        found.append(prune(template, {id(leaf) for i, (_, leaf) in enumerate(leaves(template))
                                      if counts.get((layout, i), 0) >= least}))
    return [t for t in found if t] or None


def induce(pages: list[list]) -> list[list] | None:
    """The templates of some pages, one for each layout.  Copies count once:
    they do not tell slots from template."""
    distinct = list({json.dumps(p): p for p in pages}.values())
    templates = candidates(distinct)
    return constant_part(templates, tally(templates, distinct)) if templates else None


def main_text(html: str | None, templates: list[list] | None) -> str:
    """The blocks of a page's article, one a line.

    If markup names the article, that is all of it.  Otherwise everything that
    is not set aside counts, without the texts aligned with the template.
    """
    root = parse(html or "")

    def parts(node: Node, tag: str) -> list[Node]:
        if node.aside:
            return []
        return [node] if node.tag == tag else [found for c in node.children for found in parts(c, tag)]

    articles, mains = parts(root, "article"), parts(root, "main")
    if mains and 2 * sum(map(shown, articles)) < sum(map(shown, mains)):  # the articles are only teasers
        articles = mains
    page = None if articles or not templates else outline(root)
    constant = {id(leaf) for _, leaf in shared(templates, page)[1]} if page else set()

    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    def read(node: Node) -> None:
        if not node.tag:
            if id(node.leaf) not in constant:
                line.append(node.text)
        elif not node.aside:
            if node.tag in BLOCKS:
                end_block()
            elif node.tag in ("br", "td", "th"):
                line.append(" ")
            for child in node.children:
                read(child)
            if node.tag in BLOCKS:
                end_block()

    for part in articles or [root]:
        read(part)
    end_block()
    return "\n".join(blocks)


def extract_text(df: DataFrame, key: str, url: str = "url", html: str = "html") -> DataFrame:
    """One row per input row: ``key``, ``url`` and ``text``, the main text.

    Text is taken from the page's articles, or from its main part if that has
    most of the text, else from all of the page but its template.  Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by line breaks.  Null and empty
    pages have an empty text; a null address, or one without a host, has no
    template; repeated rows each get their row; other columns are not read.
    """
    pages = df.select(F.col(key).alias("row_key"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"),
                      host_of(F.col(url).cast("string")).alias("host"))

    def outlines(pdf: pd.DataFrame) -> pd.DataFrame:
        trees = [outline(parse(page or "")) for page in pdf["html"]]
        trees = [json.dumps(t, separators=(",", ":")) if text_length(t) else None for t in trees]
        return pd.DataFrame({"host": pdf["host"], "tree": trees}).dropna()

    trees = map_rows(pages.filter("host <> ''").select("host", "html"), outlines, "host string, tree string")
    trees = persist_table(trees.distinct(), "outlines")[0]
    # References are picked by hash, one for each of a few slots, so no host is gathered.
    mark = F.xxhash64("tree")
    picked = trees.groupBy("host", F.pmod(mark, F.lit(REFERENCES)).alias("slot")).agg(F.min_by("tree", mark).alias("tree"))

    def layouts(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [candidates([json.loads(t) for t in trees]) for trees in pdf["trees"]]
        return pd.DataFrame({"host": pdf["host"], "layouts": [json.dumps(t) for t in found]})

    known = map_rows(picked.groupBy("host").agg(F.collect_list("tree").alias("trees")), layouts,
                     "host string, layouts string").filter("layouts <> '[]'")
    known = persist_table(known, "layouts")[0]

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [(host, *place, n) for (host, layouts), part in pdf.groupby(["host", "layouts"])
                 for place, n in tally(json.loads(layouts), [json.loads(t) for t in part["tree"]]).items()]
        return pd.DataFrame(found, columns=["host", "layout", "place", "n"])

    counts = map_rows(trees.join(known, "host"), count, "host string, layout int, place int, n long")
    counts = counts.groupBy("host", "layout", "place").agg(F.sum("n").alias("n"))
    counts = counts.groupBy("host").agg(F.collect_list(F.struct("layout", "place", "n")).alias("counts"))

    def templates(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [constant_part(json.loads(t), {(c["layout"], c["place"]): c["n"] for c in counts})
                 for t, counts in zip(pdf["layouts"], pdf["counts"])]
        return pd.DataFrame({"host": pdf["host"], "template": [json.dumps(t) for t in found]})

    induced = map_rows(known.join(counts, "host"), templates, "host string, template string").filter("template <> 'null'")
    induced = persist_table(induced, "templates")[0]

    @F.pandas_udf("string")
    def text_of(bodies: pd.Series, known: pd.Series) -> pd.Series:
        read = {t: json.loads(t) for t in set(known.dropna())}
        return pd.Series([main_text(b, read.get(t)) for b, t in zip(bodies, known)], dtype=object)

    return small_batches(pages).join(induced, "host", "left").select(
        F.col("row_key").alias(key), F.col("url").alias(url), text_of("html", "template").alias("text"))
