"""The main text of web pages, by a graphical model over the page's tree.

Every element and every block of text is a node that either is content or not.
Its own features and the state of its parent tell how likely that is. Messages
go up from the leaves and down again, so each node's probability takes account of the
whole page. The weights are counted from labelled pages.
"""

from __future__ import annotations

import functools
import html
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.stage import slices

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no text of the page.
UNSEEN = frozenset("script style noscript template head title textarea select button svg iframe object canvas".split())
#: Elements whose content is not markup.
RAW = ("script", "style", "textarea", "title", "iframe", "noscript")
#: Elements that can stand in a head; all others, and text, end it if its end tag is left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: An element that begins closes an open one of these, if no element of the second set lies between.
CLOSES = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
CLOSES = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in CLOSES.items()}
PARAGRAPH = (frozenset(["p"]), frozenset("td th li table button object".split()))

#: A name and its value, read as browsers do: a quote only counts where a value begins. One that is
#: never closed ends with the tag, so that the rest of the page stays.
ATTRIBUTE = r"[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+"
TOKEN = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE})*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(ATTRIBUTE)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in RAW}
NAME = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")


@dataclass
class Node:
    parent: int
    features: list[str]
    tag: str = ""
    # The nearest element that tells something of what it holds, itself included: not part of a line, nor a <div>
    # without a name. Whatever lies inside is a child of that one.
    holder: int = 0
    text: list[str] = field(default_factory=list)  # of a block
    linked: int = 0
    truth: bool | None = None  # of labelled pages


def tree(page: str) -> list[Node]:
    """The elements and text blocks of a page, parents before children. The
    work grows with the length of the page, however deep its elements lie."""
    nodes, path, block = [Node(-1, ["root"])], [0], None
    places = defaultdict(list)  # where in the path elements of a tag are open
    unseen = at = 0

    def write(text: str) -> None:
        nonlocal block
        if nodes[path[-1]].tag == "head" and text.strip():
            close(len(path) - 1)
        if unseen or block is None and not text.strip():
            return
        if block is None:
            block = Node(nodes[path[-1]].holder, [])
            nodes.append(block)
        block.text.append(text)
        block.linked += len(text) if places["a"] else 0

    def close(to: int) -> None:
        nonlocal block, unseen
        for i in path[to:]:
            tag = nodes[i].tag
            places[tag].pop()
            unseen -= tag in UNSEEN
            if tag not in INLINE:
                block = None
        del path[to:]

    def last(tags: Iterable[str]) -> int:
        return max((places[tag][-1] for tag in tags if places[tag]), default=0)

    def close_open(tags: frozenset, within: frozenset) -> None:
        if last(tags) > last(within):
            close(last(tags))

    while at < len(page):
        found = TOKEN.search(page, at)
        if not found:
            write(page[at:])
            break
        if found.start() > at:
            write(page[at: found.start()])
        at, (end, tag, attributes) = found.end(), found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            if places[tag]:
                close(places[tag][-1])
            continue
        if nodes[path[-1]].tag == "head" and tag not in IN_HEAD:
            close(len(path) - 1)
        if tag == "br":
            write(" ")
        if tag in VOID:
            if tag == "hr":
                block = None
            continue
        if tag in CLOSES:
            close_open(*CLOSES[tag])
        if tag not in INLINE:
            close_open(*PARAGRAPH)
            block = None
        values = {name.strip().lower(): value for name, _, value in (a.partition("=") for a in ATTRIBUTE.findall(attributes))}
        names = {w.lower() for key in ("class", "id", "role") for w in NAME.findall(values.get(key, ""))}
        truth = True if "data-main" in values else False if "data-other" in values else nodes[path[-1]].truth
        outer = nodes[path[-1]].holder
        plain = tag == "div" and not names and truth == nodes[outer].truth
        nodes.append(Node(outer, [] if plain else [f"<{tag}>", *(f".{n}" for n in sorted(names))], tag,
                          outer if plain or tag in INLINE else len(nodes), truth=truth))
        places[tag].append(len(path))
        path.append(len(nodes) - 1)
        unseen += tag in UNSEEN
        if tag in RAW:
            at = RAW_END[tag].search(page, at).start()
    counts = Counter(node.tag for node in nodes)
    for node in nodes:
        if node.tag and node.features and counts[node.tag] == 1:  # a page has one article, but many teasers
            node.features.append(f"only <{node.tag}>")
        if node.text:
            node.text = [" ".join(html.unescape("".join(node.text)).split())]
            size, around = len(node.text[0]), nodes[node.parent]
            node.features = [f"size {min(size, 2000).bit_length()}", f"linked {min(4, 5 * node.linked // max(1, size))}",
                             f"ends {node.text[0][-1:] in tuple('.!?:;')}", f"in <{around.tag}>"]
            node.truth = around.truth
    return nodes


@dataclass
class PageModel:
    """Log odds of content for each feature, and of a child given its parent's state."""

    weights: dict[str, float]
    child: tuple[tuple[float, float], tuple[float, float]]  # P(child state | parent state)

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Log odds of content of each node, by sum-product messages up and down."""
        (a, b), (c, d) = self.child
        own = [sum(self.weights.get(f, 0.0) for f in n.features) for n in nodes]
        up = [0.0] * len(nodes)

        def pass_on(x: float, p: float, q: float, r: float, s: float) -> float:
            e = math.exp(max(-30.0, min(30.0, x)))
            return math.log((r + s * e) / (p + q * e))

        for i in range(len(nodes) - 1, 0, -1):
            up[i] = pass_on(own[i], a, b, c, d)
            own[nodes[i].parent] += up[i]
        for i in range(1, len(nodes)):
            # What the parent knows without this child; own[parent] is final by now.
            own[i] += pass_on(own[nodes[i].parent] - up[i], a, c, b, d)
        return own

    def text(self, page: str | None) -> str:
        nodes = tree(page or "")
        return "\n".join(n.text[0] for n, x in zip(nodes, self.marginals(nodes)) if n.text and n.text[0] and x > 0)


def fit(pages: list[str], rounds: int = 8, rate: float = 0.1) -> PageModel:
    """Learn from labelled pages: `data-main` marks an element as content and
    `data-other` as none, both with all inside until marked anew. Elements
    around the marked ones have content in them and count as such.

    How states follow one another is counted. The weights of features follow
    the gradient of the likelihood: truth less marginal, page by page.
    """
    trees, pairs = [tree(page) for page in pages], Counter()
    for nodes in trees:
        pairs.update((nodes[n.parent].truth is not False, n.truth is not False) for n in nodes[1:])
    rows = [[pairs[p, c] + 5 for c in (False, True)] for p in (False, True)]
    model = PageModel({}, tuple(tuple(x / sum(r) for x in r) for r in rows))
    for k in range(rounds):
        for nodes in trees:
            for node, x in zip(nodes, model.marginals(nodes)):
                step = ((node.truth is not False) - 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))) * rate / (1 + k / 2)
                for f in node.features:
                    model.weights[f] = model.weights.get(f, 0.0) + step
    return model


#: Names that page authors give to the parts of a page, for the made-up labelled pages.
MAIN_NAMES = "article post content entry main story body text page blog news single prose document".split()
OTHER_NAMES = ("nav menu navbar navigation header masthead banner topbar footer bottom copyright legal sidebar aside widget rail ad ads "
               "advert advertisement sponsor sponsored promo promotion cookie consent notice alert popup modal comments comment "
               "reply respond discussion disqus related recommended more share social newsletter subscribe signup login form search "
               "breadcrumb breadcrumbs pagination pager tags toolbar skip").split()


def labelled_pages(count: int = 900, seed: int = 0) -> list[str]:
    """Made-up pages with labels: an article in one of the usual layouts, with menus, notices,
    adverts, sidebars, comments and the like around it, before it and inside it."""
    pick = random.Random(seed)

    def words(least: int, most: int) -> str:
        text = " ".join("".join(pick.choices("abcdeilmnorstu", k=pick.randint(2, 9))) for _ in range(pick.randint(least, most)))
        return text + pick.choice(["", ".", ".", "."] if most > 6 else ["", "", "", "."])

    def links() -> str:
        items = "".join(f"<li><a href=/x>{words(1, 4)}</a></li>" for _ in range(pick.randint(2, 8)))
        return pick.choice([f"<ul>{items}</ul>", items.replace("li>", "span>")])

    def wrapped(inside: str) -> str:
        """Elements without a name say nothing about what they hold."""
        depth = pick.choice([0, 0, 0, 1, 2, 5])
        return "<div>" * depth + inside + "</div>" * depth

    def other() -> str:
        tag = pick.choice("nav header footer aside form div div div div section section ul p".split())
        name = pick.choice(OTHER_NAMES) if tag in ("div", "section", "ul", "p") or pick.random() < 0.5 else ""
        inside = pick.choice([links, lambda: words(2, 40), lambda: f"<p>{words(4, 60)}</p>" * pick.randint(1, 3),
                              lambda: f"<h3>{words(1, 4)}</h3>{links()}", lambda: f"<div><b>{words(1, 2)}</b><p>{words(3, 50)}</p></div>",
                              lambda: f"<h{pick.choice('1234')}>{words(1, 6)}</h2><p>{words(3, 60)}</p>",
                              lambda: f"<article><h2>{words(1, 6)}</h2><p>{words(3, 60)}</p></article>" * 2,
                              lambda: f"<table><tr><td>{words(1, 9)}</td><td>{links()}</td></tr></table>",
                              lambda: f"<ul><li>{words(2, 40)}</li><li><p>{words(2, 40)}</p></li></ul>"])()
        kind = f' {pick.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{kind} data-other>{wrapped(inside)}</{tag}>"

    def part() -> str:
        return pick.choice([lambda: f"<p>{words(1, 150)}</p>"] * 7 + [
            lambda: f"<h2>{words(1, 8)}</h2>", lambda: f"<ul>{f'<li>{words(1, 20)}</li>' * 3}</ul>",
            lambda: f"<p>{words(5, 40)} <a href=/y>{words(1, 3)}</a> {words(5, 40)}</p>",
            lambda: f"<blockquote>{words(5, 40)}</blockquote>", lambda: f"<div>{words(10, 80)}</div>",
            lambda: f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", lambda: f"<pre>{words(5, 30)}</pre>"])()

    pages = []
    for _ in range(count):
        tag = pick.choice("article article main div div section".split())
        name = f' class="{pick.choice(MAIN_NAMES)}"' if tag in ("div", "section") or pick.random() < 0.4 else ""
        heading = f"<h1>{words(2, 12)}</h1>"
        if pick.random() < 0.3:
            heading = f"<header data-other>{heading}{pick.choice(['', f'<p>{words(2, 8)}</p>', links()])}</header>"
        parts = [heading, *(wrapped(part()) for _ in range(pick.randint(1, 12)))]
        if pick.random() < 0.4:
            parts.insert(pick.randint(1, len(parts)), other())
        main = f"<{tag}{name} data-main>{wrapped(''.join(parts))}</{tag}>"
        around = [other() for _ in range(pick.randint(1, 4))] + [main] + [other() for _ in range(pick.randint(1, 4))]
        body = "".join(around)
        if pick.random() < 0.5:
            body = f'<div class="{pick.choice(["container", "wrapper", "layout", "site"])}">{body}</div>'
        pages.append(f"<html><body>{body}</body></html>" if pick.random() < 0.7 else body)
    return pages


@functools.cache
def default_model() -> PageModel:
    return fit(labelled_pages())


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """The main text of every page of (page_id, url, html): text and n_chars.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one line break in the order of the page. A
    null or empty page, or one without content, has an empty text.
    """
    model = model or default_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [model.text(page) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
