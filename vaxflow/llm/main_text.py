"""Extracting the main text of web pages.

A page is parsed into its elements.  Boosted trees judge for every element
whether main text lies in it, from its tag, depth, the density of text and
links below it, the words in its attributes and how it compares with its
siblings.  Judging elements one by one could keep a paragraph inside a dropped
comment section.  Therefore the tree is decoded as a whole: an element can be
kept only if its parent is, and of all such choices the most likely one is
taken.

The trees are trained on generated page layouts whose main text is known, so
no page of the corpus needs a label.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaxflow.llm.boosted_trees import BoostedTrees, fit
from vaxflow.llm.tables import read_table

# No part of a tag is read twice: a quote that is never closed is an ordinary
# character, and the parser searches no further than the last ">".
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is not markup, and those that never hold page text.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
SILENT = RAW | {"head", "template", "svg", "object", "select", "button"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img", "ins", "del", "big"}
#: Elements that a new one of the listed tags closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "body": {"head"}}
#: Elements that can stand in a head; any other, or text, ends it.
IN_HEAD = {"html", "base", "link", "meta", "title", "style", "script", "noscript", "template"}
HOLDS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "td", "blockquote"}

#: Words in attributes that speak against and for main text.
ASIDE_WORDS = re.compile(r"(?:^|[^a-z])(?:ads?|adslot|advert\w*|aside|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|copyright|discuss\w*|"
                         r"disqus|footer|form|gdpr|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|alert|overlay|pag(?:er|ination)|popup|promo\w*|"
                         r"recommend\w*|related|repl(?:y|ies)|respond|reviews?|search|share|sharing|sidebar|signup|social|sponsor\w*|"
                         r"subscri\w*|tags|teasers?|toolbar|trending|widgets?)(?:[^a-z]|$)")
MAIN_WORDS = re.compile(r"(?:^|[^a-z])(?:article|body|content|copy|entry|main|post|prose|story|text)(?:[^a-z]|$)")

TAG_GROUPS = [{"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"article", "main"}, {"section", "div"}, {"ul", "ol", "dl", "li"},
              {"nav"}, {"header"}, {"footer"}, {"aside"}, {"form", "input", "fieldset", "legend", "label"}, {"a"}, {"table", "tr", "td", "th", "tbody"},
              {"figure", "figcaption"}, {"body", "html"}]


@dataclass
class Page:
    """Elements in page order (parents first) and the text pieces between tags."""

    tag: list[str] = field(default_factory=lambda: ["html"])
    parent: list[int] = field(default_factory=lambda: [-1])
    words: list[str] = field(default_factory=lambda: [""])
    main: list[bool | None] = field(default_factory=lambda: [None])
    pieces: list[tuple[int, int, str]] = field(default_factory=list)


class _OpenElements:
    """The open elements, with the places of each tag among them.

    Every question about them takes the same time however many are open.
    """

    def __init__(self):
        self.nodes, self.tags = [0], ["html"]
        self.places: dict[str, list[int]] = {}
        self.silent, self.holding = 0, [0]

    def push(self, node: int, tag: str) -> None:
        self.places.setdefault(tag, []).append(len(self.nodes))
        if tag in HOLDS:
            self.holding.append(len(self.nodes))
        self.silent += tag in SILENT
        self.nodes.append(node)
        self.tags.append(tag)

    def cut(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.nodes) > place:
            self.nodes.pop()
            tag = self.tags.pop()
            self.places[tag].pop()
            if tag in HOLDS:
                self.holding.pop()
            self.silent -= tag in SILENT

    def last(self, tag: str) -> int:
        """The innermost element of a tag, or 0."""
        return (self.places.get(tag) or [0])[-1]


def parse(source: str) -> Page:
    """Read HTML leniently.  A piece is (element, block number, raw text).

    Time grows with the length of the source alone, however malformed it is.
    """
    page, still_open, block, at = Page(), _OpenElements(), 0, 0
    upto = source.rfind(">") + 1
    while True:
        found = _TAG.search(source, at, upto) if at < upto else None
        piece = source[at:found.start()] if found else source[at:]
        if still_open.tags[-1] == "head" and piece.strip():
            still_open.cut(len(still_open.nodes) - 1)
        if piece and not still_open.silent:
            page.pieces.append((still_open.nodes[-1], block, piece))
        if not found:
            return page
        at = found.end()
        if not found[2]:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                return page
            continue
        tag = found[2].lower()
        if still_open.tags[-1] == "head" and not found[1] and tag not in IN_HEAD:
            still_open.cut(len(still_open.nodes) - 1)
        if tag not in INLINE:
            block += 1
        if tag == "br":
            page.pieces.append((still_open.nodes[-1], block, " "))
        elif found[1]:
            if still_open.last(tag):
                still_open.cut(still_open.last(tag))
        elif tag not in VOID and tag != "html":
            closed = max((still_open.last(name) for name in CLOSES.get(tag, () if tag in INLINE else ("p",))), default=0)
            if closed and closed >= still_open.holding[-1]:
                still_open.cut(closed)
            marks = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(found[3])} if found[3] else {}
            page.main.append({"yes": True, "no": False}.get(marks.pop("data-main", "")))
            page.tag.append(tag)
            page.parent.append(still_open.nodes[-1])
            page.words.append(re.sub("([a-z])([A-Z])", r"\1-\2", " ".join(marks.values())).lower())
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}\\b", re.I).search(source, at)
                at = end.start() if end else len(source)
                if end is None:
                    return page
            still_open.push(len(page.tag) - 1, tag)


def describe(page: Page) -> np.ndarray:
    """One row of features per element."""
    n = len(page.tag)
    own, linked, stops = np.zeros(n), np.zeros(n), np.zeros(n)
    for node, _, piece in page.pieces:
        own[node] += len(piece.strip())
        stops[node] += piece.count(". ") + piece.count(",") + piece.endswith(".")
    parent = page.parent
    depth, aside, main = np.zeros(n), np.zeros(n), np.zeros(n)
    around_aside, around_main, in_boiler_tag, order = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    children, blocks, elements = np.zeros(n), np.zeros(n), np.ones(n)
    group = np.zeros((n, len(TAG_GROUPS)))
    for i in range(n):
        up, tag = parent[i], page.tag[i]
        for g, tags in enumerate(TAG_GROUPS):
            group[i, g] = tag in tags
        if page.words[i]:
            aside[i], main[i] = bool(ASIDE_WORDS.search(page.words[i])), bool(MAIN_WORDS.search(page.words[i]))
        if up >= 0:
            depth[i], order[i] = depth[up] + 1, children[up]
            children[up] += 1
            around_aside[i], around_main[i] = max(around_aside[up], aside[up]), max(around_main[up], main[up], group[up, 2])
            in_boiler_tag[i] = max(in_boiler_tag[up], group[up, 5:10].max())
    text, stops_below = own.copy(), stops
    linked[group[:, 10] > 0] = own[group[:, 10] > 0]
    blocks[group[:, 0] > 0] = 1
    for i in range(n - 1, 0, -1):
        if group[i, 10]:
            linked[i] = text[i]
        for total in (text, linked, stops_below, blocks, elements):
            total[parent[i]] += total[i]
    up = np.maximum(np.array(parent), 0)
    return np.column_stack([
        group, np.minimum(depth, 12), aside, main, around_aside, around_main, in_boiler_tag, np.log1p(text), linked / np.maximum(text, 1),
        100 * stops_below / np.maximum(text, 30), np.log1p(elements), np.log1p(text / elements), np.minimum(blocks, 20),
        text / np.maximum(text[up], 1), text / max(text[0], 1), order / np.maximum(children[up], 1), np.minimum(children, 20)])


def decode(page: Page, chance: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which each kept one has a kept parent."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chance), np.log(1 - chance)
    for i in range(len(chance) - 1, 0, -1):
        keep[page.parent[i]] += max(keep[i], drop[i])
        drop[page.parent[i]] += drop[i]
    kept = np.ones(len(chance), dtype=bool)
    for i in range(1, len(chance)):
        kept[i] = kept[page.parent[i]] and keep[i] >= drop[i]
    return kept


def blocks_of(page: Page, kept: np.ndarray) -> str:
    """Text of the kept elements: white space joined, blocks two lines apart."""
    out: dict[int, list[str]] = {}
    for node, block, piece in page.pieces:
        if kept[node]:
            out.setdefault(block, []).append(piece)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in out.values())
    return "\n\n".join(text for text in texts if text)


def layout(rng: random.Random) -> str:
    """A generated page with known main text; all words are random letters."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeionrst", k=rng.randint(2, 9))) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(low, high)))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 4)}</a></li>' for i in range(n)) + "</ul>"

    def named(tags: str, names: str, inner: str, mark: str = "no") -> str:
        tag, name = rng.choice(tags.split()), rng.choice(names.split())
        attribute = "" if tag not in ("div", "section") and rng.random() < 0.5 else f' {rng.choice(["class", "id"])}="{name}"'
        return f'<{tag}{attribute} data-main="{mark}">{inner}</{tag}>'

    def paragraphs(n: int, longest: int = 90) -> str:
        return "".join(f"<p>{words(1, rng.choice([6, 30, longest]))}{rng.choice(['</p>', '</p>', ''])}" for _ in range(n))

    asides = [
        lambda: named("nav div", "menu nav navbar breadcrumb", links(rng.randint(3, 9))),
        lambda: named("div aside", "ad ads advert sponsor promo banner", words(4, 30)),
        lambda: named("aside div", "sidebar related widget recommended trending", f"<h3>{words(1, 4)}</h3>" + rng.choice([links(rng.randint(2, 6)), paragraphs(2, 30)])),
        lambda: named("div section", "cookie-notice notice consent alert popup", f"<p>{words(5, 40)}</p><button>{words(1, 2)}</button>"),
        lambda: named("form", "newsletter search login subscribe", f"<label>{words(1, 6)}</label><input name=q><p>{words(2, 15)}</p>"),
        lambda: named("div", "share social tags", links(rng.randint(2, 5)))]

    def comments() -> str:
        return named("section div", "comments comment-list discussion replies respond", f"<h2>{words(1, 3)}</h2>" + "".join(
            f'<{t} class="comment"><b>{words(1, 2)}</b><p>{words(3, 60)}</p></{t}>' for t in rng.choices(["div", "article", "li"], k=rng.randint(1, 6))))

    body = [f"<h1>{words(2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 1, 2, 4, 8])):
        body.append(rng.choice([lambda: paragraphs(rng.randint(1, 5)), lambda: paragraphs(2), lambda: f"<p><b>{words(2, 20)}<br><p>{words(3, 60)}</p>",
                                lambda: f"<h2>{words(1, 8)}</h2>{paragraphs(1)}", lambda: f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>",
                                lambda: f"<blockquote>{words(5, 40)}</blockquote>", lambda: f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>",
                                lambda: f'<section>{paragraphs(2)}</section>', lambda: f'<p>{words(3, 30)} <a href="/x">{words(1, 4)}</a> {words(3, 20)}</p>'])())
        if rng.random() < 0.12:
            body.append(rng.choice(asides)())
    if rng.random() < 0.2:
        body.append(comments())
    if rng.random() < 0.2 and body[0].startswith("<h1"):
        body[0] = f"<header>{body[0]}</header>"
    article = named("article article main div", "content post entry-content story article-body main-text", "".join(body), "yes")
    before = [a() for a in rng.sample(asides, rng.randint(0, 3))]
    after = [a() for a in rng.sample(asides, rng.randint(0, 2))] + [comments() for _ in range(rng.random() < 0.35)]
    if rng.random() < 0.5:
        before.insert(0, named("header div", "header masthead site-header", f"<a href=/>{words(1, 3)}</a>" + (f"<h1>{words(1, 4)}</h1>" if rng.random() < 0.3 else "")))
    if rng.random() < 0.85:
        after.append(named("footer footer div", "footer copyright site-footer", f"&copy; {words(2, 20)}"))
    page = "".join([*before, article, *after])
    return "<html><head><title>x</title></head><body>" + (f'<div class="{rng.choice(["page", "wrapper", "container"])}">{page}</div>' if rng.random() < 0.4 else page)


def gold(page: Page) -> np.ndarray:
    """Elements in or around the marked main text."""
    inside = np.zeros(len(page.tag), dtype=bool)
    for i in range(1, len(inside)):
        inside[i] = inside[page.parent[i]] if page.main[i] is None else page.main[i]
    keep = inside.copy()
    for i in range(len(keep) - 1, 0, -1):
        keep[page.parent[i]] |= keep[i]
    return keep


@functools.cache
def train_extractor(pages: int = 700, seed: int = 1) -> BoostedTrees:
    rng = random.Random(seed)
    parsed = [parse(layout(rng)) for _ in range(pages)]
    return fit(np.concatenate([describe(p) for p in parsed]), np.concatenate([gold(p) for p in parsed]).astype(float), trees=50, depth=5)


def main_text(source: str, model: BoostedTrees) -> str:
    page = parse(source)
    return blocks_of(page, decode(page, model.probability(describe(page))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text``, ``n_chars``.

    One row per input row.  A NULL or empty html, and a page without main
    text, gives an empty text.
    """
    model = pages.sparkSession.sparkContext.broadcast(train_extractor())
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                parsed = [parse(source or "") for source in rows.column(2).to_pylist()]
                sizes = [len(page.tag) for page in parsed]
                chance = np.split(model.value.probability(np.concatenate([describe(page) for page in parsed])), np.cumsum(sizes)[:-1])
                texts = [blocks_of(page, decode(page, p)) for page, p in zip(parsed, chance)]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, base, "pages"))
