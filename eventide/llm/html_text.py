"""Main text of web pages, chosen by boosted trees over the elements of the page.

Every element gets odds of belonging to the article, from its tag, the words in its
attributes, its depth, its text and links, and its siblings.  The page is then read from
the top: the labelling with the highest total odds is taken in which nothing inside a
dropped element is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.boosting import BoostedTrees
from eventide.llm.sample_pages import sample_page

#: Comments, declarations, tags and text.  In a tag, quotes enclose a value only right after its ``=``.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)(?:>|\Z)|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""(?:\b(?:class|id|role|aria-label|itemprop)\s*=\s*)("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NAME = re.compile(r"[a-z]+")
#: Elements whose content is no text of the page.
SILENT = set("script style noscript template svg math title iframe object canvas audio video select textarea button datalist".split())
#: Elements whose content is no markup, with what may end them.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("style", "title", "iframe", "textarea")}
RAW["script"] = re.compile(r"<!--(?!-?>)|-->|</?script(?=[\s/>])", re.I)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp
small span strike strong sub sup time tt u var wbr""".split())
#: An element that opens closes an open one of these names, up to the nearest of its containers.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
CLOSES = {tag: tuple(set(names.split()) for names in pair) for tag, pair in CLOSES.items()}
HOLDERS = set("div section article main aside nav header footer form td th li table body html blockquote figure details".split())
GROUPS = [set(names.split()) for names in (
    "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol dl menu", "li dt dd", "table tbody tr td th", "article main",
    "section", "div", "nav menu", "header", "footer address", "aside", "form fieldset", "figure figcaption", "body html")]
BESIDE = set("""nav navbar navigation menu menubar breadcrumb breadcrumbs header masthead top topbar footer bottom copyright legal
sidebar side rail aside widget complementary banner contentinfo search ad ads adv advert advertisement sponsor sponsored promo
promotion cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login register form share
sharing social follow comment comments reply replies respond disqus discussion related recommended more tags pagination pager
toolbar skip""".split())
ARTICLE = set("article content main post entry story body text page prose articlebody".split())


class Element:
    __slots__ = ("tag", "parent", "depth", "beside", "article", "marked", "chars", "linked", "stops", "texts", "order", "elements")

    def __init__(self, tag: str, parent: int, depth: int, attributes: str):
        names = {w for value in ATTRIBUTE.findall(attributes) for w in NAME.findall(value.lower())} if attributes else ()
        self.tag, self.parent, self.depth = tag, parent, depth
        self.beside, self.article = len(BESIDE.intersection(names)), len(ARTICLE.intersection(names))
        self.marked = "data-main" in attributes
        self.chars = self.linked = self.stops = self.texts = self.order = self.elements = 0


def raw_end(page: str, tag: str, at: int) -> int:
    """Where the closing tag stands of a raw-text element whose content begins ``at``.

    After ``<!--`` a script may hold whole script elements, as in code that writes them.
    """
    comment = inner = False
    for found in RAW[tag].finditer(page, at):
        sign = found[0].lower()
        if sign.startswith("</") and not inner:
            return found.start()
        comment = sign == "<!--" or comment and sign != "-->"
        inner = comment and (sign == "<script" or inner and not sign.startswith("</"))
    return len(page)


def parse_page(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements in page order, and blocks of text with the element that holds each."""
    elements, blocks = [Element("html", -1, 0, "")], []
    stack, links, silent, run, holder = [("html", 0)], 0, "", [], 0

    def end_run() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append((holder, text))
            element = elements[holder]
            element.chars += len(text)
            element.texts += 1
            element.stops += text.count(". ") + text.count(", ") + text.endswith((".", "!", "?"))

    def close(at: int) -> None:
        nonlocal holder, links
        for tag, place in reversed(stack[at:]):
            links -= tag == "a"
            if place >= 0 and run:
                end_run()
        del stack[at:]
        holder = next(place for _, place in reversed(stack) if place >= 0)

    tokens = TOKEN.finditer(page)
    while token := next(tokens, None):
        tag = token[2]
        if tag is None:
            text = token[0]
            if not silent and text[:2] not in ("<!", "<?"):
                run.append(text)
                if links:
                    elements[holder].linked += len(text)
            continue
        tag = tag.lower()
        if tag in RAW and not token[1] and not token[3].endswith("/"):
            tokens = TOKEN.finditer(page, raw_end(page, tag, token.end()))
        if silent:
            silent = "" if token[1] and tag == silent else silent
        elif token[1]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at:
                close(at)
        elif tag in SILENT:
            silent = "" if token[3].endswith("/") else tag
        elif tag in INLINE:
            if tag == "br":
                run.append(" ")
            elif tag not in EMPTY:
                stack.append((tag, -1))
                links += tag == "a"
        else:
            end_run()
            ends, within = CLOSES.get(tag, ({"p"}, HOLDERS))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] in within:
                    break
            if tag not in EMPTY:
                elements.append(Element(tag, holder, elements[holder].depth + 1, token[3]))
                holder = len(elements) - 1
                stack.append((tag, holder))
    end_run()
    return elements, blocks


def element_features(elements: list[Element]) -> np.ndarray:
    """A row for each element: its tag, names, depth, and the texts in and around it."""
    children, siblings = [0] * len(elements), {}
    below = [[e.chars, e.linked, e.stops, e.texts, 1] for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        for j, x in enumerate(below[i]):
            below[e.parent][j] += x
    page, rows, above = max(1, below[0][0]), [], []
    for i, e in enumerate(elements):
        e.order = children[e.parent] if i else 0
        if i:
            children[e.parent] += 1
            siblings[e.parent, e.tag] = siblings.get((e.parent, e.tag), 0) + 1
    for i, e in enumerate(elements):
        chars, linked, stops, texts, count = below[i]
        up = above[e.parent] if i else (0, 0, 0, 0)
        mine = (up[0] + e.beside, up[1] + e.article, up[2] + (e.tag in ("nav", "header", "footer", "aside", "form")),
                up[3] + (e.tag in ("article", "main")))
        above.append(mine)
        outer = below[e.parent] if i else below[0]
        rows.append((*(e.tag in names for names in GROUPS), e.beside, e.article, *mine, e.depth, np.log1p(chars),
                     min(1.0, linked / max(1, chars)), stops / max(1, chars) * 100, chars / max(1, texts), chars / count,
                     chars / page, chars / max(1, outer[0]), min(1.0, outer[1] / max(1, outer[0])), e.order,
                     e.order / max(1, children[e.parent]), siblings.get((e.parent, e.tag), 1), children[i]))
    return np.array(rows, dtype=np.float64)


def kept_elements(elements: list[Element], odds: np.ndarray) -> list[bool]:
    """The labelling of highest total odds without a kept element inside a dropped one."""
    best = odds.tolist()  # over dropping the whole subtree
    for i in range(len(elements) - 1, 0, -1):
        if best[i] > 0:
            best[elements[i].parent] += best[i]
    kept = [best[0] > 0]
    for element, gain in zip(elements[1:], best[1:]):
        kept.append(kept[element.parent] and gain > 0)
    return kept


@cache
def page_model(pages: int = 500, seed: int = 3) -> BoostedTrees:
    """Fitted on generated pages whose article is known; the same in every process."""
    rng, rows, labels = np.random.default_rng(seed), [], []
    for _ in range(pages):
        elements, _ = parse_page(sample_page(rng))
        rows.append(element_features(elements))
        labels += [e.marked for e in elements]
    return BoostedTrees(np.concatenate(rows), np.array(labels, dtype=np.float64))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    parsed = [parse_page(page or "") for page in pages]
    odds = model.score(np.concatenate([element_features(elements) for elements, _ in parsed])) if parsed else []
    texts, at = [], 0
    for elements, blocks in parsed:
        kept = kept_elements(elements, odds[at:at + len(elements)])
        at += len(elements)
        texts.append("\n\n".join(text for holder, text in blocks if kept[holder]))
    return texts


def extract(model: BoostedTrees) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = main_texts(part.column("html").to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return run


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    Blocks of the article are joined by an empty line, white space within them is one space.
    A null page and a page without an article give an empty text.  Other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html")
    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract(page_model()), f"page_id {id_type}, url string, text string, n_chars long")
