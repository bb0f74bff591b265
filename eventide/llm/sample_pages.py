"""Made-up web pages with a known article, to fit the page model on.

Elements of the article carry the attribute ``data-main``, which the model does not see.
"""

from __future__ import annotations

import numpy as np

SYLLABLES = "ta re mi so lu ne ka vo di pe ru sha li on er an st th ing al or em".split()


def words(rng: np.random.Generator, low: int, high: int) -> str:
    """Sentences of invented words."""
    n = int(rng.integers(low, high + 1))
    syllables = map(SYLLABLES.__getitem__, rng.integers(0, len(SYLLABLES), 4 * n).tolist())
    parts = ["".join(four[:size]) for *four, size in zip(*[syllables] * 4, rng.integers(1, 5, n).tolist())]
    for i in range(0, n, int(rng.integers(5, 15))):
        parts[i] = parts[i].capitalize()
        if i:
            parts[i - 1] += "."
    return " ".join(parts) + "." * int(n > 4)


def sample_page(rng: np.random.Generator) -> str:
    pick = lambda *options: options[rng.integers(len(options))]
    maybe = lambda share, make: make() if rng.random() < share else ""
    named = rng.random() < 0.8  # else elements say nothing about themselves

    def box(tag: str, names: tuple[str, ...], inner: str, main: bool = False) -> str:
        name = f' {pick("class", "id")}="{pick(*names)}"' if names and (named or tag == "div" and not main) else ""
        return f"<{tag}{name}{' data-main' * main}>{inner}</{tag}>"

    def links(low: int, high: int) -> str:
        items = [f'<a href="/{i}">{words(rng, 1, 3)}</a>' for i in range(rng.integers(low, high + 1))]
        return pick("<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>", " | ".join(items))

    text = lambda low, high: pick(words(rng, low, high), f"<p>{words(rng, low, high)}</p>")
    ad = lambda: box("div", ("ad", "ads", "advert", "ad-slot", "sponsored", "promo banner"), text(3, 30))
    notice = lambda: box(pick("div", "section"), ("cookie-notice", "consent", "notice", "alert", "newsletter popup"), text(5, 40))
    form = lambda: f"<form>{words(rng, 1, 5)}<input name=q></form>"
    share = lambda: box("div", ("share", "social", "related", "tags", "author follow"), links(2, 6))

    def comments() -> str:
        each = [box(pick("div", "li", "article"), ("comment", "reply", "comment-body"), f"<p>{words(rng, 3, 60)}</p>")
                for _ in range(rng.integers(1, 6))]
        return box(pick("div", "section"), ("comments", "discussion", "comment-list", "respond"),
                   "<h3>" + words(rng, 1, 3) + "</h3>" + "".join(each))

    def paragraph() -> str:
        inner = words(rng, *pick((1, 6), (8, 40), (30, 150), (60, 400)))
        if rng.random() < 0.2:
            inner += f' <a href="/x">{words(rng, 1, 4)}</a> <b>{words(rng, 1, 8)}</b>'
        tag = pick("p", "p", "p", "p", "p", "p", "blockquote", "h2", "pre", "div")
        if rng.random() < 0.08:
            items = "".join(f"<li data-main>{words(rng, 2, 20)}</li>" for _ in range(rng.integers(2, 7)))
            return f"<ul data-main>{items}</ul>"
        return f"<{tag} data-main>{inner}</{tag}>"

    body = [f"<h1 data-main>{words(rng, 1, 12)}</h1>"] * int(rng.random() < 0.9)
    for _ in range(rng.integers(1, 14)):
        body.append(paragraph())
        body.append(maybe(0.06, ad) + maybe(0.03, share) + maybe(0.02, notice))
    tag = pick("article", "article", "main", "div", "section")
    article = box(tag, ("content", "post", "entry-content", "story", "article-body", "main"),
                  "".join(body) + maybe(0.1, comments), main=True)
    if rng.random() < 0.3:
        article = box(pick("div", "main"), ("page", "wrapper", "content", "container"), article, main=True)
    before = [maybe(0.6, lambda: box(pick("header", "div"), ("header", "masthead", "top"), text(1, 12) + maybe(0.5, lambda: links(2, 6)))),
              maybe(0.8, lambda: box(pick("nav", "nav", "div"), ("nav", "menu", "navigation", "breadcrumb"), links(1, 9))),
              maybe(0.6, ad), maybe(0.25, notice), maybe(0.15, form)]
    after = [maybe(0.35, lambda: box(pick("aside", "div"), ("sidebar", "side", "widget", "related"), text(3, 60) + links(2, 8))),
             maybe(0.3, comments), maybe(0.2, share), maybe(0.3, ad), maybe(0.1, form),
             maybe(0.9, lambda: box(pick("footer", "footer", "div"), ("footer", "copyright", "bottom"),
                                    "&copy; " + text(2, 40) + maybe(0.3, lambda: links(2, 6))))]
    rng.shuffle(before)
    return "<html data-main><body data-main>" + "".join(before) + article + "".join(after) + "</body></html>"
