"""Operators on web pages and vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.html_text import element_features, extract_text, kept_elements, page_model, parse_page
from eventide.llm.pivot_search import nearest_vectors
from eventide.llm.sample_pages import sample_page
from eventide.llm.url_filter import judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_url_rules_and_parts(spark):
    urls = ["http://a.B.com/x?q#f", "https://example.com/en/1", "https://www.example.com/en/", "http://x.com", "ftp://a.net/es/1?x",
            "http://myexample.com/en/", "no scheme", None, "http://casino-bets.example.org/en/1", "http://A.org?x=/en/"]
    rows = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = {r.page_id: r for r in judge_urls(rows, RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("a.b.com", "/x", "com/"), ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("x.com", "", None), ("a.net", "/es/1", "net/es/"), ("myexample.com", "/en/", "com/"), ("", "", None), ("", "", None),
        ("casino-bets.example.org", "/en/1", None), ("a.org", "", None)]
    assert got[1].verdict == "block" and got[2].verdict == "allow" and got[8].verdict == "block"
    assert judge_urls(rows.limit(0), RULES).collect() == []


def test_url_model_sees_the_name_of_the_site(spark):
    # Made-up addresses.
    blocked = ["https://play.casino.com/", "https://en.poker-bets.net/", "https://shop.viagra-pills.org/", "https://casino.com/"]
    kept = ["https://play.museum.com/", "https://en.library-news.net/", "https://shop.garden-books.org/", "https://museum.com/"]
    rows = spark.createDataFrame(list(enumerate(blocked + kept)), "page_id long, url string")
    got = {r.page_id: (r.verdict, r.blocked_score) for r in judge_urls(rows, {}).collect()}
    assert [got[i][0] for i in range(8)] == ["block"] * 4 + ["allow"] * 4, got


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
      <div class="cookie-notice">We use cookies.</div><article><h1>The &amp; title</h1><p>First  <b>para</b>graph
      of this text, long enough to read.<p>Second one &eacute;.<br>More.</article><div class=comments><p>Nice post!</p></div>
      <script>var a = "</p>";</script><footer>&copy; site</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x")], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_text(rows).collect()}
    assert got[1].text == "The & title\n\nFirst paragraph of this text, long enough to read.\n\nSecond one é. More."
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""
    assert extract_text(rows.limit(0)).collect() == []


def test_scripts_and_styles_are_not_markup():
    for hidden in ("<script>for(i=0;i<n;i++){t+=i}</script>", "<SCRIPT>if(a<b)s='\"'</Script >", "<style>a::before{content:'<b'}</style>",
                   "<textarea><a '</textarea>", "<template><script>i<n</script></template>", "<script><!-- a<b </script>",
                   "<script><!-- write('<script>i<n</script>') --></script>", "<script src='x'/>", "<title>a <b</title>"):
        _, blocks = parse_page(f"<p>Before.</p>{hidden}<p>After.</p><script>x</script><p>End.</p>")
        assert [text for _, text in blocks] == ["Before.", "After.", "End."], hidden


def test_page_model_on_unseen_pages():
    rng, right, total = np.random.default_rng(99), 0, 0
    for _ in range(100):
        elements, _ = parse_page(sample_page(rng))
        kept = kept_elements(elements, page_model().score(element_features(elements)))
        right, total = right + sum(k == e.marked for k, e in zip(kept, elements)), total + len(elements)
        assert all(kept[e.parent] for k, e in zip(kept[1:], elements[1:]) if k)
    assert right > 0.93 * total


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(np.round(rng.normal(size=(300, 8)), 1))}
    vectors[10] = vectors[20] = vectors[30]  # ties
    odd = [(301, None), (302, [1.0, None] + [0.0] * 6), (303, [float("nan")] * 8), (304, [float("inf")] + [0.0] * 7), (0, vectors[0]), (None, vectors[1])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    whole = np.floor(256 * np.array([vectors[i] for i in range(300)]))
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(order)]
    for size in (4096, 3):
        got = nearest_vectors(rows, F.col("vec_id") % 50 == 0, block_rows=max(size, 60)).collect()
        assert sorted(map(tuple, got)) == want
    assert nearest_vectors(rows.limit(0), F.lit(True)).collect() == []


def test_quotes_in_tags_swallow_no_text(spark):
    texts = ["The first paragraph of the article says what happened on the day and why it matters to readers.",
             "The second paragraph goes on for a while, so that the page has an article with enough text in it.",
             "The third paragraph ends the article, and it isn't shorter than the others by more than a few words."]
    # Made-up markup with faults: an apostrophe in a bare value, a stray quote, a quote that never closes.
    tags = ["<p title=don't>", "<p ' class=x>", '<p title="open>']
    body = "".join(f"{tag}{text}</p>" for tag, text in zip(tags, texts))
    page = f"<html><body><nav><a href=/>Home</a></nav><article>{body}</article></body></html>"
    got = extract_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert got.text == "\n\n".join(texts)
