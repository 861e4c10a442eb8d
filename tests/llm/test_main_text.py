"""Main texts of made-up pages and sites."""

from __future__ import annotations

import random

from punctual.llm import main_text

PAGES = "page_id long, url string, html string, text string, site int, nodes string"


def extracted(spark, pages):
    rows = [(i, url, html, "t", 1, "n") for i, (url, html) in enumerate(pages)]
    found = main_text.extract(spark.createDataFrame(rows, PAGES))
    return {r["page_id"]: r["text"] for r in found.select("row.page_id", "text").collect()}


def prose(draw: random.Random) -> str:
    return " ".join(draw.choice("harbour crate wind late ship soon north été".split()) + str(draw.randrange(9)) for _ in range(12)).rstrip("0123456789")


PARTS = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
<div id=mainMenu>Links</div><!-- <p>old</p> --><main><h1>Title &amp; more</h1><p>One <b>bold</b><br>line &lt;3&nbsp;x
 <span class="ad">Buy</span> end<p>Two <a href="/a>b">link</a></p><div class="share-box">Share</div><ul><li>first<li>second</ul>
<table><tr><td>cell<td>next</table><form><p>Name</p><input></form></main>
<aside>Related</aside><div role="complementary">Side</div><section id="comments"><article class="comment">First!</article></section>
<footer>&copy; 2024</footer></body></html>"""


def test_named_parts_of_a_single_page(spark):
    want = "Title & more\nOne bold line <3 x end\nTwo link\nfirst\nsecond\ncell\nnext"
    assert extracted(spark, [("https://a.example/1", PARTS), (None, PARTS)]) == {0: want, 1: want}


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>a<p>b", "<div>open <i>tags", "<p>cut <a hre", "</div></p>x</b>", "<script>never ends", "<p>&am &copy &#65;", "a < b > c"]
    pages.append("<div>" * 5000 + "deep" + "</div>" * 5000)
    got = extracted(spark, [("http://b.example/", p) for p in pages])
    assert [got[i] for i in range(len(pages))] == ["", "", "plain text", "a\nb", "open tags", "cut", "x", "", "&am © A", "a < b > c", "deep"]
    assert main_text.extract(spark.createDataFrame([], PAGES)).count() == 0


def test_what_a_site_repeats_is_left_out_though_nothing_names_it(spark):
    draw = random.Random(1)
    texts = [[prose(draw) for _ in range(draw.randrange(1, 6))] for _ in range(30)]
    texts[7] = texts[8] = texts[9]  # copies of an article stay
    frame = "<body><div class=k1><p>Top stories</p><p>Weather {n}</p></div><div class=k2>{body}</div><div class=k3>All rights reserved</div></body>"
    pages = [("https://news.example/%d" % i, frame.format(n=i, body="".join(f"<p>{p}</p>" for p in t))) for i, t in enumerate(texts)]
    # The same frame on a host's only page can't be told from its text.
    got = extracted(spark, [*pages, ("https://once.example/", pages[0][1])])
    assert all(got[i] == "\n".join(t) for i, t in enumerate(texts))
    assert got[30].startswith("Top stories")


def test_a_marked_article_keeps_what_other_articles_repeat(spark):
    draw = random.Random(2)
    texts = [[prose(draw), "Released under the same terms."] for _ in range(20)]
    frame = '<div class="ad">{ad}</div><article>{body}<div class="x9">Read more on our site</div></article>'
    pages = [("http://c.example/", frame.format(ad=prose(draw), body="".join(f"<p>{p}</p>" for p in t))) for t in texts]
    assert list(extracted(spark, pages).values()) == ["\n".join(t) for t in texts]


def test_what_a_site_repeats_is_left_out_however_deep_it_lies(spark):
    draw = random.Random(3)
    texts = [[prose(draw) for _ in range(draw.randrange(1, 6))] for _ in range(30)]
    frame = "<div>" * 40 + "<div class=k1><p>Top stories</p></div><div class=k2>{body}</div><div class=k3>All rights reserved</div>" + "</div>" * 40
    pages = [("https://deep.example/%d" % i, frame.format(body="".join(f"<p>{p}</p>" for p in t))) for i, t in enumerate(texts)]
    assert list(extracted(spark, pages).values()) == ["\n".join(t) for t in texts]
