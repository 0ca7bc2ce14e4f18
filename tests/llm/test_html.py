import random
import re
import time
from html import unescape

from loadwright.llm.html import best_stretch, extract, extract_texts, learn_weights, page_texts


def article(html):
    """Text of the article element of the table's pages, where every tag ends a block."""
    found = re.search(r"<article>(.*?)</article>", html or "", re.S)
    return " ".join(unescape(re.sub(r"</?(?:b)>", "", re.sub(r"</?(?:h1|p|br)>", " ", found[1]))
                             ).split()) if found else ""


def test_table_gives_whole_articles(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert {r["page_id"]: r["text"] for r in rows} == {i: article(h) for i, h in pages.items()}
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


#: A made-up page with everything that surrounds an article.
PAGE = """<html><head><title>Site | News</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Site</a><h1>My site</h1></header><div id="cookie-notice">We use cookies, a lot of them,
and we ask you to agree with all of that before you read on. <button>OK</button></div>
<div class="top-menu"><ul><li><a>Home</a></li><li><a>News</a></li></ul></div>
%s<div class="sidebar"><p>Read this too, it has many words to lure you away from here.</p></div>
<section id="comments"><p>First! I have read all of it and I do not agree with any word.</p></section>
<form><label>Your mail</label><input name=a></form><footer>All rights reserved</footer>
<script>if (a < b) document.write("<p>never</p>")</script></body></html>"""
BODY = """<h1>The <em>ti</em>tle</h1><p>First&nbsp;paragraph &amp; more,
with   words &lt;b&gt;.</p><div class="ad">Buy now!</div><ul><li>one</li><li>two</li></ul><p>Last words"""
TEXT = "The title First paragraph & more, with words <b>. one two Last words"


def test_surroundings_are_left_out(spark, sf001):
    inside = learn_weights(spark.read.parquet(f"{sf001}/pages.parquet"))
    for around in ("<article>%s</article>", "<main>%s</main>", "<div class='content'>%s</div>"):
        for weights in (inside, {}):
            assert extract(PAGE % (around % BODY), weights) == TEXT


def test_names_of_layouts_and_anchors_keep_the_article():
    body = ("<h2 id='related'>Related work</h2><p id='search'>We search for long and good texts.</p>"
            "<p>" + "The article goes on for a while. " * 20 + "</p>")
    text = " ".join(re.sub("<[^>]+>", " ", body).split())
    foot = "<footer>All rights reserved by us</footer>"
    for around in ('<div class="layout no-sidebar">%s</div>', '<div class="has-comments">%s</div>',
                   '<div id="menu-layout">%s</div>', "<article>%s</article>"):
        for side in ("", '<div class="top-menu"><a>Home</a> <a>News</a></div>'):
            assert extract(f"<html><body>{side}{around % body}{foot}</body></html>", {}) == text
    # what readers wrote goes, however long it is
    replies = f'<section id="comments"><p>{"I do not agree with that. " * 300}</p></section>'
    assert extract(f"<html><body><div>{body}</div>{replies}{foot}</body></html>", {}) == text


def test_scan_finds_the_best_of_all_stretches():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-3.5, -1, -0.25, 0, 1, 2, 5]) for _ in range(rng.randint(0, 12))]
        start, end = best_stretch(scores)
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *sums])


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "just text", 4: "a < b &am &amp", 5: "<p>open <b>tag", 6: "<nav>menu <p>text",
             7: "<!-- never closed", 8: "x<br>y<wbr>z", 9: "<p " * 50_000, 10: "<div>" * 20_000 + "deep " * 99_999}
    frame = spark.createDataFrame([(i, None, h, "t") for i, h in pages.items()],
                                  "page_id long, url string, html string, text string")
    start = time.perf_counter()
    got = {r["page_id"]: r["text"] for r in extract_texts(frame, {}).collect()}
    assert time.perf_counter() - start < 60
    assert got == {1: "", 2: "", 3: "just text", 4: "a < b &am &", 5: "open tag", 6: "menu text", 7: "",
                   8: "x yz", 9: "", 10: ("deep " * 99_999).strip()}
    assert learn_weights(frame.where("false")) == {}
