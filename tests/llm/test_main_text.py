"""Main text of web pages. All sites and texts are made up."""

import random

from fareline.llm.style_tree import extract_main_text

PAGES = "page_id long, url string, html string, site string"


def texts(spark, pages):
    rows = [(i, url, html, "own") for i, (url, html) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


def sentence(rng):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(8))


def test_unnamed_branches_that_repeat_on_a_site_are_removed(spark):
    rng = random.Random(1)
    pages, expected = [], []
    for site in range(3):
        for _ in range(12):
            body = [sentence(rng) for _ in range(rng.randrange(1, 9))]
            expected.append("\n".join(body))
            pages.append((f"http://s{site}.example.com/x", (
                f"<div class=q1><a href=/>Home {site}</a> <a href=/b>Help</a></div><div class=q2>"
                + "".join(f"<p>{text}" for text in body)
                + f"</div><div class=q3>All rights kept by {site}.</div>")))
    assert texts(spark, pages) == expected


def test_named_branches_and_hidden_parts_go_even_from_single_pages(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head>
    <body class="with-sidebar"><header>Site</header><nav><ul><li>Menu</ul></nav>
    <div id="cookie-notice">We use cookies</div><main><article><header><h1>Caf&eacute;
      &amp; <b>tea</b></h1></header><p>One<br>two <i>three</i><p>if (a &lt; b) &amp;&amp; c
    <script>var x = "</p>";</script><ul><li>first<li>second</ul><!-- hidden -->
    <form><p>Your name</p><input></form><div class="adBox">Buy</div>
    <table><tr><td>left<td>right</table></article>
    <section class="comments"><p>Great read!</p></section></main>
    <aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert texts(spark, [("http://one.example.com/", page)]) == [
        "Café & tea\nOne two three\nif (a < b) && c\nfirst\nsecond\nleft\nright"]


def test_copies_of_an_article_stay_whole(spark):
    page = "<nav>Menu</nav><article><h1>Title</h1><p>Text of the only article.</p></article>"
    near = [page.replace("only", f"only {i}") for i in range(20)]
    assert texts(spark, [("http://a.example.com", page)] * 20) == [
        "Title\nText of the only article."] * 20
    assert texts(spark, [("http://a.example.com", p) for p in near]) == [
        f"Title\nText of the only {i} article." for i in range(20)]


def test_odd_pages_give_empty_or_plain_text(spark):
    deep = "<div>" * 100_000 + "end"
    pages = [(None, None), ("", ""), ("not a url", " \n "), ("http://[", "just text"),
             (None, "<p>open <b>tags"), (None, "</div></p>text &amp &bogus; &#65;"),
             ("http://x.example.com", "<nav>only a menu</nav>"), (None, deep),
             (None, "<p>" + "long " * 100_000)]
    assert texts(spark, pages) == ["", "", "", "just text", "open tags", "text & &bogus; A", "",
                                   "end", ("long " * 100_000).strip()]
    assert texts(spark, []) == []
