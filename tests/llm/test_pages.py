"""URL rules and page text."""

from __future__ import annotations

from questrank.llm.page_text import extract_pages, main_text
from questrank.llm.url_rules import SITE_RULES, judge_urls

RULES = "host string, path string, verdict string"


def _judge(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:end].lower(), rest[end:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [(len(h + p), h + p, v) for h, p, v in SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_urls_match_plain_rules(spark):
    urls = [None, "", "no-scheme.org/x", "http://a.example.org/es/1", "HTTP://Example.ORG/en/12?x=/es/", "https://org", "https://org/",
            "http://notexample.org/es/", "http://x.com/fr/1#a", "http://x.com/de/", "http://com.net/fr/", "a://b://c.org/", "http://?/org/",
            "http://" + "a." * 500 + "org/" + "x" * 5000, "http://example.org/es", "http://a.com?u=http://b.org/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for words in (1, 4096):  # a filter of one word lets nearly every key through
        got = judge_urls(pages, spark.createDataFrame(SITE_RULES, RULES), words=words).collect()
        assert {r.page_id: tuple(r)[1:] for r in got} == {i: _judge(u) for i, u in enumerate(urls)}


def test_urls_repeated_rows_and_nothing(spark):
    rules = spark.createDataFrame(SITE_RULES, RULES)
    pages = spark.createDataFrame([(1, "http://a.org/")] * 3, "page_id long, url string")
    assert judge_urls(pages, rules).count() == 3
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


# Made-up page with furniture around and inside the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><article>";</script></head>
<body><header><p>Site name</p></header><nav><a href="/a>b">Home</a></nav><!-- <p>hidden</p> -->
<article class=story><h1>Caf&eacute; &amp; more</h1><p>First   paragraph<br>goes <b>on</b>.<p>Second&nbsp;one, 3 < 4.</p>
<form><p>Write your name here and press the button below to send it to us.</p></form></article>
<div id="comments"><p>A long comment by a reader who liked this page and wrote about it at length.</p></div><footer>&copy; Us"""


def test_main_text_leaves_furniture_out():
    assert main_text(PAGE) == "Café & more\nFirst paragraph goes on.\nSecond one, 3 < 4."


def test_names_of_whole_pages_and_articles_hide_nothing():
    article = "<h1>Rain again</h1><p>It rained for nine days and the river reached the first houses.</p>"
    text = "Rain again\nIt rained for nine days and the river reached the first houses."
    # Made-up comment by a reader.
    comment = "<p>I have lived here for forty years and have never seen so much water.</p>"
    for page in (f"<body class='has-sidebar'><article>{article}</article>", f"<article class='post comments-open'>{article}</article>",
                 f"<html id=social><body><div class='layout sidebar'><main class=widget>{article}</main></div>",
                 f"<main><div class=with-sidebar><article class='tags'>{article}</article></div></main>"):
        assert main_text(page) == text
        assert main_text(f"{page}<section id=comments><article class=comment>{comment}</article></section>") == text


def test_open_head_and_closed_drawings_hide_nothing():
    text = "It rained for nine days and the river reached the first houses."
    for start in ("<head><title>T</title><meta charset=utf-8><body>", "<html><head><title>T</title><style>p{}</style>",
                  "<svg class='a/b' viewBox='0 0 1 1' />", "<math/>", "<svg><path d='M0'/><text>drawn</text></svg>"):
        assert main_text(f"{start}<article><p>{text}</p></article>") == text


def test_main_text_of_odd_pages(spark):
    assert [main_text(x) for x in (None, "", "<", "<article", "<script>never closed <p>text</p>", "</div></div>")] == [""] * 6
    long = "<article>" + "<div>" * 5000 + "deep" + "<p>word</p>" * 5000
    assert main_text(long).count("\n") == 5000
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (1, "u", PAGE)], "page_id long, url string, html string")
    assert sorted(r.n_chars for r in extract_pages(pages).collect()) == [0, 55, 55]
    assert extract_pages(pages.limit(0)).count() == 0


def test_stray_quotes_in_tags():
    html = "<article><p title=it's>First one here.</p><p data-x='a>b' id=\"c>d\">Second doesn't end.</p><svg a=it's/><p \">Third.</p></article>"
    assert main_text(html) == "First one here.\nSecond doesn't end.\nThird."
