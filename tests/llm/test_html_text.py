import time
from collections import Counter

import numpy as np
import pytest

from digit_audit.llm import html_text
from digit_audit.llm.html_text import extract_main_text, main_texts, repeated_words, suffix_ranks
from digit_audit.llm.page_blocks import blocks


def text(html):
    return main_texts([[b._asdict() for b in blocks(html)]])[0]


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
    <body><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- <p>ad</p> --><div class="ad box">Buy</div>
    <div id="cookie-notice"><p>We use cookies</div><article><h1>Title &amp; &eacute;</h1><p>One\n  <b>bold</b>word<br>next
    <p>Two &lt;p&gt; a > b<form><p>Search</p></form><aside>Related</aside><ul><li>x<li>y</ul>
    <section class="comments"><p>First!</p></section></article><footer>&copy; me</footer></body></html>"""
    assert text(html) == "Title & é\nOne boldword next\nTwo <p> a > b\nx\ny"


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", ""),
        ("just text", "just text"),
        ("<article>open <b>end", "open end"),
        ("<p><b>one<br><p>two</b></article></div>", "one\ntwo"),
        ("<p title='a > b' class=\"x\">kept</p>", "kept"),
        ("<script>never ends <p>x</p>", ""),
        ("a < b <3 <p>c", "a < b <3\nc"),
        ('<article><p>a</p><section id="related-work"><h2 id="search">b</h2><p>c</p></section></article>', "a\nb\nc"),
        ('<div class="content has-sidebar"><article>a</article></div>', "a"),
        ('<div class="sidebar">x<article>a<div class="comments"><article>y</article></div></article>z</div>', "a"),
        ('<div class="has-sidebar"><p class="search-results">a</p></div><div class="box sidebar">x</div>', "a"),
        ("<article><p>a</p></div></nav><p>b</p></article><p class=ads>c", "a\nb"),
    ],
)
def test_markup(html, expected):
    assert text(html) == expected


@pytest.mark.parametrize("seed", range(4))
def test_suffix_ranks_order_all_suffixes(seed):
    words = np.random.default_rng(seed).integers(0, 3, 60)
    ranks = suffix_ranks(words, 4)
    keys = [tuple(words[i : i + 4]) for i in range(60)]
    assert all((ranks[i] < ranks[j]) == (keys[i] < keys[j]) for i in range(60) for j in range(60))


def test_repeated_words_match_a_direct_search():
    rng = np.random.default_rng(9)
    streams = [[str(w) for w in rng.integers(0, 2, n)] for n in (40, 0, 25, 3, 60, 50, 45)] + [[str(i) for i in range(20)]] * 4
    distinct = {" ".join(s): s for s in streams}.values()
    runs = Counter(r for s in distinct for r in {tuple(s[i : i + 8]) for i in range(len(s) - 7)})
    common = {r for r, n in runs.items() if n >= 3 and 5 * n >= len(distinct)}
    assert common
    for own, marks in zip(streams, repeated_words(streams, 8)):
        expected = np.zeros(len(own), dtype=bool)
        for i in range(len(own) - 7):
            if tuple(own[i : i + 8]) in common:
                expected[i : i + 8] = True
        np.testing.assert_array_equal(marks, expected)


@pytest.mark.parametrize("html", ["<a " * 350_000, "> " + '<a b="' * 150_000, "<span>" * 60_000 + "<p>x" * 60_000 + "</b></i></div>" * 30_000, "x > " + "</script " * 100_000, "<!x" * 300_000])
def test_broken_pages_take_linear_time(html):
    start = time.process_time()
    blocks(html)
    assert time.process_time() - start < 10


def test_versions_of_a_page_keep_their_text():
    story = [f"Paragraph {i} tells at some length what happened on day {i} of the trip" for i in range(6)]
    pages = ["".join(f"<p>{p}</p>" for p in story).replace("day 3", f"day {v}") for v in ("three", "four", "five")]
    for n in (2, 3):
        got = main_texts([[b._asdict() for b in blocks(h)] for h in pages[:n]])
        assert [len(t.split("\n")) for t in got] == [6] * n


def test_repeats_go_and_unique_text_stays(spark):
    frame = "<div>Welcome to the site of the invented example club in town</div>"
    rows = [(i, "http://H.example/a", f"{frame}<div>Story number {i} is only told here</div><article>{frame}</article>") for i in range(3)]
    rows += [(9, "http://other.example", frame), (10, None, None), (None, "x", ""), (11, "http://H.example", "<p>" + "long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS id", "3 AS host")
    got = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    club = "Welcome to the site of the invented example club in town"
    assert got[1]["text"] == f"Story number 1 is only told here\n{club}"
    assert got[9]["text"] == club and got[9]["n_chars"] == len(club)
    assert got[10]["text"] == "" == got[None]["text"] and got[11]["n_chars"] == 249_999
    assert extract_main_text(pages.limit(0)).collect() == []


def test_parts_of_a_crowded_host_remove_what_the_whole_host_repeats(spark, monkeypatch):
    # Each greeting is on every fourth page, each quote on two.
    def page(i):
        greeting = " ".join(f"greeting{i % 4}word{k}" for k in range(9))
        quote = " ".join(f"quote{i // 2}word{k}" for k in range(9))
        return f"<div>{greeting}</div><div>{quote}</div><div>page {i} alone says this</div>"

    rows = [(i, "http://crowded.example/a", page(i)) for i in range(60)] + [(99, "http://small.example", page(0)), (100, None, page(0))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole = sorted(map(tuple, extract_main_text(pages).collect()), key=lambda r: r[0])
    assert "greeting" not in whole[5][2] and "quote2word8\npage 5 alone" in whole[5][2] and "greeting" in whole[60][2]
    monkeypatch.setattr(html_text, "PAGES_PER_PART", 7)
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=lambda r: r[0]) == whole
