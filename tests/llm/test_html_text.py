"""Tests for HTML text extraction. All pages are synthetic."""

import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketpanel.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpus import (
    make_random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"

DECLARED_CONTENT_HTML = """<html><head><title>T</title><script>var t = "</p>";</script><style>p{}</style></head>
<body class="sidebar-left"><header><h1>Site</h1></header><div id="cookieNotice"><p>Cookies!</div>
<nav><a href=/>Home</a></nav><div class="wrap has-sidebar"><main><article class="tag-social">
<header><h1 id="share-prices">Fish &amp; chips</h1></header><p><b>One\n two<br>three<p>Fo<i>u</i>r
<a href=x>five</a>&#33;<!-- six --></p><div class="ad">Buy</div><ul><li>a<li>b</ul>
<div><a href=1>Tweet</a> <a href=2>Mail</a></div><p hidden>x</p>
<form><p>Join us</p></form></article>
<section class="comments"><article><p>A comment that is far longer than the article is.</article>
</section></main><aside><p>More</aside></div><footer>&copy; Site</footer>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            DECLARED_CONTENT_HTML,
            "Fish & chips\n\nOne two three\n\nFour five!\n\na\n\nb",
        ),
        (
            "<form><div class=menu>Menu</div><h1>Title</h1><p>In a form",
            "Title\n\nIn a form",
        ),
        (
            "<div>Today: 4</div><div><h2>Title</h2><p>Some words.</div>",
            "Title\n\nSome words.",
        ),
        (
            "<div><h1>T</h1><p>The story.</div><div><p>I disagree with it.</div>",
            "T\n\nThe story.",
        ),
        (
            "<div><h1>T</h1><p>By X</div><div><p>Longer than it.",
            "T\n\nBy X\n\nLonger than it.",
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ("just text", "just text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(9),
)
def test_extracts_text_from_single_page(html, text):
    assert extract_page_text(html) == text


@given(
    st.lists(
        st.sampled_from("< > </ <p> </p> <![ <!-- &# & <a <li> <svg> x <h1>".split())
    )
)
def test_malformed_html_returns_trimmed_text(fragments):
    assert (text := extract_page_text("".join(fragments))) == text.strip()


@pytest.mark.parametrize(
    "html",
    [
        "<b><div>" + "<x>" * 50_000 + "</b>" * 50_000 + "Text",
        "<p>Text<button>" + "<div>" * 50_000,
        f"<p class={'a-' * 100_000}>Text",
    ],
    ids=["stray_end_tags", "blocks_behind_a_barrier", "endless_class"],
)
def test_pathological_html_is_parsed_within_time_limit(html):
    start = time.thread_time()
    assert extract_page_text(html) == "Text"
    assert time.thread_time() - start < 10


def test_removes_boilerplate_by_per_host_frequency(spark):
    rng = random.Random(0)
    slogans = {host: make_random_text(rng, 30) for host in "ab"}
    quote = make_random_text(rng, 20)
    boilerplate = make_random_text(rng, 12)
    rows, expected = [], []
    for page_id in range(60):
        host, other_host = "ab" if page_id % 3 else "ba"
        blocks = [
            make_random_text(rng, 25),
            *[quote] * (page_id % 5 < 3),
            *[slogans[other_host]] * (page_id < 4),
        ]
        body = "".join(f"<p>{block}</p>" for block in [*blocks, boilerplate])
        tag = "article" if host == "a" else "div"
        banner = f"<div class=x{page_id}><p>{slogans[host]}</p></div>"
        url = f"https://{host.upper() if page_id % 2 else host}.example:80/{page_id}"
        rows.append(
            (page_id, url, f"<body>{banner}<{tag}>{body}</{tag}>{banner}</body>")
        )
        expected.append((page_id, url, "\n\n".join(blocks)))
    assert collect_sorted_tuples(
        extract_main_text(table(spark, rows, PAGE_SCHEMA))
    ) == sorted(expected, key=repr)


def test_handles_edge_case_rows_and_host_with_only_duplicate_pages(spark):
    duplicate_page = (
        1,
        "http://c.example/",
        "<div>Slogan</div><article><h1>Same</h1><p>Text</p></article>",
    )
    long_text = make_random_text(random.Random(0), 300_000)
    rows = [
        *[duplicate_page] * 10,
        (None, None, "<p>No host"),
        (2, "%%%", None),
        (3, "", f"<p>{long_text}"),
    ]
    result_df = extract_main_text(
        with_clashing_columns(table(spark, rows, PAGE_SCHEMA))
    )
    expected = [*[(1, "Same\n\nText")] * 10, (2, ""), (3, long_text), (None, "No host")]
    assert collect_sorted_tuples(result_df.drop("url")) == expected
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()
