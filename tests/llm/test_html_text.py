import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import get_physical_plan, generate_text, table
from wickline.llm.html_text import composite_density, extract, extract_main_text
from wickline.llm.html_tree import Node

# All pages in this module are synthetic.
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
THIRD = generate_text(3, 50)
CHATTER = generate_text(4, 400)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
MENU = f"<ul>{LINKS}</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>{SECOND}<p>Short.</p><ul><li>one<li>two</ul><p>{THIRD}</p>"
HTML_FRAGMENTS = [
    " ",
    "<a href=1>",
    *"< > </ <! <![ <!-- --> <? &# & ; x \0 ' p li h1 article script svg br".split(),
]
ARTICLE_TEXT = "\n".join(
    ["Title", FIRST, "Part", SECOND, "Short.", "one", "two", THIRD]
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><footer>{CHATTER}</footer>",
        f"<div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div><p>See also</p>{MENU}</div></div><p>2024</p>",
        f'<div class="cookieNotice">{CHATTER}</div><div>{ARTICLE_HTML}</div><div id="comments"><p>{CHATTER}<p>{CHATTER}</div>',
        f'<main><article>{ARTICLE_HTML}<aside>{CHATTER}</aside><div class="ad-slot">Buy</div>{MENU}</article></main>',
        f'<form><div class="page has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{FIRST}</div></div></form>',
        f"<article>{ARTICLE_HTML}<form><p>Sign up</p><input></form><p hidden>secret</p></article><div>{FIRST}</div>",
        f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Reader</b><p>{CHATTER}</p></div>' * 3}</div></div>",
        f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td><p>{FIRST}</p><tr><td>Made in 2024</table>",
        f'<div class="post tag-cookies">{ARTICLE_HTML}</div><div class="comments">{CHATTER}</div>',
        f"<title>T</title><script>var a = '</p><p>x';</script><style>p {{}}</style><!-- <p>old</p> -->{ARTICLE_HTML}",
    ],
    ids=lambda page: page[:30],
)
def test_extracts_article_and_removes_boilerplate(page):
    assert extract(f"<!DOCTYPE html><html><body>{page}</body></html>") == ARTICLE_TEXT


def test_extracts_full_article_split_across_containers():
    sections = "".join(
        f"<div><h2>Part</h2><p>{text}</p></div>" for text in (SECOND, THIRD)
    )
    page = f"{MENU}<div><div><h1>Title</h1><p>{FIRST}</p></div><div>{sections}</div></div><p>2024</p>"
    assert extract(page) == "\n".join(["Title", FIRST, "Part", SECOND, "Part", THIRD])


def test_text_density_alone_finds_multiple_content_blocks():
    menu = f"<div>{MENU}</div>"
    page = f"{menu}<div><p>{FIRST}</p><p>{SECOND}</p></div>{menu}<div><p>{THIRD}</p></div><div>Imprint</div>"
    assert extract(page) == "\n".join([FIRST, SECOND, THIRD])


def test_links_and_tags_reduce_text_density():
    def compute_density(**counts):
        return composite_density(Node("div", None, chars=400, **counts), 0.2)

    assert (
        compute_density(tags=2)
        > compute_density(tags=20)
        > compute_density(tags=20, links=10, link_chars=300)
        > 0
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b &lt;i&gt; &#233;&nbsp;\n <b>c</b><i>d</i></p>",
            "a & b <i> é cd",
        ),
        ('<article><p>see <a href="x">this</a><br>next</article>', "see this\nnext"),
        (
            "<article><h1>T</h2><p><b>open<p>second</article></div></b>",
            "T\nopen\nsecond",
        ),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\nb\nc"),
        (
            '<p>seen<span style="display: none">not <span>seen</span></span> too</p>',
            "seen too",
        ),
        ("plain text, 1 < 2 &c", "plain text, 1 < 2 &c"),
        ('<p>cut off</p><a href="x', "cut off"),
        (f"<p>&#{'9' * 5000};x</p>", "\ufffdx"),
        ("<![bogus[x]]><p>after</p>", "after"),
        (f"<nav>{LINKS}</nav><footer>only furniture</footer>", ""),
    ],
    ids=lambda text: text[:20],
)
def test_markup_edge_cases(page, text):
    assert extract(page) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract("".join(fragments)).splitlines()
    )


def test_extract_main_text_edge_cases(spark):
    nested_html = "<div>" * 20_000 + FIRST
    long_html = f"<article>{f'<p>{FIRST}</p>' * 10_000}</article>"
    pages = table(
        spark,
        enumerate([None, "", nested_html, long_html, ARTICLE_HTML, ARTICLE_HTML]),
        "page_id long, html string",
    )
    text_df = pages.selectExpr("*", "'clash' AS text").select(extract_main_text("html"))
    assert [row[0] for row in text_df.collect()] == [
        "",
        "",
        FIRST,
        "\n".join([FIRST] * 10_000),
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    assert "Exchange" not in get_physical_plan(text_df)
    assert pages.limit(0).select(extract_main_text("html")).collect() == []
