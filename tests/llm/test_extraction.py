"""Tests for main text extraction from handwritten HTML pages. All sites and malformed markup are synthetic."""

from __future__ import annotations

import random

import pytest

from dinemart.llm import extraction
from dinemart.llm.extraction import extract_main_text, extract_main_texts
from dinemart.llm.markup import Page
from tests.compare import assert_rows_equal
from tests.llm.texts import pages, generate_text

PAGE_TEMPLATE = (
    "<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
    "<header><h1>Site</h1></header><nav><ul><li><a href='/a>b'>Home<li>More</ul></nav><!-- <p>gone</p> -->"
    "<div id='cookieNotice'>We bake</div>{}<aside>Also</aside><div class='ad top'>Buy</div><form>Name <input></form>"
    "<section class=comments><article>First!</article></section><footer>&copy; Site</footer>"
)


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            "<article><h1>A  title</h1><p><b>One<br>two<p>th<i>re</i>e</article>",
            "A title One two three",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Text<div class=share>Share</div></article>",
            "Title Text",
        ),
        (
            "<main><p>a &lt;b&gt; &amp;amp; &#233;&#x1F600; 1 < 2</p></main><div>Stray</div>",
            "a <b> &amp; é😀 1 < 2",
        ),
        (
            "<div><P>Plain\n\tpage</P><ul><li>x<li>y</ul><table><tr><td>1<td>2</table></div>",
            "Plain page x y 1 2",
        ),
        (
            "<div><a href=1>One</a> | <a href=2>Other</a></div><p>See <a href=3>this</a> too</p>",
            "See this too",
        ),
        (
            "<article><p><a href=x>A link</a></p><p hidden>No</p><p>Again</p><p>Again</article>",
            "A link Again Again",
        ),
        (
            "<article><pre><span class=comment># note</span></pre><p class='lead'>Kept</p></article>",
            "# note Kept",
        ),
        (
            "<main><p>The long story itself.</p><article>Teaser</article></main>",
            "The long story itself. Teaser",
        ),
        (
            f"<div class='with-sidebar'><h1>Title</h1><p>{'word ' * 30}</p></div>",
            "Title" + " word" * 30,
        ),
        (
            "<form><article class='tag-social'><h1 id=menu>Menu</h1><p>Soup</p></article></form>",
            "Menu Soup",
        ),
        ("<article></article>", ""),
    ],
)
def test_extracts_main_text_without_boilerplate(body, text):
    assert extract_main_text(Page(PAGE_TEMPLATE.format(body))) == text


@pytest.mark.parametrize(
    "noise",
    ["<div>", "<b>", "</i></div>", "<p><li>", "<a b='", "<!--", "<script>", "<x y "],
)
def test_parses_long_malformed_markup_in_linear_time(noise):
    assert extract_main_text(Page("Text" + noise * 40_000)) == "Text"


def make_site_pages(
    host: str, articles: list[str], template: str, first_id: int = 0
) -> list[tuple]:
    return [
        (page_id, f"https://{host}/{page_id}", template.format(article))
        for page_id, article in enumerate(articles, first_id)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_recurring_boilerplate_per_host(
    as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(extraction, "_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    articles = [generate_text(rng, 2) for _ in range(12)]
    div_template = (
        "<div><p>Welcome, reader</p></div><div><p>{}</p><p>Yours, the editors</p></div>"
    )
    semantic_template = "<article><p>{}</p><p>A refrain</p><div>Back us</div></article>"
    articles_with_quotes = [
        f"{article}</p><p>A proverb" if index < 4 else article
        for index, article in enumerate(articles)
    ]
    sites = [
        (
            make_site_pages("Big.example:80", articles[:2], div_template, 0),
            articles[:2],
        ),
        (make_site_pages("big.example", articles[2:], div_template, 100), articles[2:]),
        (
            make_site_pages("small.example", ["Alone"], div_template, 200),
            ["Welcome, reader Alone Yours, the editors"],
        ),
        (
            make_site_pages(
                "mirror.example", articles[:1] * 9, "<div><p>{}</p></div>", 300
            ),
            articles[:1] * 9,
        ),
        (
            make_site_pages("marked.example", articles, semantic_template, 400),
            [f"{article} A refrain" for article in articles],
        ),
        (
            make_site_pages("quotes.example", articles_with_quotes, div_template, 500),
            [article.replace("</p><p>", " ") for article in articles_with_quotes],
        ),
    ]
    extracted_df = extract_main_texts(pages(row for rows, _ in sites for row in rows))
    assert_rows_equal(
        extracted_df,
        [
            (*row[:2], text, len(text))
            for rows, texts in sites
            for row, text in zip(rows, texts)
        ],
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_text = "é😀 " * 400_000 + "end"
    rows = [
        (1, None, "<p>a"),
        (2, "%% no url", None),
        (None, "", ""),
        (3, "//h/", f"<p>{long_text}"),
    ]
    rows += [(4, "//h/", "b")] * 2
    texts = ["a", "", "", long_text, "b", "b"]
    assert_rows_equal(
        extract_main_texts(pages(rows)),
        [(*row[:2], text, len(text)) for row, text in zip(rows, texts)],
    )
    assert extract_main_texts(pages([])).collect() == []
