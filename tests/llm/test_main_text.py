"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pytest

from siftwell.llm.main_text import extract_main_text, main_text
from siftwell.llm.queries import page_texts, read_table
from tests.llm.support import collect_by_key, make_text
from tests.support import data_folder

BLOCKS = [
    "The title",
    make_text(1),
    "A heading",
    "Short.",
    "first item",
    "second item",
    make_text(2, 10),
    "cell",
    make_text(3),
]
TITLE = "<h1>The title</h1>"
SUBTITLE = "<h2>The title</h2>"
BODY = (
    f"<p>{make_text(1)}</p><h2>A heading</h2><p><a href='/x'>Short</a>.<ul><li>first item<li>second\n item</ul>"
    f"<blockquote><p>{make_text(2, 10)}</blockquote><table><tr><td>cell</table><p class=last>{make_text(3)}</p>"
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(n, 10)}</a></li>' for n in range(20, 40))
    + "</ul>"
)
NOTE = f"<p>{make_text(9, 50)}</p>"


def make_comments_html(css_class: str, tag: str = "div") -> str:
    return "".join(
        f'<{tag} class="{css_class}"><b>Reader</b><p>{make_text(n, 90)}</p></{tag}>'
        for n in range(10, 18)
    )


LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>{TITLE}</header>{BODY}"
    f"<aside>{NOTE}</aside><div class='ad-slot'>{NOTE}</div><div>{MENU}</div><footer>{NOTE}</footer></article>"
    f"<section id=comments><h2>Replies</h2>{make_comments_html('one', 'article')}</section><form>{NOTE}</form></main>",
    "named boxes": f"<div id=cookieNotice>{NOTE}</div><div class='wrap with-sidebar'><div class=post>{TITLE}"
    f"<div class=entry-content>{BODY}</div>{make_comments_html('comment')}</div><div class=sidebar>{NOTE}</div></div>",
    "meaningless names": f"<div class=a1>{MENU}</div><div class=b2><div class=c3>{TITLE}{BODY}"
    f"<div class=z>{make_text(8, 20)}</div></div><div class=d4>{NOTE}</div>"
    f"<div class=e5>{make_comments_html('f6')}</div></div><div class=g7>{NOTE}</div>",
    "no names": f"<div>{MENU}</div><div>{NOTE}</div><div>{TITLE}{BODY}</div><div>{make_comments_html('')}</div><div>{NOTE}</div>",
    "layout table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{NOTE}</tr><tr><td>{make_text(8, 20)}</table>",
    "one form": f"<form><div class=menu>{MENU}</div><div>{TITLE}{BODY}</div><label>Name</label><input></form>",
    "flat": f"<nav>{MENU}</nav>{TITLE}{BODY}<div>{make_text(8, 20)}</div><footer>{NOTE}</footer>",
    "topics as classes": f"<article class='post tag-social category-advertising'>{TITLE}{BODY}</article>"
    f"<div id=comments>{make_comments_html('c')}</div>",
    "states as classes": f"<div class='page has-sidebar'><div class='post comments-open'>{TITLE}{BODY}</div></div>"
    f"<div id=comments>{make_comments_html('c')}</div>",
    "wrapper named after its parts": f"<div class=content-sidebar-wrap><article>{SUBTITLE}{BODY}</article>"
    f"<aside>{NOTE}</aside></div>",
    "title in its own box": f"<div class=k><div class=t>{TITLE}</div><div class=u>{BODY}</div></div><div>{NOTE}</div>",
    "header in a plain box": f"<nav>{MENU}</nav><div id=content><header>{TITLE}</header>{BODY}</div>",
    "site name as title": f"<div class=top><h1>Site</h1><p>{make_text(7, 10)}</div><div class=k>{SUBTITLE}{BODY}</div>",
    "linked site name": f"<div><h1><a href='/'>Site</a></h1><p>{make_text(7, 30)}</div><div>{SUBTITLE}{BODY}</div>",
    "nested replies": f"<article>{TITLE}{BODY}<section><h2>Readers</h2>{make_comments_html('', 'article')}</section></article>",
    "labels": f"<article>{TITLE}{BODY}<div aria-label=Advertisement>{NOTE}</div><div itemprop=comment>{NOTE}</div>",
    "roles": f"<div role=main>{SUBTITLE}{BODY}</div><div class=s><p>{make_text(5, 150)}</p></div>",
    "inline adverts": f"<article>{TITLE}<span class=ad>Buy.</span><ins class=adsbygoogle>Buy.</ins>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>let a = '</p><p>x';</script></head>"
    assert (
        main_text(f"{head}<body>{LAYOUTS[layout]}</body></html>").split("\n\n")
        == BLOCKS
    )


def test_extracts_all_sections_of_untitled_article():
    paragraphs = [make_text(1, 200), "Short.", make_text(2, 100)]
    sections = "".join(
        f"<section><h2>Part</h2><p>{paragraph}</p></section>"
        for paragraph in paragraphs
    )
    page = f"<div>{sections}</div><div><section>{NOTE}</section></div>"
    assert main_text(page) == "\n\n".join(f"Part\n\n{p}" for p in paragraphs)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a &amp;lt; b&nbsp;&#233;&#x1F600;\t<b>c</b>d <!-- <p>no --></p>",
            "a &lt; b é😀 cd",
        ),
        ("<P title='a > b'>1 < 2<br>same<br> <br>next", "1 < 2 same\n\nnext"),
        (
            "<p>shown<span hidden>no</span><span style='display: none'>no</span></b></div><a hre",
            "shown",
        ),
        ("<p>text<script>never closed", "text"),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav><div>{MENU}</div><footer>{NOTE}</footer>", ""),
        ("<div>" * 20_000 + "<h1>deep", "deep"),
    ],
    ids=range(7),
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    schema = "page_id long, html string, text int, n_chars string"
    paragraphs = [make_text(n) for n in range(3000)]
    rows = [(None, None, 1, "x"), (1, "", None, None), *[(2, "<p>é😀", 1, "x")] * 2]
    rows.append((3, "<p>".join(["", *paragraphs]), 1, ""))
    actual = [
        tuple(row)
        for row in extract_main_text(frame(rows, schema).coalesce(1)).collect()
    ]
    assert actual == [
        (None, "", 0),
        (1, "", 0),
        *[(2, "é😀", 2)] * 2,
        (3, "\n\n".join(paragraphs), len("\n\n".join(paragraphs))),
    ]
    assert extract_main_text(frame([], schema)).collect() == []


def test_page_texts_returns_text_blocks_of_each_article_element(spark):
    folder = data_folder("sf0.01")
    rows = collect_by_key(page_texts(spark, folder), "page_id")
    for page_id, url, page in read_table(spark, folder, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        assert rows[page_id] == (page_id, url, text, len(text))
