"""Page texts on made-up pages: comments, notices, broken markup and odd rows."""

import time

import pytest

from tripgrid.llm.main_text import extract_main_text, main_text

ARTICLE = "<h1>Heading</h1><p>The article has a first part, and it is long enough.</p><p>It has a second part, too.</p>"
TEXT = "Heading The article has a first part, and it is long enough. It has a second part, too."
LONG = "<p>" + "I have read it twice, and I don't agree. " * 40 + "</p>"


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "around",
    ['<div class="comments">{}</div>', '<ol id="comment-list"><li><article class="comment">{}</article></li></ol>', '<div class="notice">{}</div>', '<div class="advert">{}</div>'],
)
def test_comments_and_notices_longer_than_the_article_are_left_out(tag, around):
    assert main_text(f"<body><{tag}>{ARTICLE}</{tag}>{around.format(LONG * 3)}</body>") == TEXT
    assert main_text(f"<body><{tag}>{ARTICLE}{around.format(LONG * 3)}</{tag}></body>") == TEXT


def test_menus_and_footers_go_without_telling_names():
    menu = "<div><ul>" + "<li><a href='/x'>Some page</a></li>" * 8 + "</ul></div>"
    assert main_text(f"<body>{menu}<div>{ARTICLE}{LONG}</div><div>&copy; example.com</div></body>") == main_text(f"<div>{ARTICLE}{LONG}</div>")


@pytest.mark.parametrize("part", ["<div><p>", "<div>x", "<a ", '<a "', "<!", "<script", "</p>", "<!--", "<td><li>"])
def test_time_grows_with_the_page_however_broken(part):
    began = time.monotonic()
    main_text(part * (400_000 // len(part)))
    assert time.monotonic() - began < 10  # quadratic work takes minutes


def test_every_row_gives_a_row(spark):
    schema = "page_id long, url string, html string, text int, n_chars string"
    rows = [(1, "a", f"<article>{ARTICLE}</article>", 1, "x"), (1, "a", f"<article>{ARTICLE}</article>", 1, "x"), (None, None, None, None, None), (2, "b", "", 2, "y"), (3, "c", "<p>é 😀", 3, "z")]
    found = [tuple(r) for r in extract_main_text(spark.createDataFrame(rows, schema)).collect()]
    assert found == [(1, "a", TEXT, len(TEXT))] * 2 + [(None, None, "", 0), (2, "b", "", 0), (3, "c", "é 😀", 3)]
    assert extract_main_text(spark.createDataFrame([], schema)).isEmpty()
