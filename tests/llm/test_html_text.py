"""Main text of made-up pages."""

import time

from fieldpulse.llm import html_text
from fieldpulse.llm.html_text import extract_text, main_text

STORY = (
    "<p>The first part of the story is long enough,\n with many  words &amp; signs.</p>"
    "<p>Short.<p>The last part has a <a href='/x'>link</a> and <b>bold</b> words in it.</p>"
)
TEXT = (
    "The first part of the story is long enough, with many words & signs.\n"
    "Short.\nThe last part has a link and bold words in it."
)


def test_keeps_the_article_alone():
    menu = "<nav><a href=/>Home</a> <a href=/n>News</a></nav>"
    rest = "<aside>Read more</aside><div class='comments'><p>Nice!</p></div><script>var x = 1;</script><footer>(c)</footer>"
    assert main_text(f"<html><body>{menu}<article>{STORY}</article>{rest}</body></html>") == TEXT
    assert main_text(f"<body>{menu}<div id=story>{STORY}</div>{rest}") == TEXT


def test_names_do_not_hide_the_article():
    for tag in ("form", "div class='content with-sidebar'", "article class='post category-social'", "div class='post comments-open'"):
        side = "<div class=sidebar>Read more</div>"
        assert main_text(f"<{tag}>{STORY}{side}</{tag.split()[0]}>") == TEXT
        assert main_text(f"<{tag}><main>{STORY}</main>{side}</{tag.split()[0]}>") == TEXT
    replies = f"<div class=comments>{STORY * 3}</div>"
    assert main_text(f"<article>{STORY}</article>{replies}<footer>{'Small print. ' * 99}</footer>") == TEXT


def test_keeps_all_parts_of_an_article_without_its_own_element():
    menu = "<div><a href=/>Home page</a> <a href=/n>Latest news</a></div>"
    page = f"{menu}<div><h1>Title</h1><div>{STORY}</div><ul><li>one</li><li>two</li></ul></div>"
    assert main_text(page) == f"Title\n{TEXT}\none\ntwo"
    rows = f"<div class=row><div class=col>{STORY}</div></div>" * 3
    assert main_text(f"{menu}<div>{rows}</div>") == "\n".join([TEXT] * 3)


def test_odd_pages(spark):
    pages = [(1, None, "a"), (2, "", "b"), (3, "<div><div></p>", "c"), (4, "<p>" + "word " * 50_000, "d"), (5, "<div>" * 5000 + "deep", "e")]
    found = extract_text(spark.createDataFrame(pages, "page_id int, html string, text string")).collect()
    assert [r.text for r in found] == ["", "", "", ("word " * 50_000).strip(), "deep"]
    assert extract_text(spark.createDataFrame([], "html string")).collect() == []


def test_density_finds_the_article_among_unnamed_parts(monkeypatch):
    # No tag, class or link tells these parts from the article.
    page = f"<div><div>Buy now!</div><div>Only today.</div></div><div>{STORY * 3}</div><div><div>All rights</div><div>reserved.</div></div>"
    assert main_text(page) == "\n".join([TEXT] * 3)
    monkeypatch.setattr(html_text, "composite_density", lambda element, whole: 1.0)
    assert main_text(page) != "\n".join([TEXT] * 3)


def test_only_whole_names_leave_parts_out():
    for name in ("class='related-work'", "id='social-contract'", "class='search-results'", "class='no-comments'"):
        assert main_text(f"<article>{STORY}<div {name}>Earlier studies.</div></article>") == f"{TEXT}\nEarlier studies."
    for name in ("class='x ad'", "id=cookie-notice", "class='comment-list'", "role=navigation", "class='site_footer'"):
        assert main_text(f"<article>{STORY}<div {name}>Something else.</div></article>") == TEXT


def test_keeps_every_article():
    menu = "<div><a href=/>Home page</a> <a href=/n>Latest news</a></div>"
    assert main_text(f"{menu}<article>{STORY}</article><article>{STORY}</article>") == f"{TEXT}\n{TEXT}"
    assert main_text(f"{menu}<article><p>One part.</p></article><article><p>Another part.</p></article>") == "One part.\nAnother part."
    assert main_text("<div class=ad>Buy now</div><article></article><footer>(c)</footer>") == ""


def test_time_grows_with_the_page_only():
    begin = time.perf_counter()
    for page in ("<b>" * 100_000 + "deep", "<div>" * 50_000 + "deep" + "</i>" * 50_000, "<header>" * 50_000 + "<p>deep"):
        assert main_text(page) in ("deep", "")
    assert time.perf_counter() - begin < 20
