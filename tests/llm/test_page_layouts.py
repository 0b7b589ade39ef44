"""Page layouts that wrap an article in something named like a sidebar, a form or a header.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from hourscope.llm.html_text import main_text

SENTENCE = "A long sentence of prose, with commas, that goes on for a good while. "
ARTICLE = f"<p>{SENTENCE * 3}</p>" * 3
WANTED = "\n".join(["Title", *[(SENTENCE * 3).strip()] * 3])


@pytest.mark.parametrize("page", [
    f"<div class='content has-sidebar'><h1>Title</h1>{ARTICLE}</div><div class='sidebar'><p>{SENTENCE * 2}</p></div>",
    f"<div class='side'><h1>Title</h1>{ARTICLE}</div>",
    f"<form id='page'><div class='nav'>Home</div><div><h1>Title</h1>{ARTICLE}</div><div class='comments'>{ARTICLE}</div></form>",
    f"<div><div class='entry-header'><h1>Title</h1></div><div class='entry-content'>{ARTICLE}</div></div><footer>f</footer>",
])
def test_wrapped_articles_are_kept(page):
    assert main_text(f"<html><body>{page}</body></html>") == WANTED


def test_notices_and_small_forms_are_no_articles():
    assert main_text(f"<div class='cookie-notice'><p>{SENTENCE * 3}</p></div>") == ""
    assert main_text("<form>Name <input> <p>Send us a line.</p></form>") == ""


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "x", "<div>text " * 100_000, "<b><p>a" * 50_000])
def test_deep_nesting_takes_time_in_proportion(page):
    started = time.monotonic()
    assert main_text(page)
    assert time.monotonic() - started < 30
