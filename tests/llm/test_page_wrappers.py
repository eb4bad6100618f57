"""Pages whose wrappers have names of regions without main text; the pages are made up for the tests."""

import pytest

from forgepulse.llm import page_text

FIRST = "The river rose by two metres in the night and flooded the lower part of the old town."
SECOND = "Most people had left their houses in time, and the bridge was open again by noon."
HEAD = '<header><a href="/">The Daily</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>'
ARTICLE = f"<article><h1>High water</h1><p>{FIRST}</p><p>{SECOND}</p></article>"
FOOT = "<footer>Imprint</footer>"


@pytest.mark.parametrize("start,end", [
    ("<body>", "</body>"),
    ('<body class="has-sidebar no-comments">', "</body>"),
    ('<body class="home with-banner"><div class="header-sidebar-layout">', "</div></body>"),
    ('<body><form id="aspnetForm" action="/">', "</form></body>")])
def test_article_in_condemned_wrappers(start, end):
    text, = page_text.default_model().main_texts([f"<html>{start}{HEAD}{ARTICLE}{FOOT}{end}</html>"])
    assert text == f"High water\n\n{FIRST}\n\n{SECOND}"


def test_long_comments_stay_out():
    comments = "".join(f"<p>Reader {i} writes that the water was never this high before in all these years.</p>" for i in range(40))
    page = f'<html><body>{HEAD}{ARTICLE}<section class="comments">{comments}</section>{FOOT}</body></html>'
    text, = page_text.default_model().main_texts([page])
    assert text == f"High water\n\n{FIRST}\n\n{SECOND}"
