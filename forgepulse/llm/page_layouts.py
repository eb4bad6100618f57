"""Made-up web pages with known main text, for training the page model.

The pages combine the usual ways to mark up an article with the usual regions
around and inside it. Texts are random syllables, so the model can only learn
from structure, tags and attribute words. The same seed gives the same pages.
"""

from __future__ import annotations

import random

SYLLABLES = ["ba", "de", "li", "mo", "nu", "ra", "se", "ti", "vo", "za", "kel", "min", "tor", "ess", "und"]

# Start tags that hold main text.
MAIN = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">',
        '<div class="post-content">', '<div class="entry-content">', '<div class="article-body">',
        '<div id="main">', '<section class="story">', '<article class="post">', '<div class="text">',
        '<div role="main">', '<div class="page"><div class="body">', '<td class="content">', "<div>"]

# Start tags of regions that never belong to the main text.
MENUS = ["<nav>", '<div class="menu">', '<ul class="nav">', '<div id="navigation">', '<div class="breadcrumbs">',
         '<nav class="navbar">', '<div class="pagination">', '<div class="toolbar">', '<div role="navigation">']
SIDES = ["<aside>", '<div class="sidebar">', '<div id="side">', '<div class="widget">', '<div class="related">',
         '<section class="recommended">', '<div class="popular">', '<div class="tags">']
NOTES = ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">',
         '<div class="banner">', '<div class="sponsored">', '<div class="promo">', '<div class="cookie-notice">',
         '<div id="cookies">', '<div class="notice">', '<div class="consent">', '<div class="alert">',
         '<div class="popup">', '<div class="share">', '<div class="social">', '<div class="subscribe">',
         '<div class="newsletter">', "<form>", '<form class="search">', '<div class="login">']
HEADS = ["<header>", '<div class="header">', '<div id="header">', '<div class="masthead">', '<div class="logo">']
FEET = ["<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<footer class="site">']
COMMENTS = ['<section class="comments">', '<div id="comments">', '<div class="comment-list">',
            '<div class="discussion">', '<ol class="comments">', '<div class="replies">', '<div class="reviews">']


def _ends(start: str) -> str:
    """The end tags that belong to some start tags."""
    names = [part.split()[0].strip("<>") for part in start.split("><")]
    return "".join(f"</{name}>" for name in reversed(names))


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])


def _region(rng: random.Random, start: str) -> str:
    """A region of links, short texts or, at times, whole paragraphs."""
    kind = rng.random()
    if start in MENUS or kind < 0.2:
        items = "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
        inner = items if start.startswith(("<ul", "<ol")) else f"<ul>{items}</ul>"
    elif start in COMMENTS or kind < 0.5:
        inner = "".join(f"<p>{_words(rng, 3, 40)}</p>" for _ in range(rng.randint(1, 6)))
    else:
        inner = _words(rng, 2, 30)
    if start.startswith("<form"):
        inner = f"<label>{_words(rng, 1, 3)}</label><input><button>{_words(rng, 1, 2)}</button>{inner}"
    return start + inner + _ends(start)


def _article(rng: random.Random, start: str) -> tuple[str, set[str]]:
    """Main text as headings, paragraphs, lists, quotes and code."""
    texts, parts = set(), []

    def block(tag: str, low: int, high: int) -> str:
        text = _words(rng, low, high)
        texts.add(text)
        return f"<{tag}>{text}</{tag}>"

    if rng.random() < 0.8:
        parts.append(block("h1", 1, 12))
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
        kind = rng.random()
        if kind < 0.75:
            parts.append(block("p", 1, rng.choice([4, 20, 60, 120])))
        elif kind < 0.82:
            parts.append(block("h2", 1, 8))
        elif kind < 0.9:
            parts.append("<ul>" + "".join(block("li", 1, 20) for _ in range(rng.randint(2, 5))) + "</ul>")
        else:
            parts.append(block(rng.choice(["blockquote", "pre", "div", "h3"]), 2, 40))
        if rng.random() < 0.06:
            parts.append(_region(rng, rng.choice(NOTES + SIDES)))
    if rng.random() < 0.1:
        parts.append(_region(rng, rng.choice(COMMENTS)))
    return start + "".join(parts) + _ends(start), texts


def labelled_pages(n: int = 600, seed: int = 11) -> list[tuple[str, set[str]]]:
    """Pages and the texts of their main blocks."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        main, texts = _article(rng, rng.choice(MAIN))
        if main.startswith("<td"):
            main = f"<table><tr>{main}</tr></table>"
        before = [_region(rng, rng.choice(group)) for group in (HEADS, MENUS, NOTES, SIDES) if rng.random() < 0.5]
        after = [_region(rng, rng.choice(group)) for group in (SIDES, NOTES, COMMENTS, FEET) if rng.random() < 0.5]
        body = "".join(before) + main + "".join(after)
        if rng.random() < 0.3:
            body = f'<div class="{rng.choice(["wrapper", "container", "page", "layout"])}">{body}</div>'
        pages.append((f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>{body}</body></html>", texts))
    return pages
