"""Labelled web pages to train the extractor on: common layouts with made-up words as their text."""

from __future__ import annotations

import random

#: Parts of pages around an article; {l} is a short label, {s} a sentence, {p} a paragraph.
AROUND = (
    "<nav><ul><li><a href='/a'>{l}</a></li><li><a href='/b'>{l}</a></li><li><a href='/c'>{l}</a></li></ul></nav>",
    "<header><a href='/'>{l}</a><p>{s}</p></header>",
    "<header class='site-header'><h1>{l}</h1><div class='tagline'>{s}</div></header>",
    "<div class='menu'><a href='/a'>{l}</a> <a href='/b'>{l}</a> <a href='/c'>{l}</a></div>",
    "<div id='navbar'><ul><li><a href='/a'>{l}</a></li><li><a href='/b'>{l}</a></li></ul></div>",
    "<div class='breadcrumb'><a href='/a'>{l}</a> / <a href='/b'>{l}</a></div>",
    "<div class='ad'>{s}</div>",
    "<div class='advert banner'><p>{s}</p></div>",
    "<div class='sponsored promo'><a href='/x'>{s}</a></div>",
    "<div class='cookie-notice'><p>{s} {s}</p><button>{l}</button></div>",
    "<div id='consent' class='notice'>{s}</div>",
    "<aside><h3>{l}</h3><p>{s}</p><ul><li><a href='/a'>{s}</a></li></ul></aside>",
    "<div class='sidebar'><h3>{l}</h3><p>{p}</p><ul><li><a href='/a'>{s}</a></li><li><a href='/b'>{s}</a></li></ul></div>",
    "<div class='related'><h3>{l}</h3><a href='/a'>{s}</a><a href='/b'>{s}</a></div>",
    "<form action='/s'><label>{l}</label><input name='q'><button>{l}</button></form>",
    "<div class='newsletter'><form><p>{s}</p><input><button>{l}</button></form></div>",
    "<div class='share social'><a href='/t'>{l}</a><a href='/f'>{l}</a></div>",
    "<section class='comments'><h2>{l}</h2><div class='comment'><b>{l}</b><p>{p}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<div id='comments'><h3>{l}</h3><ol><li class='comment'><p>{p}</p></li><li><p>{s} {s}</p></li></ol></div>",
    "<footer><p>&copy; {l} &middot; {s}</p></footer>",
    "<footer>&copy; {l}. {s}</footer>",
    "<div class='footer'><p>{s}</p><a href='/i'>{l}</a></div>",
)
#: Places in which an article stands; {a} is the article.
PLACES = (
    "<article>{a}</article>", "<main>{a}</main>", "<main><article>{a}</article></main>", "<div class='content'>{a}</div>",
    "<div id='main'><div class='post'>{a}</div></div>", "<div class='entry-content article-body'>{a}</div>", "<div class='story text'>{a}</div>",
    "<div>{a}</div>", "<section>{a}</section>",
)
#: Parts of an article.
INSIDE = (
    "<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p>", "<p>{s}</p>", "<p>{l}</p>", "<h2>{l}</h2><p>{p}</p>", "<p>{s} <a href='/z'>{l}</a> {s}</p>",
    "<ul><li>{s}</li><li>{s}</li></ul>", "<blockquote>{s}</blockquote>", "<table><tr><td>{l}</td><td>{s}</td></tr></table>",
    "<p><b>{s}<br><p>{p}</p>", "<pre>{s}</pre>", "<div>{p}</div>", "<figure><figcaption>{s}</figcaption></figure>",
)
#: Parts that stand inside an article but don't belong to its text.
WITHIN = ("<div class='ad'>{s}</div>", "<aside>{s}</aside>", "<div class='share'><a href='/t'>{l}</a></div>", "<div class='related'><a href='/r'>{s}</a></div>",
          "<form><input><button>{l}</button></form>", "<section class='comments'><h3>{l}</h3><p>{p}</p></section>", "<nav><a href='/p'>{l}</a></nav>")
#: Marks around the parts that count as main text.
BEGIN, END = "\x02", "\x03"


def _words(draw: random.Random, least: int, most: int) -> str:
    words = ["".join(draw.choice("abcdefghijklmnoprstuvz") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
    return " ".join(words)


def _filled(part: str, draw: random.Random, mark: bool) -> str:
    out = []
    for piece in part.replace("{", "\0{").replace("}", "}\0").split("\0"):
        text = {"{l}": lambda: _words(draw, 1, 4), "{s}": lambda: _words(draw, 4, 16).capitalize() + ".",
                "{p}": lambda: " ".join(_words(draw, 4, 16).capitalize() + "." for _ in range(draw.randint(2, 9)))}.get(piece)
        out.append(piece if text is None else BEGIN + text() + END if mark else text())
    return "".join(out)


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """Pages whose main text stands between ``BEGIN`` and ``END`` marks."""
    draw, pages = random.Random(seed), []
    for _ in range(count):
        article = ["<h1>{l}</h1>"] * (draw.random() < 0.8) + draw.choices(INSIDE, k=draw.randint(1, 12))
        body = [_filled(p, draw, True) for p in article]
        for part in draw.choices(WITHIN, k=draw.choice((0, 0, 0, 1, 2))):
            body.insert(draw.randint(1, len(body)), _filled(part, draw, False))
        before, after = (
            "".join(_filled(p, draw, False) for p in draw.choices(AROUND[low:high], k=draw.randint(0, 5))) for low, high in ((0, 17), (6, len(AROUND)))
        )
        pages.append(f"<html><head><title>{_words(draw, 2, 5)}</title></head><body>{before}{draw.choice(PLACES).replace('{a}', ''.join(body))}{after}</body></html>")
    return pages
