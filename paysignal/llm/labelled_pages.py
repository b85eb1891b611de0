"""Web pages with labelled elements, to fit the model of main text to.

Pages are put together from usual building blocks with invented words: an
article in one of several kinds of markup, and around and inside it what pages
carry besides. Elements are marked by an attribute as content or as other;
those without a mark are what their parent is.
"""

from __future__ import annotations

import random
import re

CONTENT, OTHER = "data-content", "data-other"

# {w}: a few words, {s}: a sentence, {p}: a paragraph, {n}: a number.
ARTICLES = [
    "<article data-content><h1>{w}</h1>{body}</article>",
    "<article data-content>{body}</article>",
    "<main><article data-content><header><h1>{s}</h1></header>{body}</article></main>",
    "<main id=main data-content><h1>{w}</h1>{body}</main>",
    "<div id=content data-content><h2>{w}</h2>{body}</div>",
    "<div class=wrapper><div class='post-content' data-content>{body}</div></div>",
    "<section class='entry article-body' data-content><h1>{s}</h1>{body}</section>",
    "<table><tr><td data-other><a href=x>{w}</a></td><td class=text data-content><h1>{w}</h1>{body}</td></tr></table>",
]
PARTS = [
    "<p>{p}</p>",
    "<p>{p}</p>",
    "<p>{p}</p><p>{s}</p>",
    "<p>{s}",
    "<p><b>{s}<br><p>{p}</p>",
    "<p>{s} <a href=x>{w}</a> {s}</p>",
    "<p>{w}</p>",
    "<h2>{w}</h2><p>{p}</p>",
    "<ul><li>{s}</li><li>{w}</li><li>{s}</li></ul>",
    "<ol><li>{p}<li>{s}</ol>",
    "<blockquote><p>{s}</p></blockquote>",
    "<pre>{w}\n{w}</pre>",
    "<table><tr><th>{w}</th><td>{n}</td></tr></table>",
    "<figure><img src=x><figcaption>{s}</figcaption></figure>",
    "<div>{p}</div>",
]
BEFORE = [
    "<nav><ul><li><a href=x>{w}</a></li><li><a href=x>{w}</a></li><li><a href=x>{w}</a></li></ul></nav>",
    "<header><a href=x>{w}</a><p>{s}</p></header>",
    "<header class=site-header><h1><a href=x>{w}</a></h1><nav><a href=x>{w}</a> <a href=x>{w}</a></nav></header>",
    "<div id=header><h1>{w}</h1><p>{w}</p></div>",
    "<div class='menu navigation'><ul><li><a href=x>{w}</a><li><a href=x>{w}</a></ul></div>",
    "<div class=breadcrumbs><a href=x>{w}</a> &gt; <a href=x>{w}</a> &gt; {w}</div>",
    "<div class=ad>{s}</div>",
    "<div class=ad>{p}</div>",
    "<div class='advert banner'><p>{s}</p></div>",
    "<div class='cookie-notice' role=alert><p>{p}</p><button>{w}</button></div>",
    "<div id=consent><p>{s} <a href=x>{w}</a></p></div>",
    "<form class=search><label>{w}</label><input name=q><button>{w}</button></form>",
]
AFTER = [
    "<footer>&copy; {w} &middot; {s}</footer>",
    "<footer><p>{p}</p><ul><li><a href=x>{w}</a></li></ul></footer>",
    "<div id=footer><p>&copy; {n} {w}. {s}</p></div>",
    "<aside><h3>{w}</h3><p>{s}</p><ul><li><a href=x>{s}</a></li></ul></aside>",
    "<div class=sidebar><h3>{w}</h3><p>{p}</p><a href=x>{w}</a></div>",
    "<section id=comments class=comments><h2>{w}</h2><div class=comment><b>{w}</b><p>{p}</p></div></section>",
    "<div class='comment-list'><ol><li class=comment><p>{s}</p><li class=comment><p>{p}</p></ol></div>",
    "<div class=related><h3>{w}</h3><ul><li><a href=x>{s}</a><li><a href=x>{s}</a></ul></div>",
    "<form action=x class=newsletter><p>{s}</p><input><button>{w}</button></form>",
    "<div class='ads sponsored'><a href=x>{s}</a> {s}</div>",
]
INSIDE = [
    "<aside data-other><h3>{w}</h3><p>{s}</p></aside>",
    "<div class=ad data-other>{s}</div>",
    "<div class='share social' data-other><a href=x>{w}</a> <a href=x>{w}</a></div>",
    "<nav class=toc data-other><ul><li><a href=x>{w}</a><li><a href=x>{w}</a></ul></nav>",
    "<form data-other><p>{s}</p><input><button>{w}</button></form>",
    "<footer data-other><p>{w} <a href=x>{w}</a></p></footer>",
    "<section class=comments data-other><div class=comment><p>{p}</p></div></section>",
]


def labelled_pages(count: int = 240, seed: int = 7) -> list[str]:
    """``count`` pages, the same for the same seed."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most)))

    def sentence() -> str:
        return words(1, 14).capitalize() + draw.choice("...!?")

    fill = {
        "{w}": lambda: words(1, 4).capitalize(),
        "{s}": sentence,
        "{p}": lambda: " ".join(sentence() for _ in range(draw.randint(1, 9))),
        "{n}": lambda: str(draw.randint(1, 2100)),
    }

    def page() -> str:
        parts = draw.choices(PARTS, k=draw.randint(1, 9))
        if draw.random() < 0.4:
            parts.insert(draw.randint(1, len(parts)), draw.choice(INSIDE))
        article = draw.choice(ARTICLES).replace("{body}", "".join(parts)) if draw.random() < 0.95 else ""
        around = draw.sample(BEFORE, draw.randint(0, 4)), draw.sample(AFTER, draw.randint(0, 4))
        whole = draw.choice(["", "<html><body>"]) + "".join(around[0]) + article + "".join(around[1])
        return re.sub(r"\{[wspn]\}", lambda gap: fill[gap[0]](), whole)

    return [page() for _ in range(count)]
