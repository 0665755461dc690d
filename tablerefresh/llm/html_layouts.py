"""Made-up pages with known main text, to train the extraction model.

Each page is drawn from a grammar of common layouts: an article with headings,
paragraphs, lists and quotes among menus, headers, footers, sidebars, adverts,
notices, forms and reader comments, under varied tags and names.  Many pages
hide what names and tags tell: their text stands in plain or oddly named
elements, in tables or right in the body.  Elements that hold main text carry
``data-main``, which the model never sees.
"""

from __future__ import annotations

import random
import re

#: Sections other than main text: tags, names and what they hold.
OTHER = {
    "menu": (("nav", "div", "ul", "header"), ("nav", "menu", "navbar", "main-menu", "breadcrumbs", "toc", ""), "links"),
    "header": (("header", "div"), ("header", "masthead", "top-bar", "site-header", ""), "short"),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "bottom", ""), "mixed"),
    "sidebar": (("aside", "div", "section"), ("sidebar", "widget", "related", "popular", "more-stories"), "mixed"),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "sponsored", "promo", "banner"), "text"),
    "notice": (("div", "section"), ("cookie-notice", "notice", "consent", "newsletter", "alert", "popup"), "text"),
    "share": (("div", "ul"), ("share", "social", "tags", "meta", "byline"), "links"),
    "form": (("form",), ("search", "login", "subscribe", "contact", ""), "form"),
    "comments": (("div", "section", "ol"), ("comments", "comment-list", "replies", "discussion", "responses"), "thread"),
}
MAIN = (("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article-body"),
        ("div", "entry-content"), ("section", "story"), ("div", "post"), ("main", "content"), ("div", "text"),
        ("div", ""), ("section", ""), ("", ""), ("", ""), ("", ""))

_NAME = re.compile(r' (?:class|id)="[^"]*"')
_PURPOSE = re.compile(r"(</?)(?:article|main|section|nav|aside|header|footer)\b")


def _words(rng: random.Random, n: int) -> str:
    out = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 9))) for _ in range(max(1, n))]
    for i in range(rng.randint(4, 14), len(out), rng.randint(5, 15)):
        out[i] += rng.choice((".", ".", ","))
    return " ".join(out).capitalize() + rng.choice((".", ".", ""))


def _other(rng: random.Random, kind: str) -> str:
    tags, names, holds = OTHER[kind]
    tag, name = rng.choice(tags), rng.choice(names)
    links = "".join(f'<li><a href="/x">{_words(rng, rng.randint(1, 4))}</a></li>' for _ in range(rng.randint(3, 9)))
    text = _words(rng, rng.randint(3, 45))
    inner = {"links": links if tag == "ul" else f"<ul>{links}</ul>", "text": rng.choice((text, f"<p>{text}</p>")),
             "short": f"<a href='/'>{_words(rng, 2)}</a> {_words(rng, 4)}",
             "mixed": rng.choice((text, f"<h3>{_words(rng, 2)}</h3><ul>{links}</ul>", f"<p>{text}</p>")),
             "form": f"<label>{_words(rng, 3)}</label><input><button>{_words(rng, 1)}</button>",
             "thread": "".join(f'<div class="comment"><b>{_words(rng, 1)}</b><p>{_words(rng, rng.randint(3, 60))}</p></div>'
                               for _ in range(rng.randint(1, 6)))}[holds]
    named = f' {rng.choice(("class", "class", "id"))}="{name}"' if name else ""
    return f"<{tag}{named}>{inner}</{tag}>"


def _main(rng: random.Random) -> str:
    tag, name = rng.choice(MAIN)
    parts = [f"<h1 data-main>{_words(rng, rng.randint(1, 12))}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 1, 2, 4, 8, 15))):
        text = _words(rng, rng.choice((1, 2, 5, 15, 40, 80, 150)))
        if rng.random() < 0.3:
            text = f"<b data-main>{text}</b>" if rng.random() < 0.5 else f'{text} <a data-main href="/y">{_words(rng, 2)}</a>'
        parts.append(rng.choices((f"<p data-main>{text}</p>", f"<h2 data-main>{_words(rng, 4)}</h2>",
                                  f"<blockquote data-main>{text}</blockquote>",
                                  "<ul data-main>" + f"<li data-main>{_words(rng, 9)}</li>" * 3 + "</ul>",
                                  f"<div data-main>{text}</div>"), (20, 2, 1, 2, 2))[0])
        if rng.random() < 0.06:
            parts.append(_other(rng, rng.choice(("advert", "share", "notice", "sidebar", "form"))))
    if rng.random() < 0.15:
        parts.append(_other(rng, "comments"))
    if not tag:
        return "".join(parts)
    named = f' class="{name}"' if name else ""
    return f"<{tag}{named} data-main>{''.join(parts)}</{tag}>"


def _disguised(rng: random.Random, html: str, layout: str) -> str:
    """The page without names (``plain``), with meaningless ones (``hashed``), or as it is."""
    if layout == "plain":
        html = _NAME.sub("", html)
    if layout == "hashed":
        html = _NAME.sub(lambda _: f' class="css-{rng.randrange(36 ** 4):x} x{rng.randrange(99)}"', html)
    return _PURPOSE.sub(r"\1div", html) if layout in ("plain", "hashed") and rng.random() < 0.5 else html


#: Kinds of pages, from those that name everything to those that name nothing.
LAYOUTS = ("named", "named", "named", "named", "plain", "hashed", "table")


def page(seed: int, layout: str | None = None) -> str:
    """One page; equal seeds give equal pages."""
    rng = random.Random(seed)
    layout = layout or rng.choice(LAYOUTS)
    before = [_other(rng, k) for k in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
    after = [_other(rng, k) for k in ("share", "comments", "sidebar", "advert", "form", "footer") if rng.random() < 0.5]
    if rng.random() < 0.3:
        after.append(f"<{(tag := rng.choice(('p', 'div', 'small')))}>© {rng.randint(1999, 2030)} {_words(rng, rng.randint(1, 8))}</{tag}>")
    if rng.random() < 0.12:
        before, after = before[:1], []
    middle = _main(rng)
    if layout == "table":
        cells = "".join(f"<td>{x}</td>" for x in before[1:])
        middle = f"<table data-main><tr data-main>{cells}<td data-main>{middle}</td></tr></table>"
        before = before[:1]
    elif rng.random() < 0.4:
        middle = f'<div class="{rng.choice(("wrapper", "container", "row", "page"))}" data-main>{middle}{_other(rng, "sidebar")}</div>'
    body = _disguised(rng, "".join([*before, middle, *after]), layout)
    return f"<html data-main><body data-main>{body}</body></html>"
