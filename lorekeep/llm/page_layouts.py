"""Labelled pages to learn from: sentences of a crawl, dressed in many common page layouts.

Crawls come without marks for what is the article. Here the marks are exact, because the pages are
put together on purpose: an article among menus, headers, side columns, notices, adverts, forms,
footers and reader comments, with the element names that web pages use for them.
"""

from __future__ import annotations

import random
from html import escape

# Elements that hold an article, as (tag, attributes).
ARTICLES = (
    ("article", ""), ("article", 'class="post"'), ("main", ""), ("main", 'id="content"'), ("div", 'class="content"'), ("div", 'id="content"'),
    ("div", 'class="post-body"'), ("div", 'class="entry-content"'), ("div", 'class="article-body"'), ("div", 'class="story text"'),
    ("section", 'class="article"'), ("div", 'id="main"'), ("div", 'class="page-content"'), ("div", 'role="main"'), ("div", ""),
)
# Names of the parts around an article, by kind.
MENUS = ("menu", "navigation", "navbar", "topnav", "breadcrumbs", "main-menu", "nav-links", "pagination", "tabs", "toc-links")
HEADERS = ("header", "site-header", "masthead", "top-bar", "branding", "logo", "page-header", "tagline")
FOOTERS = ("footer", "site-footer", "bottom", "copyright", "legal", "colophon", "page-footer", "imprint")
SIDES = ("sidebar", "side", "widget", "related", "recommended", "popular", "more-stories", "right-column", "trending", "teaser")
NOTICES = ("cookie", "consent", "notice", "alert", "banner", "gdpr", "popup", "modal", "message-bar", "warning", "paywall", "cookie-notice")
ADVERTS = ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot", "sponsor", "promotion", "banner-ad", "adsense")
FORMS = ("newsletter", "search", "subscribe", "contact-form", "login", "signup", "poll", "survey")
COMMENTS = ("comments", "comment-list", "replies", "responses", "discussion", "reader-comments", "comment", "disqus", "feedback", "respond")
SHARES = ("share", "social", "tags", "share-buttons", "follow-us", "tag-list", "print-links")


class LayoutMaker:
    """Puts pages together from ``sentences``; the same seed gives the same pages."""

    def __init__(self, sentences: list[str], seed: int = 11):
        self._sentences = sentences or ["A page without text has nothing to show."]
        self._random = random.Random(seed)

    def page(self) -> tuple[str, list[str]]:
        """``(html, article)``: a page and the blocks of its article in order."""
        chance, article = self._random.random, []
        tag, attributes = self._random.choice(ARTICLES)
        body = [f"<{tag} {attributes}>" if attributes else f"<{tag}>"]
        if chance() < 0.9:
            title = self._article("h1", article, words=self._random.randint(1, 9))
            body.append(f"<header>{title}</header>" if chance() < 0.2 else title)
        for _ in range(self._random.choice((1, 2, 4, 8, 14))):
            body.append(self._passage(article))
            if chance() < 0.12:
                body.append(self._random.choice((self._advert, self._side, self._form, self._share, self._notice, self._menu))())
        if chance() < 0.15:
            body.append(self._comments())
        body.append(f"</{tag}>")
        before = [part() for part in (self._notice, self._header, self._menu, self._advert, self._side, self._form) if chance() < 0.45]
        after = [part() for part in (self._share, self._comments, self._side, self._form, self._advert, self._notice, self._menu) if chance() < 0.35]
        self._random.shuffle(before)
        self._random.shuffle(after)
        inner = "".join([*before, *body, *after, self._footer() if chance() < 0.85 else ""])
        if chance() < 0.4:
            inner = f'<div {self._random.choice(("class", "id"))}="{self._random.choice(("wrapper", "container", "page", "site", "layout", "row"))}">{inner}</div>'
        return f"<!DOCTYPE html><html><head><title>{self._words(5)}</title></head><body>{inner}</body></html>", article

    def _sentence(self) -> str:
        return self._random.choice(self._sentences)

    def _words(self, count: int) -> str:
        return escape(" ".join(self._sentence().split()[:count]))

    def _prose(self) -> str:
        text = " ".join(self._sentence() for _ in range(self._random.choice((1, 1, 2, 4))))
        return text if self._random.random() < 0.75 else " ".join(text.split()[: self._random.randint(1, 12)])

    def _article(self, tag: str, article: list[str], words: int | None = None) -> str:
        text = " ".join((self._prose() if words is None else " ".join(self._sentence().split()[:words])).split())
        article.append(text)
        shown, chance = escape(text), self._random.random()
        if tag == "p" and chance < 0.1:
            return f"<p><b>{shown}<br>"
        if chance < 0.25:
            first, _, rest = shown.partition(" ")
            return f'<{tag}><a href="/x">{first}</a> {rest}</{tag}>'
        return f"<{tag}>{shown}" + ("" if tag in ("p", "li") and chance < 0.35 else f"</{tag}>")

    def _passage(self, article: list[str]) -> str:
        kind = self._random.random()
        if kind < 0.76:
            return self._article("p", article)
        if kind < 0.86:
            return self._article(self._random.choice(("h2", "h3", "h4")), article, words=self._random.randint(1, 6))
        if kind < 0.94:
            return "<ul>" + "".join(self._article("li", article) for _ in range(self._random.randint(1, 5))) + "</ul>"
        if kind < 0.97:
            return f"<blockquote>{self._article('p', article)}</blockquote>"
        cells = "".join("<tr>" + "".join(self._article("td", article, words=3) for _ in range(2)) + "</tr>" for _ in range(3))
        return f"<table>{cells}</table>"

    def _part(self, tags: tuple[str, ...], names: tuple[str, ...], inner: str) -> str:
        """A part around the article: known by its tag, by a name, or by both."""
        tag = self._random.choice((*tags, "div", "div"))
        bare = tag not in ("div", "section", "ul") and self._random.random() < 0.5
        name = "" if bare else f' {self._random.choice(("class", "class", "id"))}="{self._random.choice(names)}"'
        return f"<{tag}{name}>{inner}</{tag}>"

    def _links(self, least: int = 3) -> str:
        links = [f'<a href="/{n}">{self._words(self._random.randint(1, 4))}</a>' for n in range(self._random.randint(least, 8))]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in links) + "</ul>" if self._random.random() < 0.7 else " | ".join(links)

    def _text(self) -> str:
        text = escape(self._prose())
        return f"<p>{text}</p>" if self._random.random() < 0.6 else text

    def _menu(self) -> str:
        return self._part(("nav", "nav"), MENUS, self._links())

    def _header(self) -> str:
        name = self._random.choice((f'<a href="/">{self._words(2)}</a>', f"<h1>{self._words(3)}</h1>", f"<p>{self._words(6)}</p>"))
        return self._part(("header", "header"), HEADERS, name + self._random.choice(("", "", self._text(), self._links())))

    def _footer(self) -> str:
        inner = self._random.choice((f"&copy; {self._words(2)} &middot; {self._words(12)}", self._links(1), self._text()))
        return self._part(("footer", "footer"), FOOTERS, inner)

    def _side(self) -> str:
        heading = f"<h3>{self._words(3)}</h3>"
        return self._part(("aside", "aside"), SIDES, heading + self._random.choice((self._links(2), self._text(), self._text() + self._text())))

    def _notice(self) -> str:
        return self._part(("section",), NOTICES, self._text() + "<button>OK</button>")

    def _advert(self) -> str:
        return self._part(("aside",), ADVERTS, self._random.choice((self._text(), f'<a href="/buy">{self._words(6)}</a>')))

    def _form(self) -> str:
        return self._part(("form", "form", "form"), FORMS, f'{self._text()}<label>{self._words(2)}</label><input name="q"><button>Go</button>')

    def _share(self) -> str:
        return self._part(("ul",), SHARES, self._links(1))

    def _comments(self) -> str:
        said = "".join(self._comment() for _ in range(self._random.randint(1, 6)))
        return self._part(("section", "ol"), COMMENTS, f"<h3>{self._words(2)}</h3>{said}")

    def _comment(self) -> str:
        text = self._text()
        named = f'<div class="{self._random.choice(COMMENTS)}">{text}</div>'
        post = f'<article class="{self._random.choice(COMMENTS)}">{text}</article>'
        return self._random.choice((f"<h4>{self._words(2)}</h4>{text}", f"<li>{text}</li>", named, post, text))
