"""Small web pages made up to learn from: their main text is marked, in many layouts."""

from __future__ import annotations

from random import Random

# Class names that carry no hint, and ways to name the parts of a page.
PLAIN = ("", "wrap", "container", "row", "col-8", "inner", "layout", "grid", "box", "c1")
MAIN = ("content", "post", "entry-content", "article-body", "story", "main", "blog-post", "text", "post-body")
# Layouts named after a part that they hold among others.
MISLEADING = ("with-sidebar", "has-menu", "header-fixed", "page-comments-open", "no-ads")
# Parts whose links or few words give them away even without a name.
UNNAMED = ("nav", "share", "footer", "aside")
SIDES = {
    "header": ("header", "masthead", "topbar", "site-header"), "nav": ("menu", "navbar", "nav", "breadcrumbs", "main-navigation"),
    "aside": ("sidebar", "related", "widget", "recommended", "teaser"), "ad": ("ad", "ads", "banner", "promo", "sponsored", "advert-box"),
    "notice": ("cookie-notice", "consent", "alert", "gdpr-banner", "notice"), "form": ("newsletter", "signup-form", "search", "login"),
    "comments": ("comments", "comment-list", "replies", "reader-comments"), "footer": ("footer", "site-footer", "disclaimer"),
    "share": ("share", "social", "tags", "author", "post-meta")}


def _sentences(rng: Random, n: int) -> str:
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9)))
    return " ".join(" ".join(word() for _ in range(rng.randint(4, 16))).capitalize() + rng.choice(".. !?,")[:1] for _ in range(n))


def _element(tag: str, inside: str, name: str = "", more: str = "") -> str:
    return f"<{tag}{f' class={chr(34)}{name}{chr(34)}' if name else ''}{more}>{inside}</{tag}>"


def _links(rng: Random, n: int) -> str:
    links = "".join(_element("li", f'<a href="/">{_sentences(rng, 1)[:rng.randint(3, 25)]}</a>') for _ in range(n))
    return _element("ul", links)


def _side(rng: Random, part: str) -> str:
    """A part of a page that isn't its main text, by its own tag or by a name."""
    own_tag = part in ("header", "nav", "aside", "footer", "form") and rng.random() < 0.6
    unnamed = own_tag or (part in UNNAMED and rng.random() < 0.25)
    name = rng.choice(PLAIN) if unnamed and rng.random() < 0.6 else rng.choice(SIDES[part])
    paragraph = lambda most: _element("p", _sentences(rng, rng.randint(1, most)))
    inside = {
        "header": lambda: _element(rng.choice(("h1", "div", "p")), _sentences(rng, 1)[:30]) + _links(rng, rng.randint(0, 5)),
        "nav": lambda: _links(rng, rng.randint(2, 12)), "aside": lambda: paragraph(3) * rng.randint(0, 2) + _links(rng, rng.randint(1, 8)),
        "ad": lambda: rng.choice((_sentences(rng, 1), paragraph(2), _element("a", _sentences(rng, 1)))),
        "notice": lambda: paragraph(3) + _element("button", "OK"), "share": lambda: rng.choice((_links(rng, 3), _sentences(rng, 1)[:40])),
        "form": lambda: _element("label", _sentences(rng, 1)[:20]) + '<input name="q">' + _element("button", "Go") + paragraph(1),
        "comments": lambda: "".join(_element(rng.choice(("div", "li", "article")), paragraph(4), rng.choice(("comment", "comment", "")))
                                    for _ in range(rng.randint(1, 8))),
        "footer": lambda: rng.choice((_sentences(rng, 2), paragraph(2), _links(rng, 6)))}[part]()
    return _element(part if own_tag else rng.choice(("div", "section")), inside, name, ' data-main="0"')


def _main(rng: Random) -> str:
    title = _element("h1", _sentences(rng, 1))
    parts = [] if rng.random() < 0.2 else [title if rng.random() < 0.7 else _element("header", title)]
    for _ in range(rng.choice((1, 1, 2, 4, 8, 15))):
        kind = rng.random()
        parts.append(_element("p", _sentences(rng, rng.randint(1, 9))) if kind < 0.75
                     else _element(rng.choice(("h2", "h3", "blockquote", "pre", "div")), _sentences(rng, 1)) if kind < 0.9
                     else _element("ul", "".join(_element("li", _sentences(rng, 1)) for _ in range(rng.randint(2, 5)))))
    if rng.random() < 0.3:
        parts.insert(rng.randint(0, len(parts)), _side(rng, rng.choice(("ad", "share", "aside", "form"))))
    tag = rng.choice(("article", "article", "main", "div", "div", "section"))
    name = rng.choice(MAIN) if tag in ("div", "section") and rng.random() < 0.8 else rng.choice(PLAIN)
    return _element(tag, "".join(parts), name, ' data-main="1"')


def sample_page(rng: Random) -> str:
    """One page. ``data-main`` is 1 on its main text and 0 on what isn't, also within it."""
    before = [part for part in ("notice", "header", "nav", "ad") if rng.random() < 0.6]
    after = [part for part in ("ad", "aside", "comments", "form", "footer") if rng.random() < 0.5]
    if rng.random() < 0.3:
        before.append("aside")
    page = "".join(_side(rng, part) for part in before) + _main(rng)
    cut = rng.randint(0, len(after))
    page += "".join(_side(rng, part) for part in after[:cut])
    for _ in range(rng.randint(0, 3)):
        page = _element("div", page, rng.choice(PLAIN + MISLEADING))
    return f"<html><body>{page}{''.join(_side(rng, part) for part in after[cut:])}</body></html>"
