"""Labelled pages to train the block model on.

The pages are put together from the ways in which sites mark up their parts:
every kind of surrounding part stands beside, before, after or within every
kind of main part, with text of any length in both, so that the mark-up decides
and not the wording.
"""

from __future__ import annotations

import random

#: Tags, class names and roles of parts around the main text.
AROUND = {
    "nav": "",
    "header": "site-header masthead topbar banner",
    "footer": "site-footer bottom copyright legal imprint",
    "aside": "sidebar side rail widget",
    "form": "search login signup contact-form",
    "div": "ad ads advert advertisement adverts sponsored sponsor promo promotion banner-ad cookie cookies consent gdpr notice "
    "alert warning message popup modal overlay newsletter subscribe subscription menu navbar navigation breadcrumb breadcrumbs "
    "sidebar widget related recommended recommendations more-stories trending popular share social sharing follow footer header "
    "topbar toolbar pagination pager tags comment comments comment-list reply replies discussion responses disqus reader-comments "
    "login search skip disclaimer paywall announcement feedback survey form",
    "section": "comments related newsletter promo discussion reader-comments notice sidebar",
    "ul": "menu nav-links breadcrumbs social comments",
    "ol": "comment-list breadcrumb",
}
#: Of parts that hold the main text.
MAIN = {
    "article": " post entry story",
    "main": " main content",
    "div": " content main article article-body post post-content entry-content story story-body text body page container wrapper prose markdown",
    "section": " content article-body story",
}
_WORDS = "the a of river light market people open house seven water stone small field years winter road told late music north paper city glass".split()


def _sentence(rnd: random.Random) -> str:
    text = " ".join(rnd.choice(_WORDS) for _ in range(rnd.choice((1, 2, 4, 9, 15, 30))))
    return text.capitalize() + rnd.choice((".", ".", ".", "", "?", "!"))


def _tag(rnd: random.Random, kinds: dict[str, str], place: int) -> tuple[str, str]:
    every = [(tag, name) for tag, names in kinds.items() for name in (names.split(" ") if names else [""])]
    tag, name = every[place % len(every)]
    mark = f' {rnd.choice(("class", "class", "id"))}="{name}"' if name else ""
    return f"<{tag}{mark}>", tag


def labelled_pages(number: int = 400) -> list[tuple[str, set[str]]]:
    """Pages with the texts of their main blocks, the same ones at each call."""
    rnd, pages, at = random.Random(7), [], 0
    for page in range(number):
        main: set[str] = set()

        def around() -> str:
            nonlocal at
            at += 1
            start, tag = _tag(rnd, AROUND, at)
            texts = [f"{_sentence(rnd)} {rnd.randrange(10**6)}{rnd.choice(('.', ''))}" for _ in range(rnd.choice((1, 1, 2, 5)))]
            item = "li" if tag in ("ul", "ol") else rnd.choice(("p", "p", "div", "h1", "h2", "h3", "h4", "blockquote", "pre"))
            linked = [f'<a href="/">{t}</a>' if tag == "nav" or rnd.random() < 0.3 else t for t in texts]
            if tag == "nav" or rnd.random() < 0.1:
                return f"{start}<ul>{''.join(f'<li>{t}</li>' for t in linked)}</ul></{tag}>"
            if rnd.random() < 0.1:
                return f"{start}<table><tr>{''.join(f'<td>{t}</td>' for t in linked)}</tr></table></{tag}>"
            if len(texts) == 1 and rnd.random() < 0.6:
                return f"{start}{linked[0]}</{tag}>"
            return f"{start}{''.join(f'<{item}>{t}</{item}>' for t in linked)}</{tag}>"

        def body() -> str:
            parts = []
            for kind in ("h1", *rnd.choices(("p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"), k=rnd.choice((1, 3, 6, 12)))):
                text = f"{_sentence(rnd)} {rnd.randrange(10**6)}{rnd.choice(('.', ''))}"
                main.add(text)
                shown = f'<a href="/">{text}</a>' if rnd.random() < 0.05 else text
                within = {"li": "<ul><li>{}</li></ul>", "td": "<table><tr><td>{}</td></tr></table>"}.get(kind, f"<{kind}>{{}}</{kind}>")
                parts.append(within.format(shown))
                if rnd.random() < 0.12:
                    parts.append(around())
            return "".join(parts)

        start, tag = _tag(rnd, MAIN, page)
        outer = rnd.choice(("{}", "{}", "<div>{}</div>", '<div class="wrapper">{}</div>', "<main>{}</main>"))
        before = "".join(around() for _ in range(rnd.choice((0, 1, 2, 3))))
        inner = body() + (around() if rnd.random() < 0.3 else "")
        text = inner if rnd.random() < 0.1 else f"{start}{inner}</{tag}>"
        after = "".join(around() for _ in range(rnd.choice((0, 1, 2, 3))))
        pages.append((f"<html><head><title>Page</title></head><body>{before}{outer.format(text)}{after}</body></html>", main))
    return pages
