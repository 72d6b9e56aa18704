"""The text blocks of an HTML page, with where they stand in it."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(/?)([A-Za-z][^\s/>]*)([^>]*)>",
    re.S,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr img br input".split()
)
# Elements that often lack their end tag.
ITEMS = frozenset(("p", "li"))
# Elements whose content is not markup.
RAW = frozenset("script style textarea title iframe noframes xmp".split())
MAIN = frozenset(("article", "main"))
# Elements that never hold the article's own text.
ASIDE = frozenset(
    "nav footer aside form button select dialog menu head template svg canvas object audio video noscript".split()
)
# Whole class names, ids and roles that say the same of any element.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar widget footer cookie cookies consent gdpr notice alert banner newsletter subscribe "
    "signup login share sharing social related recommended comment comments disqus respond popup modal search toolbar "
    "pagination pager complementary contentinfo "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-bar cookie-consent cookie-notice "
    "main-menu main-nav nav-bar nav-menu newsletter-signup related-articles related-posts search-form share-buttons "
    "side-bar site-footer site-nav social-links social-share".split()
)
# These belong to the article if they are inside it.
HEADER_NAMES = frozenset("header masthead topbar page-header site-header top-bar".split())
# Inside the article, the ids of these only serve as link targets.
SECTIONS = frozenset("section h1 h2 h3 h4 h5 h6".split())


class Block(NamedTuple):
    text: str
    in_article: bool
    is_aside: bool


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page, in page order.

    Character references are decoded and white space in a block becomes one space.
    Missing end tags are tolerated: a new block ends an open paragraph or list item.
    """
    found: list[Block] = []
    text: list[str] = []
    # Open elements: name, whether it is an aside, whether only outside the article, whether it holds the article.
    stack: list[tuple[str, bool, bool, bool]] = []
    # Where in it each name is open, and all that is not inline, with and without paragraphs and list items.
    places: dict[str, list[int]] = defaultdict(list)
    solid, enclosing = [-1], [-1]
    asides = outer_asides = mains = at = 0
    # After the last ">" there are no tags; looking for them on a broken page would take quadratic time.
    end = html.rfind(">") + 1

    def end_block() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            if words:
                found.append(Block(words, mains > 0, asides > 0 or not mains and outer_asides > 0))
            text.clear()

    def close(depth: int) -> None:
        nonlocal asides, outer_asides, mains
        while len(stack) > depth:
            name, aside, outer, main = stack.pop()
            asides -= aside
            outer_asides -= outer
            mains -= main
            places[name].pop()
            for open_places in (solid, enclosing):
                if open_places[-1] == len(stack):
                    open_places.pop()

    while m := TAG.search(html, at, end):
        text.append(html[at : m.start()])
        at = m.end()
        if at == end and m[0].startswith("<!--") and not m[0].endswith("-->"):
            at = len(html)
        name = m[2] or m[5]
        if not name:
            continue
        name, ending = name.lower(), m[1] or m[4]
        if name in INLINE:
            if name == "br":
                text.append(" ")
        else:
            end_block()
        if ending:
            # The end of an inline element, paragraph or list item closes nothing around it.
            least = enclosing[-1] if name in INLINE or name in ITEMS else -1
            if places[name] and places[name][-1] > least:
                close(places[name][-1])
            continue
        if name in RAW:
            closing = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at, end)
            at = closing.end() if closing else len(html)
            continue
        if name == "body":
            close(0)
        if name in VOID:
            continue
        if name not in INLINE and solid[-1] >= 0 and (stack[solid[-1]][0] == "p" or stack[solid[-1]][0] == name == "li"):
            close(solid[-1])
        attributes = m[3] or m[6] or ""
        found_names = [(kind.lower(), value.strip("\"'").lower().split()) for kind, value in NAMES.findall(attributes)]
        main = name in MAIN or any(kind == "role" and "main" in values for kind, values in found_names)
        names = {w for kind, values in found_names if not (mains and kind == "id" and name in SECTIONS) for w in values}
        aside = name in ASIDE or name == "header" and not mains
        named = not main and name not in ("html", "body") and not names.isdisjoint(ASIDE_NAMES if mains else ASIDE_NAMES | HEADER_NAMES)
        # A name given outside the article does not hide an article within.
        outer = named and not mains
        aside = aside or named and not outer
        places[name].append(len(stack))
        if name not in INLINE:
            solid.append(len(stack))
            if name not in ITEMS:
                enclosing.append(len(stack))
        stack.append((name, aside, outer, main))
        asides += aside
        outer_asides += outer
        mains += main
    text.append(html[at:].partition("<!--")[0])
    end_block()
    return found
