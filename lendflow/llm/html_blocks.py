"""Reads web pages as runs of text inside containers, each container with a generalised path."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?:>|\Z)|[^>]*(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

CONTAINERS = frozenset("body main article section div td".split())
#: Elements that never hold the article's text.
ASIDES = frozenset("head nav header footer aside form button select menu dialog iframe".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|aside"
    r"|header|masthead|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social"
    r"|related|recommended|comments?|commentlist|replies|respond|disqus|complementary|contentinfo"
    r"|search|login|pagination|pager|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr label img".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Layout classes that only tell what the page has elsewhere.
LAYOUT_NAMES = re.compile(r"\b(?:has|with|no|without)-[\w-]+")
#: The same for single paragraphs and words, where most other names are a matter of style.
NOTICE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: If a page has text in such an element, no other text is its article.
SEMANTIC = ("article", "main")


class Run(NamedTuple):
    """Text between two tags: its containers' paths from the outermost, and what precedes it."""

    paths: tuple[str, ...]
    text: str
    linked: bool
    new_block: bool


class Open(NamedTuple):
    tag: str
    aside: bool
    path: str | None


def label(tag: str, attributes: str) -> tuple[str, bool]:
    """The element's name in a path, digits generalised, and whether it is set aside."""
    names = " ".join(a or b or c for _, a, b, c in NAMES.findall(attributes))
    words = sorted(set(re.sub(r"\d+", "#", names.lower()).split()))
    marks = NOTICE_NAMES if tag == "p" or tag in INLINE else ASIDE_NAMES
    named = tag not in ("body", "html", "article", "main") and marks.search(LAYOUT_NAMES.sub("", names))
    return ".".join([tag, *words]), tag in ASIDES or bool(named)


def runs(page: str) -> Iterator[Run]:
    """The page's text outside of menus, notices, scripts and other asides, in page order.

    Elements that are left open end with the element around them; a cut-off page ends them all.
    """
    stack: list[Open] = []
    paths: tuple[str, ...] = ()
    asides = links = at = 0
    new_block = True
    for match in TAG.finditer(page):
        if match.start() > at and not asides:
            yield Run(paths, page[at : match.start()], links > 0, new_block)
            new_block = False
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        new_block |= tag not in INLINE
        if tag == "a":
            links = 0 if match[2] else 1
        if tag in VOID:
            continue
        if match[2]:
            if any(own.tag == tag for own in stack):
                while stack.pop().tag != tag:
                    pass
        else:
            # A paragraph ends where the next block starts, and a list item at the next one.
            ended = bool(stack) and (stack[-1].tag == "p" and tag not in INLINE or stack[-1].tag == tag == "li")
            if ended:
                stack.pop()
                asides = sum(own.aside for own in stack)
            name, aside = label(tag, match[4])
            if not aside and (tag in INLINE or tag in ("p", "li")):
                continue
            outer = next((own.path for own in reversed(stack) if own.path), "")
            stack.append(Open(tag, aside, f"{outer}/{name}" if tag in CONTAINERS else None))
        asides = sum(own.aside for own in stack)
        paths = tuple(own.path for own in stack if own.path)
    if at < len(page) and not asides:
        yield Run(paths, page[at:], links > 0, new_block)


def text_sizes(page: list[Run]) -> dict[str, int]:
    """How much running text each container path holds, at any depth; the whole page's is under "".

    On a page with an article or main element only the text in it counts, and linked text only where there
    is no other. An article is not taken apart: what is inside one has no entry.
    """
    texts = [run for run in page if run.text.strip()]
    for tag in SEMANTIC:
        inside = [run for run in texts if tag in map(tag_of, run.paths)]
        if inside:
            texts = inside
            break
    sizes: dict[str, int] = defaultdict(int)
    for run in [run for run in texts if not run.linked] or texts:
        tags = list(map(tag_of, run.paths))
        depth = tags.index("article") + 1 if "article" in tags else len(tags)
        for path in {"", *run.paths[:depth]}:
            sizes[path] += len(run.text.strip())
    return dict(sizes)


def tag_of(path: str) -> str:
    """The tag of the innermost container in a path."""
    return path.rpartition("/")[2].partition(".")[0]


def text_under(page: list[Run], path: str) -> str:
    """The text in all containers of this path: references decoded, blocks joined by one space.

    The empty path stands for the whole page.
    """
    parts = []
    for run in page:
        if not path or path in run.paths:
            parts.append(f" {run.text}" if run.new_block else run.text)
        elif parts:
            parts.append(" ")
    return " ".join(html.unescape("".join(parts)).split())


def best_path(sizes: dict[str, int]) -> str | None:
    """The deepest path that holds all of the page's running text; None if there is none."""
    holding = (path for path, size in sizes.items() if size == sizes[""])
    return max(holding, key=lambda path: (path.count("/"), path), default=None)
