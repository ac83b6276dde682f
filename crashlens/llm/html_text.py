"""Main text of web pages by composite text density.

A page becomes a tree of elements. Each element's density is its characters per
tag, lowered the more of them lie in links. The element whose children have the
largest sum of densities holds the article; the smallest density on the way from
the body down to it is the threshold at which its surroundings still belong to
the article.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A comment, a declaration, a tag, or a tag that the page ends in. Its parts exclude one another and never give back
#: what they took, so a page is read in linear time; a "<" that begins none of these is text.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|"""
    r"""<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|(?<==)"[^"]*+"(?=[\s/>])|(?<==)'[^']*+'(?=[\s/>])|["'])*+)>|"""
    r"""</?[a-zA-Z][^<>]*+\Z""",
    re.S,
)

#: Elements without content, elements whose content is not markup, and elements that seldom hold article text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe xmp".split())
SELDOM = frozenset("head nav footer aside form button select option menu dialog svg canvas object audio video map datalist".split()) | RAW
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the second group when they begin.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Whole names in an element's class, id or role that mark it as no part of the article.
ASIDE = re.compile(
    r"(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-bar|footer|masthead|"
    r"site-header|page-header|topbar|cookies?|consent|gdpr|notice|notification|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|"
    r"comments?|commentlist|disqus|replies|respond|search|widget|toolbar|pagination|pager|complementary|contentinfo)",
    re.I,
)
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
UNSHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)


class Element:
    __slots__ = ("tag", "parent", "parts", "aside", "skip", "plain", "chars", "link_chars", "tags", "link_tags", "density")

    def __init__(self, tag: str, parent: Element | None, aside: bool) -> None:
        self.tag, self.parent, self.aside, self.skip = tag, parent, aside, False
        self.parts: list[str | Element] = []
        self.plain = self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0


def is_aside(tag: str, attributes: str, around: Element) -> bool:
    """Whether an element looks like no part of the article: by its kind, its names, as hidden, or as a header outside of one."""
    if tag in SELDOM:
        return True
    if attributes:
        values = {name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)}
        if values.get("hidden", "false").lower() != "false" or values.get("aria-hidden", "").lower() == "true" or UNSHOWN.search(values.get("style", "")):
            return True
        names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
        if tag not in ("html", "body", "article", "main") and any(map(ASIDE.fullmatch, names)):
            return True
    if tag == "header":
        while around and around.tag not in ("article", "main"):
            around = around.parent
        return around is None
    return False


def parse(page: str) -> tuple[Element, list[Element]]:
    """The page's root and all elements in page order; tolerates missing and stray end tags."""
    root = Element("html", None, False)
    elements, here, place = [root], root, 0
    while match := TOKEN.search(page, place):
        if match.start() > place:
            here.parts.append(page[place : match.start()])
        place = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            up = here
            while up and up.tag != tag:
                up = up.parent
            if up and up.parent:
                here = up.parent
            continue
        if tag not in INLINE:
            closing = ENDS.get(tag, {"p"})
            up = here
            while up and (up.tag in INLINE or up.tag in closing):
                if up.tag in closing:
                    here = up.parent
                up = up.parent
        element = Element(tag, here, is_aside(tag, match[3], here))
        here.parts.append(element)
        elements.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, place)
            place = end.end() if end else len(page)
        elif tag not in VOID and not match[3].endswith("/"):
            here = element
    here.parts.append(page[place:])
    return root, elements


def skip_asides(elements: list[Element]) -> None:
    """Skips what looks like no part of the article, unless it holds most of the page's text outside links.

    Beside an article or main element that nothing marks as aside, even a longer text is skipped.
    """
    for e in reversed(elements):
        e.chars = sum(len("".join(p.split())) for p in e.parts if isinstance(p, str))
        e.plain = 0 if e.tag == "a" else e.plain + e.chars
        if e.parent:
            e.parent.plain += e.plain
    for e in elements[1:]:
        e.skip = e.parent.skip or e.aside
    articles = {e for e in elements if e.tag in ("article", "main") and e.plain and not e.skip}

    def may_hold_article(e: Element) -> bool:
        around, up = set(), e.parent
        while up:
            around.add(up)
            up = up.parent
        return articles <= around

    for e in elements[1:]:
        large = 2 * e.plain > elements[0].plain and e.tag not in RAW
        e.skip = e.parent.skip or e.aside and not (large and may_hold_article(e))


def blocks(top: Element) -> list[str]:
    """Text of each block below an element, white space joined, in page order."""
    found, line = [], []
    todo: list[str | Element | None] = [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None or part.tag not in INLINE:
            if text := " ".join(unescape("".join(line)).split()):
                found.append(text)
            line = []
        if isinstance(part, Element):
            if part.tag == "br":
                line.append(" ")
            if not part.skip:
                todo += [None] * (part.tag not in INLINE) + part.parts[::-1]
    if text := " ".join(unescape("".join(line)).split()):
        found.append(text)
    return found


def weigh(elements: list[Element]) -> None:
    """Sets every element's composite density, from the leaves up; expects its own characters in chars."""
    for e in reversed(elements):
        if e.skip:
            continue
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.link_tags + 1
        if e.parent:
            e.parent.chars += e.chars
            e.parent.link_chars += e.link_chars
            e.parent.tags += e.tags + 1
            e.parent.link_tags += e.link_tags
    whole = elements[0]
    links = whole.link_chars / max(1, whole.chars)
    for e in elements:
        if e.chars and not e.skip:
            plain = max(1, e.chars - e.link_chars)
            base = math.log(e.chars / plain * e.link_chars + links * e.chars + math.e)
            ratio = e.chars / max(1, e.link_chars) * max(1, e.tags) / max(1, e.link_tags)
            e.density = e.chars / max(1, e.tags) * max(0.0, math.log(ratio) / max(base, 1.0))


def main_text(page: str) -> str:
    """The article of a page: its blocks joined by line feeds, or an empty string."""
    root, elements = parse(page)
    skip_asides(elements)
    weigh(elements)
    total = lambda e: sum(p.density for p in e.parts if isinstance(p, Element))
    usable = [e for e in elements if e.chars and not e.skip and e.tag not in INLINE]
    if not usable:
        return ""
    best = max(usable, key=total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(e.density for e in path)
    # An enclosing element joins in while it holds further text as dense as the way down to the article.
    chosen = best
    for above in path[1:]:
        if chosen.tag in ("article", "main", "body"):
            break
        others = [p for p in above.parts if isinstance(p, Element) and p is not chosen and p.chars and not p.skip]
        if above.tag in ("article", "main") or chosen.tag in INLINE | {"p"} or any(p.density >= least for p in others):
            chosen = above
    return "\n".join(blocks(chosen))


@F.arrow_udf(T.StringType())
def extract_text(pages: pa.Array) -> pa.Array:
    """Main text of each whole page; an empty string for null, for an empty page and for one without an article.

    Pages may be cut off anywhere and have any length; a worker holds one batch of them at a time.
    """
    return pa.array([main_text(page) if page else "" for page in pages.to_pylist()], pa.string())
