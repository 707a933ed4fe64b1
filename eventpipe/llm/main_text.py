"""Main text of web pages by scoring the page's element tree.

Each paragraph gives points for its length and commas to the elements around
it, less the share of its text that lies in links.  The best element may be only
a part of the article, such as a long list or section, so the article is the
``article`` or ``main`` around it, or else all that stands around it below the
page's body and is not mostly links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text never belongs to an article.
_HIDDEN = set("script style noscript template head nav footer aside form button select textarea iframe object svg dialog menu".split())
#: Elements that don't end a block of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold a whole article and nothing else.
_WHOLE = {"article", "main"}
#: Elements that continue the text beside them where the page's body holds it directly.
_TEXT = set("h1 h2 h3 h4 h5 h6 hgroup ul ol dl table blockquote pre figure section details".split())
#: Elements that have no end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class names, ids and roles that mark what surrounds an article.
_AROUND = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|widget)"
)
_AROUND_NAME = re.compile(_AROUND, re.IGNORECASE)
_AROUND_PART = re.compile(rf"(?:^|[_-]){_AROUND}(?:$|[_-])", re.IGNORECASE)
#: Names that only tell what a page has or lacks beside the article, such as ``has-sidebar`` and ``no-comments``.
_LAYOUT = re.compile(r"(?:^|[_-])(?:has|hide|no|show|with|without)[_-]", re.IGNORECASE)
#: Names of elements that hold an article.
_ARTICLE_NAMES = set("article content entry hentry main page post story".split())
#: Elements whose end tag may be missing: a start tag of the first kind ends open ones of the second
#: kind, but none outside of the nearest element of the third kind.
_ENDS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["tr", "table"]),
    "th": (["td", "th"], ["tr", "table"]),
    "tr": (["tr"], ["table"]),
    "option": (["option"], ["select"]),
}


def _surrounds(names: list[str]) -> bool:
    """Whether an element's class names, id and role mark it as something beside the article."""
    if any(_AROUND_NAME.fullmatch(name) for name in names):
        return True
    if not _ARTICLE_NAMES.isdisjoint(name.lower() for name in names):
        return False
    return any(_AROUND_PART.search(name) and not _LAYOUT.search(name) for name in names)


class _Tree(HTMLParser):
    """Collects blocks of text with the element that holds each one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.hidden, self.tag = [0], [False], [""]
        self.open: list[tuple[str, int]] = [("", 0)]
        # Where in ``open`` each tag's open elements are, so that no tag has to search for them.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[tuple[int, str, float]] = []
        self.text: list[str] = []
        self.links = self.in_link = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.hidden[self.open[-1][1]]:
            self.blocks.append((self.open[-1][1], text, min(self.links / len(text), 1)))
        self.text, self.links = [], 0

    def last(self, tags: list[str]) -> int:
        """The place of the innermost open element with one of these tags, or 0."""
        return max(self.places[tag][-1] if self.places[tag] else 0 for tag in tags)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.in_link = 1
        if tag in _INLINE:
            return
        self.end_block()
        self.in_link = 0
        if tag in _VOID or tag in ("p", "html"):
            return
        if tag in _ENDS:
            ended, within = _ENDS[tag]
            place = self.last(ended)
            if place > self.last(within):
                self.close_from(place)
        known = dict(attrs)
        names = " ".join(known.get(k) or "" for k in ("class", "id", "role")).split()
        above = self.open[-1][1]
        # A header inside an article has its title; one outside has the site's.
        inside = self.last(["article", "main"]) > 0
        out = tag in _HIDDEN or tag == "header" and not inside or "hidden" in known or known.get("aria-hidden") == "true"
        self.parent.append(above)
        self.tag.append(tag)
        self.hidden.append(self.hidden[above] or out or tag not in ("body", "article", "main") and _surrounds(names))
        self.places[tag].append(len(self.open))
        self.open.append((tag, len(self.parent) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag in _INLINE:
            return
        self.end_block()
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.in_link:
            self.links += len(data)


def main_text(html: str | None) -> str:
    """The article's text, its blocks joined by a space; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.end_block()
    scores = [0.0] * len(tree.parent)
    for node, text, links in tree.blocks:
        points = len(text) / 1000 if len(text) < 25 else 1 + text.count(",") + min(len(text) / 100, 3)
        points *= 1 - links
        above = tree.parent[node]
        scores[node] += points
        if above != node:
            scores[above] += points / 2
            if tree.parent[above] != above:
                scores[tree.parent[above]] += points / 6
    best = max(range(len(scores)), key=scores.__getitem__)
    top, around = best, {best}
    while tree.tag[top] not in _WHOLE and tree.tag[tree.parent[top]] not in ("", "body"):
        top = tree.parent[top]
        around.add(top)
    whole = tree.tag[top] in _WHOLE
    # How many more characters of each element lie outside of links than in them.
    plain = [0.0] * len(scores)
    for node, text, links in tree.blocks:
        plain[node] += len(text) * (1 - 2 * links)
    for node in range(len(scores) - 1, 0, -1):  # parents come before their children
        plain[tree.parent[node]] += plain[node]
    beside = tree.parent[top]
    keep, inside = [False] * len(scores), [False] * len(scores)
    for node, above in enumerate(tree.parent):
        inside[node] = node == best or node != above and inside[above]
        if node in around:
            keep[node] = True
        elif node and top and above == beside:
            keep[node] = scores[node] >= max(3, scores[best] / 5) or not whole and tree.tag[node] in _TEXT and plain[node] > 0
        elif node != above:
            keep[node] = keep[above] and (whole or inside[node] or plain[node] >= 0)
    direct = top and not whole
    return " ".join(text for node, text, links in tree.blocks if keep[node] or direct and node == beside and links < 0.5)


def extract_main_text(pages: DataFrame, html_column: str = "html", to: str = "text") -> DataFrame:
    """Replace the column of HTML by the article's text in the column ``to``.

    All rows and other columns stay.  A null, an empty page and a page without
    text outside of menus, notices and the like give an empty text.
    """

    @F.pandas_udf("string")
    def text(html):
        return html.map(main_text)

    others = [c for c in pages.columns if c not in (html_column, to)]
    return pages.select(*others, text(F.coalesce(html_column, F.lit(""))).alias(to))
