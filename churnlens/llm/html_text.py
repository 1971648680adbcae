"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of a page becomes a line; menus,
adverts, forms and the like become empty lines and links have no length. The text lengths of a
few successive lines are summed at every line: the text surges where the sum
rises over a limit and dives where it falls to nothing, and what lies between
such points is the main text.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3
SURGE_CHARS = 80

# Elements whose content is never text of the article.
DROPPED = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "fieldset", "footer", "form", "head", "header",
    "iframe", "menu", "nav", "object", "select", "svg", "template", "textarea", "title", "video",
}
# Elements that stand within a line; all others end it.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Names in a class, id or role that mark a part beside the article. In a name of
# several words the last one says what the part is, after words for its place or frame.
BESIDE = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "disclaimer", "disqus",
    "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "promotion", "related", "respond", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
FRAME = {
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "column", "container", "content", "form", "group",
    "inner", "items", "left", "links", "list", "main", "outer", "panel", "posts", "primary", "right", "row", "secondary",
    "section", "slot", "text", "thread", "top", "wrap", "wrapper",
}
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?>[^"'>]+|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Names such as "with-sidebar" describe the page around a part, not the part.
AROUND = {"has", "with", "no", "without"}


def _is_beside(attributes: str) -> bool:
    for found in MARKS.findall(attributes):
        for name in "".join(found).split():
            words = [w.lower() for w in re.findall("[A-Za-z][a-z]*", name)]
            if not words or words[0] in AROUND:
                continue
            while len(words) > 1 and words[-1] in FRAME:
                words.pop()
            if words[-1] in BESIDE:
                return True
    return False


def _closing_tags(tags: list[re.Match]) -> dict[int, int]:
    """The closing tag of every opening tag that has one, by their numbers."""
    opened: dict[str, list[int]] = {}
    closed = {}
    for i, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if name and not tag[2]:
            opened.setdefault(name, []).append(i)
        elif name and opened.get(name):
            closed[opened[name].pop()] = i
    return closed


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Lines of a page: text, its length without links, and whether it lies in an article.

    The header of an article holds its headline and stays. A dropped part leaves one empty line. A part that is opened and never closed
    is dropped only up to the next tag.
    """
    tags = [*TAG.finditer(page)]
    closing = _closing_tags(tags)
    lines: list[tuple[str, int, bool]] = []
    pieces: list[str] = []
    linked = articles = links = 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), articles > 0))
        pieces.clear()
        linked = 0

    at = i = 0
    while i < len(tags):
        tag = tags[i]
        text = page[at:tag.start()]
        pieces.append(text)
        linked += len(text) if links else 0
        at = tag.end()
        name, closes = (tag[3] or "").lower(), bool(tag[2])
        if name == "a":
            links = 0 if closes else 1
        elif name in ("article", "main") and not (not closes and _is_beside(tag[4])):
            end_line()
            articles = max(0, articles + (-1 if closes else 1))
        elif name and not closes and name not in VOID and name not in ("html", "body") and (
                (name in DROPPED and not (name == "header" and articles)) or name == "article" or (tag[4] and _is_beside(tag[4]))):
            end_line()
            lines.append(("", 0, False))
            links = 0
            i = closing.get(i, i)
            at = tags[i].end()
        elif name and name not in INLINE or tag[1]:
            end_line()
        i += 1
    pieces.append(page[at:])
    end_line()
    return lines


def main_text(page: str) -> str:
    """Text between surge and dive points, blocks joined by one space.

    Where a page marks its article, only that part counts as text. A page on
    which no part is long enough to surge keeps all lines that are not dropped.
    """
    lines = page_lines(page)
    marked = any(inside and text for text, _, inside in lines)
    # Text in a marked article counts in full, so that short articles surge too.
    sizes = [(len(text) + SURGE_CHARS if inside and text else 0) if marked else size for text, size, inside in lines]
    sums = [sum(sizes[i:i + WINDOW]) for i in range(len(sizes))]
    kept, within = [], False
    for i, (text, _, inside) in enumerate(lines):
        within = sums[i] > 0 and (within or sums[i] >= SURGE_CHARS)
        if within and text and (inside or not marked):
            kept.append(text)
    return " ".join(kept or [text for text, _, inside in lines if text and (inside or not marked)])


@F.arrow_udf(StringType())
def _extract(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page or "") for page in pages.to_pylist()), pa.string())


def extract_text(page: Column | str) -> Column:
    """Main text of an HTML column; null and empty pages give an empty text."""
    return _extract(page)
