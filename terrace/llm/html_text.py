"""Main text of web pages, by composite text density.

A page is read into a tree of its elements. An element's density is its text
per tag, raised for text outside links and lowered for text inside them::

    density = C/T * log( C/LC * T/LT ) to the base ln( C/(C - LC) * LC + LCb/Cb * C + e )

with the characters ``C`` and tags ``T`` below the element, those in links
``LC`` and ``LT``, and ``b`` for the body. The element whose children have the
largest sum of densities holds the article. The lowest density on the path
from it up to the body is the threshold for further text: an element beside
the path that reaches it belongs to the article too. So do headings, paragraphs
and further ``<article>`` elements there, and text that stands in no element of
its own. The innermost ``<article>`` on the path is taken as a whole.

What can never be the article is taken out of the tree first: scripts,
navigation, headers, footers and sidebars. So are forms and elements named as
adverts, menus, notices or comments, but not one that wraps the article: many
pages stand in a form as a whole, or name a wrapper after the sidebar beside it.
An element so named is a wrapper if it holds the page's ``<article>`` or
``<main>``, or if no text but headings and links stands outside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terrace.sources.tables import read_table

# Content that is not HTML: everything up to the end tag is skipped.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
_NOT_ARTICLE = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu"}
_NOT_ARTICLE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu"}
# Words in an element's class or id that mark it as no part of the article, wherever they stand in a name.
_CLEAR_NAMES = re.compile(
    r"advert\w*|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|modal|navbar|navigation|newsletter|pagination|popup|"
    r"sidebar|sponsor\w*|widget"
)
# Words that do so alone or beside words for layout: a "share-box", but not a "market-share".
_VAGUE_NAMES = {
    "ad", "ads", "banner", "menu", "nav", "notice", "notices", "promo", "promotion", "related", "respond", "share", "sharing", "social",
    "subscribe",
}
_LAYOUT_WORDS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "head", "header",
    "icons", "inner", "item", "items", "left", "links", "list", "main", "media", "news", "outer", "page", "panel", "post", "posts",
    "right", "section", "side", "site", "slot", "stories", "text", "top", "unit", "wrap", "wrapper",
}
_READERS_NAMES = re.compile(r"comment|disqus|respond")
# Names that only say what an element has or lacks.
_HAS_OR_LACKS = re.compile(r"(?:has|with|without|no)[_-]\S*")
# Whether an element can be part of the article: never, only as a wrapper of it, or like any other.
_NEVER, _READERS, _NAMED, _FORM, _ORDINARY = range(5)
# A form wraps the article if it holds more than this share of the page's text outside links.
_FORM_SHARE = 0.5
# Elements that a start tag ends, when they are still open.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "blockquote", "aside", "nav"}

_TAG_START = re.compile(r"</?[a-zA-Z]")
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
_ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")


class _Element:
    __slots__ = (
        "tag", "parent", "parts", "kind", "skip", "chars", "tags", "link_chars", "link_tags", "density", "plain", "marks",
        "readable", "wrapper",
    )

    def __init__(self, tag: str, parent: _Element | None, kind: int = _ORDINARY):
        self.tag, self.parent, self.kind, self.skip = tag, parent, kind, False
        self.parts: list[_Element | str] = []
        self.plain = self.marks = self.readable = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.wrapper: _Element | None = None


def _marks_no_article(name: str) -> bool:
    """Whether one class or id names a part of the page beside the article."""
    if _HAS_OR_LACKS.match(name):
        return False
    words = [w for w in re.split("[_-]+", name) if w and not w.isdigit()]
    if any(map(_CLEAR_NAMES.fullmatch, words)):
        return not any(_HAS_OR_LACKS.match(name, at.end()) for at in re.finditer("[_-]+", name))
    return any(w in _VAGUE_NAMES for w in words) and all(w in _VAGUE_NAMES or w in _LAYOUT_WORDS for w in words)


def _kind(tag: str, attributes: str, parent: _Element) -> int:
    """What an element's tag and attributes say about its place in the article."""
    if tag in _NOT_ARTICLE or (tag == "header" and not _within_article(parent)):
        return _NEVER
    named: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(attributes) if attributes else ():
        named.setdefault(m[1].lower(), (m[2] or m[3] or m[4] or "").lower())
    if tag != "main" and tag != "article" and ("hidden" in named or named.get("role") in _NOT_ARTICLE_ROLES):
        return _NEVER
    names = [n for key in ("class", "id") for n in named.get(key, "").split() if _marks_no_article(n)]
    if tag == "main" or not names:
        return _FORM if tag == "form" else _ORDINARY
    return _READERS if any(map(_READERS_NAMES.search, names)) else _NAMED


def _within_article(node: _Element | None) -> bool:
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    return node is not None


def _parse(html: str) -> list[_Element]:
    """The elements of a page in page order, the root first; elements left open end with their parent."""
    root = _Element("body", None)
    nodes, node, at, last_end = [root], root, 0, html.rfind(">")
    open_: Counter = Counter()

    def leave(element: _Element) -> _Element:
        """End an element with all that is open below it."""
        below = node
        while below is not element.parent:
            open_[below.tag] -= 1
            below = below.parent
        return below

    while at < len(html):
        tag_at = html.find("<", at)
        if tag_at < 0:
            tag_at = len(html)
        if tag_at > at:
            node.parts.append(unescape(html[at:tag_at]))
        if tag_at == len(html):
            break
        if html.startswith("<!--", tag_at):
            end = html.find("-->", tag_at + 4)
            at = len(html) if end < 0 else end + 3
            continue
        if html.startswith(("<!", "<?"), tag_at):
            end = html.find(">", tag_at)
            at = len(html) if end < 0 else end + 1
            continue
        if not _TAG_START.match(html, tag_at):
            node.parts.append("<")
            at = tag_at + 1
            continue
        if tag_at > last_end:
            break  # the page ends within a tag
        m = _TAG.match(html, tag_at)
        if not m:  # a quote is left open
            at = html.find(">", tag_at) + 1
            continue
        at, tag = m.end(), m[2].lower()
        if m[1]:
            opened = node if open_[tag] else None
            while opened is not None and opened.tag != tag:
                opened = None if tag in _INLINE and opened.tag not in _INLINE else opened.parent
            if opened is not None:
                node = leave(opened)
            continue
        if tag in _RAW:
            if tag == "svg" and m[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = len(html) if end is None and tag in ("script", "style") else at if end is None else end.end()
            continue
        if tag in ("html", "body"):
            continue
        closes = _CLOSES.get(tag, set() if tag in _INLINE else {"p"})
        opened = node if any(open_[c] for c in closes) else None
        while opened is not None and opened.tag not in closes:
            opened = None if opened.tag in _SCOPES else opened.parent
        if opened is not None:
            node = leave(opened)
        new = _Element(tag, node, _kind(tag, m[3], node))
        node.parts.append(new)
        nodes.append(new)
        if tag not in _VOID and not m[3].endswith("/"):
            node = new
            open_[tag] += 1
    return nodes


def _leave_out(nodes: list[_Element]) -> None:
    """Skip the elements that are no part of the article, with all below them, but none that wraps it."""
    for n in reversed(nodes):
        if n.kind == _NEVER:
            continue
        n.chars = sum(len("".join(p.split())) for p in n.parts if isinstance(p, str))
        if n.tag not in _HEADINGS and n.tag != "a":
            n.readable += n.chars
        up = n.parent
        if up is None:
            continue
        up.plain += 0 if n.tag == "a" else n.plain + n.chars
        ordinary = n.kind in (_ORDINARY, _FORM)
        up.readable += n.readable if ordinary and n.tag not in _HEADINGS and n.tag != "a" else 0
        # Readers' comments are often articles of their own, which don't mark where the page's article is.
        if n.kind != _READERS:
            up.marks += 1 if ordinary and n.tag in ("article", "main") else n.marks
        up.wrapper = max(up.wrapper, n.wrapper if ordinary else n, key=_as_wrapper)
    body = nodes[0]
    wrappers, top = set(), body
    while top.wrapper is not None and not top.readable and not body.marks:
        top = top.wrapper
        wrappers.add(id(top))
    text = body.plain + body.chars
    for n in nodes[1:]:
        wraps = (
            n.kind == _ORDINARY
            or id(n) in wrappers
            or n.kind == _FORM and n.plain + n.chars > _FORM_SHARE * text
            or n.kind != _READERS and n.marks == body.marks > 0
        )
        n.skip = n.parent.skip or n.kind == _NEVER or not wraps


def _as_wrapper(element: _Element | None) -> tuple:
    """Of the named elements of a page without other text, the longest wraps the article; readers' comments do so last."""
    return (-1, 0) if element is None else (element.kind, element.plain + element.chars)


def _measure(nodes: list[_Element]) -> None:
    """Fill in the characters, tags and density of all elements, children before parents."""
    for n in reversed(nodes):
        if n.skip:
            continue
        if n.tag == "a":
            n.link_chars, n.link_tags = n.chars, n.tags + 1
        if n.parent is not None:
            n.parent.chars += n.chars
            n.parent.tags += n.tags + 1
            n.parent.link_chars += n.link_chars
            n.parent.link_tags += n.link_tags
    body = nodes[0]
    for n in nodes:
        if n.chars and not n.skip:
            tags, links, link_tags = max(n.tags, 1), max(n.link_chars, 1), max(n.link_tags, 1)
            plain = max(n.chars - n.link_chars, 1)
            base = math.log(n.chars / plain * n.link_chars + body.link_chars / body.chars * n.chars + math.e)
            n.density = n.chars / tags * max(math.log(n.chars / links * tags / link_tags), 0.0) / math.log(max(base, 1) + 1)


def _keep_article(nodes: list[_Element]) -> None:
    """Take out of the tree what stands beside the article."""
    sums = {id(n): 0.0 for n in nodes}
    for n in nodes[1:]:
        sums[id(n.parent)] += n.density
    path = [max((n for n in nodes if not n.skip), key=lambda n: sums[id(n)])]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    whole = next((i for i, n in enumerate(path) if n.tag == "article"), 0)
    for node, below in zip(path[whole + 1 :], path[whole:]):
        parts: list[_Element | str] = []
        for inline, run in groupby(node.parts, lambda p: isinstance(p, str) or p.tag in _INLINE):
            run = list(run)
            if not inline:
                parts += _texts(run, below, threshold)
            elif any(p is below for p in run) or _is_plain(run):
                parts += run
            else:
                parts.append(" ")
        node.parts = parts


def _texts(run: list[_Element], below: _Element, threshold: float) -> list[_Element]:
    """The elements of a run that hold text of the article; lists, tables and captions do if they stand next to such text."""
    run = [p for p in run if p is below or not p.skip and p.chars]
    kept = [p is below or _is_text(p, threshold) for p in run]
    for order in (range(1, len(run)), range(len(run) - 2, -1, -1)):
        for i in order:
            beside = kept[i - 1 if order.step > 0 else i + 1]
            kept[i] |= beside and run[i].tag in _LISTS and 2 * run[i].link_chars < run[i].chars
    return [p for p, keep in zip(run, kept) if keep]


def _is_text(element: _Element, threshold: float) -> bool:
    article = element.tag == "article" and element.kind == _ORDINARY and 2 * element.link_chars < element.chars
    return element.density >= threshold or element.tag in _TEXT_TAGS or article


def _is_plain(run: list[_Element | str]) -> bool:
    """Whether text between block elements is mostly outside links."""
    links = sum(p.link_chars for p in run if isinstance(p, _Element) and not p.skip)
    chars = sum(len("".join(p.split())) if isinstance(p, str) else p.chars * (not p.skip) for p in run)
    return chars > 2 * links


_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_TAGS = _HEADINGS | {"p", "blockquote", "pre"}
_LISTS = {"ul", "ol", "dl", "table", "figure", "figcaption", "details"}


def _blocks(node: _Element, blocks: list[list[str]]) -> None:
    """Add the text below an element to ``blocks``, a new one at each border of a block element."""
    open_ = [(node, iter(node.parts))]
    blocks.append([])
    while open_:
        node, parts = open_[-1]
        part = next(parts, None)
        if part is None:
            open_.pop()
            if node.tag not in _INLINE:
                blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.skip:
            if part.tag not in _INLINE:
                blocks.append([])
            open_.append((part, iter(part.parts)))


def main_text(html: str | None) -> str:
    """The article of a page: white space within a block as one space, blocks joined by an empty line."""
    if not html:
        return ""
    nodes = _parse(html)
    _leave_out(nodes)
    _measure(nodes)
    _keep_article(nodes)
    blocks: list[list[str]] = []
    _blocks(nodes[0], blocks)
    texts = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without the column ``html`` and with ``text`` and its length ``n_chars``.

    One row per row of ``pages``. A null or empty page has an empty text, and
    so has one without an article. Columns called ``text`` or ``n_chars`` are
    replaced.
    """

    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    text = F.pandas_udf(extract, StringType())(html)
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    return pages.select(*kept, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the ``pages`` table: ``page_id, url, text, n_chars``."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
