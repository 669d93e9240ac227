"""HTML helpers that need a real markup parser.

These run in Python on executors, Arrow-batched, with the standard library's
lenient ``html.parser``; Spark has no built-in HTML entity decoder or tree
builder.  They are small per-row helpers: all grouping, filtering and joining
around them stays in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content; a start tag closes them at once.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen",
    "link", "meta", "param", "source", "track", "wbr",
])


class _TextCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []

    def handle_data(self, data):
        self.parts.append(data)

    def unknown_decl(self, data):
        if data.startswith("CDATA["):
            self.parts.append(data[6:])


def strip_markup_text(s: str | None) -> str | None:
    """Text of an HTML fragment: tags removed, entities decoded, nothing added."""
    if s is None:
        return None
    p = _TextCollector()
    p.feed(s)
    p.close()
    return "".join(p.parts)


@F.pandas_udf(T.StringType())
def strip_markup(s: pd.Series) -> pd.Series:
    """Arrow-batched :func:`strip_markup_text` over a string column."""
    return s.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else strip_markup_text(v))


def _join(base: str, href: str) -> str | None:
    try:
        return urljoin(base, href)
    except ValueError:  # such as an unclosed bracket in the host
        return None


def resolve_href(base: str | None, href: str | None) -> str | None:
    """Absolute link for ``href`` on page ``base``.

    An ``http...`` href stays as is, an empty one is the page itself, and one
    that is no valid URL gives null, like a null one.
    """
    if href is None or href.startswith("http") or base is None:
        return href
    return _join(base, href)


def resolve_href_from_root(base: str | None, href: str | None) -> str | None:
    """Like :func:`resolve_href`, but relative paths resolve from the site root."""
    if href is None or href.startswith("http") or base is None:
        return href
    if href and not href.startswith(("/", "#", "?")) and "://" not in href:
        href = "/" + href
    return _join(base, href)


@F.pandas_udf(T.StringType())
def resolve_link(base: pd.Series, href: pd.Series) -> pd.Series:
    """Arrow-batched :func:`resolve_href` over (base, href) columns."""
    return pd.Series([resolve_href(b, h) for b, h in zip(base, href)], dtype=object)


class _HeadingCollector(HTMLParser):
    """Collect headings in document order with their text and link.

    Tree rules follow a lenient HTML parser: void elements close at once, an
    end tag closes back to the latest open element of that name, and a stray
    end tag is ignored.  A heading's text is its text nodes, each trimmed,
    joined with nothing.  Its href is that of the first ``a`` inside it, or,
    with none inside, of the nearest enclosing ``a``.
    """

    def __init__(self, levels, limit):
        super().__init__(convert_charrefs=True)
        self.levels = levels
        self.limit = limit
        self.stack: list[list] = []   # [tag, attrs, heading_record or None]
        self.headings: list[dict] = []
        self.open_headings: list[dict] = []

    def end_text_node(self):
        """The parser may deliver one text node in several pieces; a tag ends it."""
        for h in self.open_headings:
            h["text"] += "".join(h["parts"]).strip()
            h["parts"] = []

    def handle_starttag(self, tag, attrs):
        self.end_text_node()
        attrs = dict(attrs)
        if tag == "a":
            for h in self.open_headings:
                if not h["inner_seen"]:
                    h["inner_seen"] = True
                    h["inner_href"] = attrs.get("href")
        rec = None
        if tag in self.levels:
            enclosing = None
            for t, a, _ in reversed(self.stack):
                if t == "a":
                    enclosing = a.get("href")
                    break
            rec = {"text": "", "parts": [], "inner_seen": False, "inner_href": None,
                   "enclosing": enclosing, "has_enclosing": any(t == "a" for t, _, _ in self.stack)}
            if len(self.headings) < self.limit:
                self.headings.append(rec)
            self.open_headings.append(rec)
        if tag in VOID_ELEMENTS:
            if rec is not None:
                self.open_headings.remove(rec)
            return
        self.stack.append([tag, attrs, rec])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.end_text_node()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for _, _, rec in self.stack[i:]:
                    if rec is not None and rec in self.open_headings:
                        self.open_headings.remove(rec)
                del self.stack[i:]
                return

    def handle_data(self, data):
        for h in self.open_headings:
            h["parts"].append(data)

    def unknown_decl(self, data):
        if data.startswith("CDATA["):
            self.handle_data(data[6:])


def extract_headings(html: str | None, levels=("h1", "h2", "h3"), limit: int = 100) -> list[tuple[int, str, str | None]]:
    """(position, text, href) of the first ``limit`` headings of a page."""
    if not html:
        return []
    p = _HeadingCollector(frozenset(levels), limit)
    p.feed(html)
    p.close()
    p.end_text_node()
    out = []
    for pos, h in enumerate(p.headings):
        href = h["inner_href"] if h["inner_seen"] else h["enclosing"]
        out.append((pos, h["text"], href))
    return out
