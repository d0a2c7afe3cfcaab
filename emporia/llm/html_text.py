"""The visible text of web pages, laid out as a text browser would.

Markup is read into a tree of open elements; tags that authors may leave out
are closed where HTML implies it. Blocks start new lines, paragraphs and
headings stand apart, list items get their marks, and table cells line up.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\s*(?:!\s*important\s*)?(?:;|$)", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
_INTEGER = re.compile(r"\s*(-?\d+)")
_BLANK = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# Elements whose content is text up to their end tag, and those that show nothing.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
INVISIBLE = {"head", "script", "style", "title", "template", "noscript", "datalist", "iframe",
             "noembed", "noframes", "object", "audio", "video", "canvas", "defs", "desc", "metadata",
             "symbol"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre",
         "figure", "fieldset", "hr"}
BLOCKS = APART | {"address", "article", "aside", "body", "caption", "center", "dd", "details",
                  "dialog", "dir", "div", "dt", "figcaption", "footer", "form", "header", "hgroup",
                  "html", "legend", "li", "main", "menu", "nav", "option", "search", "section",
                  "summary", "text", "tr"}
_ROWS = {"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}
# A start tag ends the named open elements, unless one of the others lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}), "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}), "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}), "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    "thead": (_ROWS, {"table"}), "tbody": (_ROWS, {"table"}), "tfoot": (_ROWS, {"table"}),
    "body": ({"head"}, set()),
}
_ENDS_P = BLOCKS - {"text", "tr", "option", "caption", "legend", "body", "html"}
_SCOPE = {"table", "td", "th", "caption", "button"}
# End tags look for their element no further out than these; all others stop at _SCOPE.
_END_SCOPE = dict.fromkeys(_ROWS, {"table"}) | {"table": set(), "li": _SCOPE | {"ul", "ol", "menu"}}

# Lists and tables nested more deeply are no longer indented or aligned, only broken into lines:
# otherwise a page's text could grow with the square of its depth.
_WIDEST_INDENT = 40
_DEEPEST_TABLE = 20


def _attributes(text: str) -> dict[str, str]:
    """Names and values of a start tag's attributes; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _walk(html: str) -> Iterator[tuple[str, str, str]]:
    """The tree in document order: (start, tag, attributes), (text, "", text), (end, tag, "")."""
    open_: list[str] = []
    places: dict[str, list[int]] = {}  # where in open_ the elements of each name are
    at = 0

    def pop() -> tuple[str, str, str]:
        places[open_[-1]].pop()
        return "end", open_.pop(), ""

    def close(names: set[str], stop: set[str], innermost: bool = False) -> Iterator[tuple[str, str, str]]:
        """End one of the named elements inside ``stop``, the outermost if not told otherwise,
        with all it holds."""
        edge = max((places[name][-1] for name in stop if places.get(name)), default=0)
        found = [places[name][-1 if innermost else bisect_left(places[name], edge)]
                 for name in names if places.get(name) and places[name][-1] >= edge]
        if found:
            last = max(found) if innermost else min(found)
            while len(open_) > last:
                yield pop()

    while at < len(html):
        token = _TOKEN.search(html, at)
        if not token:
            yield "text", "", html[at:]
            break
        if token.start() > at:
            yield "text", "", html[at:token.start()]
        at = token.end()
        slash, tag, attributes = token.group(1, 2, 3) if token[2] else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            if places.get(tag):
                yield from close({tag}, _END_SCOPE.get(tag, _SCOPE), innermost=True)
            continue
        if tag in _ENDS_P:
            yield from close({"p"}, _SCOPE)
        if tag in IMPLIED_END:
            yield from close(*IMPLIED_END[tag])
        yield "start", tag, attributes
        if tag in VOID:
            yield "end", tag, ""
        elif tag in RAW:
            stop = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            yield "text", "", html[at:stop.start() if stop else len(html)]
            at = stop.end() if stop else len(html)
            yield "end", tag, ""
        else:
            places.setdefault(tag, []).append(len(open_))
            open_.append(tag)
    while open_:
        yield pop()


class _Column:
    """Lines of text under each other: the page, or one table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = False  # a blank line is due before the next text
        self.mark = ""  # a list mark waiting for its text
        self.indents: list[int] = []
        self.indent = 0  # their sum

    def add(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self._put(first)
            for line in rest:
                self._end()
                self._put(line)
            return
        text = _BLANK.sub(" ", text)
        if not self.line.strip() or self.line.endswith(" "):
            text = text.removeprefix(" ")
        self._put(text)

    def _put(self, text: str) -> None:
        if not text:
            return
        if not self.line:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.line = self.mark.rjust(min(self.indent, max(_WIDEST_INDENT, len(self.mark))))
            self.mark = ""
        self.line += text

    def _end(self) -> None:
        self.lines.append(self.line.rstrip())
        self.line = ""

    def start_item(self, mark: str) -> None:
        self.mark = mark
        self.indents.append(len(mark))
        self.indent += len(mark)

    def end_item(self) -> None:
        self.indent -= self.indents.pop()
        self.mark = ""

    def new_line(self, apart: bool = False) -> None:
        if self.line:
            self._end()
        self.gap |= apart

    def put_lines(self, lines: list[str]) -> None:
        for line in lines:
            self._put(line or " ")
            self._end()

    def text(self) -> list[str]:
        self.new_line()
        return self.lines


def _aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Table rows as lines, each column as wide as its widest cell."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for lines, span in row:
            if span == 1:
                widths[at] = max([widths.get(at, 0), *map(len, lines)])
            at += span
    out = []
    for row in rows:
        for k in range(max((len(lines) for lines, _ in row), default=0)):
            line, at, edge = "", 0, 0
            for lines, span in row:
                line = line.ljust(edge) + (lines[k] if k < len(lines) else "")
                edge += sum(widths.get(i, 0) + 2 for i in range(at, at + min(span, 1000)))
                at += span
            out.append(line.rstrip())
    return out


def visible_text(html: str | None) -> str:
    """All text of a page that a reader would see; "" for a null or empty page.

    Time and text grow with the page, however deep its elements lie in each other.
    """
    page = _Column()
    columns, tables, lists = [page], [], []
    hidden = as_is = flat = 0
    unseen = False  # laid out, but its text can't be seen
    shown: list[tuple[bool, bool, bool]] = []  # per open element: hides, keeps spaces, unseen around it
    for kind, tag, value in _walk(html or ""):
        out = columns[-1]
        if kind == "text":
            if not hidden and not unseen:
                out.add(unescape(value), as_is > 0)
            continue
        if kind == "start":
            attributes = _attributes(value) if value else {}
            style = attributes.get("style", "")
            hides = tag in INVISIBLE or "hidden" in attributes or bool(_NOT_DISPLAYED.search(style))
            shown.append((hides, tag in ("pre", "textarea", "xmp"), unseen))
            hidden, as_is = hidden + hides, as_is + shown[-1][1]
            for wanted in _VISIBILITY.findall(style):
                unseen = wanted.lower() != "visible"
        if not hidden:
            if tag == "br" and kind == "start" and not unseen:
                out.put_lines([""]) if not out.line else out.new_line()
            elif flat or tag == "table" and kind == "start" and len(tables) == _DEEPEST_TABLE:
                if tag == "table":
                    flat += 1 if kind == "start" else -1
                if tag in BLOCKS or tag in _ROWS:
                    out.new_line()
            elif tag == "table" and kind == "start":
                out.new_line(apart=True)
                tables.append((len(columns), []))
            elif tag == "table":
                depth, rows = tables.pop()
                del columns[depth:]
                lines = _aligned(rows)
                columns[-1].put_lines(lines if any(lines) or not unseen else [])
                columns[-1].new_line(apart=True)
            elif tables and tag == "tr" and kind == "start":
                tables[-1][1].append([])
            elif tables and tag in ("td", "th") and kind == "start":
                if not tables[-1][1]:
                    tables[-1][1].append([])
                columns.append(_Column())
                span = _INTEGER.match(attributes.get("colspan", ""))
                tables[-1][1][-1].append((columns[-1].lines, max(1, int(span[1][:4])) if span else 1))
            elif tables and tag in ("td", "th") and len(columns) > tables[-1][0]:
                columns.pop().text()
            elif tag in BLOCKS and not (tables and tag == "tr"):
                nested = tag in ("ul", "ol") and len(lists) > (kind == "end")
                out.new_line(apart=tag in APART and not nested)
                if tag in ("ul", "ol"):
                    if kind == "start":
                        start = _INTEGER.match(attributes.get("start", ""))
                        lists.append([tag, int(start[1]) if start else 1])
                    elif lists:
                        lists.pop()
                elif tag == "li" and kind == "start":
                    mark = "- "
                    if lists and lists[-1][0] == "ol":
                        mark = f"{lists[-1][1]}. "
                        lists[-1][1] += 1
                    out.start_item(mark)
                elif tag == "li" and out.indents:
                    out.end_item()
        if kind == "end":
            hides, keeps, unseen = shown.pop()
            hidden, as_is = hidden - hides, as_is - keeps
    return "\n".join(page.text())


def page_text(html: Column) -> Column:
    """The visible text of an HTML column."""
    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(p.as_py()) for p in pages], pa.string())
    return texts(html)
