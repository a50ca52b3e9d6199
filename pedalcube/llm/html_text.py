"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Comments, declarations and tags.  One that never ends takes the rest of the page, as in browsers, so no text is read twice.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z].*\Z", re.S)
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript iframe template".split())
UNSEEN = set("head script style title template noscript iframe object svg datalist".split())
#: Blocks with an empty line around them, and other blocks.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote".split())
BLOCKS = SPACED | set(
    "address article aside body center dd details div dt fieldset figcaption figure footer form header hr html legend li main nav "
    "section summary td th tr tbody thead tfoot caption".split()
)
#: What a start tag ends, up to the nearest of the elements that may hold both.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "caption"}, {"table"})),
}
#: What a head may hold; anything else ends it.
METADATA = set("base basefont bgsound link meta noscript script style template title".split())
#: End tags of table parts reach up to the table around them, others only up to the cell.
TABLE_PARTS = set("table caption tbody thead tfoot tr td th".split())
CELLS = set("table caption td th".split())
DEEPEST = 200


class _Element:
    """An open element: its content so far, as inline text and finished blocks (text, spaced)."""

    def __init__(self, tag: str, unseen: bool, exact: bool):
        self.tag, self.unseen, self.exact = tag, unseen, exact
        self.parts: list[str | tuple[str, bool]] = []
        self.rows: list[list[str]] = []
        self.items = 0

    def text(self) -> str:
        """The content with blocks on lines of their own."""
        out, gap, line = [], 0, []

        def end_line() -> None:
            nonlocal gap
            text = "".join(line)
            text = text.strip("\n") if self.exact else re.sub(r" *\n *", "\n", SPACES.sub(lambda m: "\n" if "\v" in m[0] else " ", text).replace("\v", "\n")).strip(" \n")
            line.clear()
            if text:
                out.append("\n" * (gap if out else 0) + text)
                gap = 1

        for part in self.parts:
            if isinstance(part, str):
                line.append(part)
                continue
            end_line()
            text, spaced = part
            if text:
                gap = 2 if spaced else max(gap, 1)
                out.append("\n" * (gap if out else 0) + text)
                gap = 2 if spaced else 1
        end_line()
        return "".join(out)


def _aligned(rows: list[list[str]]) -> str:
    """Table rows as lines, with each column as wide as its widest cell."""
    cells = [[cell.replace("\n", " ") for cell in row] for row in rows]
    widths = [max(len(row[i]) for row in cells if i < len(row)) for i in range(max(map(len, cells)))]
    return "\n".join(" | ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in cells)


def _close(stack: list[_Element]) -> None:
    """End the innermost element and hand its content to the one around it."""
    done = stack.pop()
    if done.unseen:
        return
    around, table = stack[-1], None
    if done.tag in ("td", "th", "tr"):
        table = next((e for e in reversed(stack) if e.tag == "table"), None)
    if done.tag in ("td", "th") and table:
        row = next(e for e in reversed(stack) if e.tag in ("tr", "table"))
        (row.rows[-1] if row.rows else row.rows.append([]) or row.rows[-1]).append(done.text())
    elif done.tag == "tr" and done.rows:
        table.rows.append(done.rows[0])
        table.parts.append((done.text(), False))
    elif done.tag == "table" and done.rows:
        done.parts.append((_aligned(done.rows), False))
        around.parts.append((done.text(), True))
    elif done.tag == "li":
        around.items += 1
        mark = f"{around.items}. " if around.tag == "ol" else "- "
        around.parts.append((mark + done.text().replace("\n", "\n" + " " * len(mark)), False))
    elif done.tag in BLOCKS:
        around.parts.append((done.text(), done.tag in SPACED and not (done.tag in ("ul", "ol") and around.tag == "li")))
    else:
        around.parts += done.parts


def _end(stack: list[_Element], tag: str) -> None:
    """End the innermost element of this name, unless it lies outside the cell or table."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            while len(stack) > depth:
                _close(stack)
            return
        if stack[depth].tag in CELLS and (tag not in TABLE_PARTS or stack[depth].tag == "table"):
            return


def visible_text(page: str | None) -> str:
    """The text that a page shows, block by block.

    End tags that HTML lets authors leave out are implied, and those that would end
    an element around the current table cell are ignored.  Scripts, styles, the
    head and hidden elements are not shown.  Paragraphs, headings, lists and
    tables stand between empty lines; list items have their mark, table cells
    are aligned in columns.  Text between the cells comes before the table, and
    cells without a table are blocks.  Elements over 200 deep lie flat in the one that
    holds them.  Null gives an empty text.
    """
    page = page or ""
    stack, flat, at = [_Element("", False, False)], Counter(), 0
    while at < len(page):
        found = TOKEN.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if stack[-1].tag == "head" and text.strip():
            _close(stack)
        if text and not stack[-1].unseen:
            text = html.unescape(text)
            stack[-1].parts.append(text)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if flat[tag]:
                flat[tag] -= 1
            else:
                _end(stack, tag)
            continue
        if stack[-1].tag == "head" and tag not in METADATA:
            _close(stack)
        if tag == "br":
            stack[-1].parts.append("\n" if stack[-1].exact else "\v")
        if tag in VOID:
            if tag == "hr":
                stack[-1].parts.append(("", True))
            continue
        ends, within = IMPLIED_END.get(tag, ({"p"}, {"td", "th", "li", "table"}) if tag in BLOCKS else (set(), set()))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in within:
                break
            if stack[depth].tag in ends:
                while len(stack) > depth:
                    _close(stack)
        unseen = stack[-1].unseen or tag in UNSEEN or bool(found[3] and (HIDDEN.search(re.sub(r"\"[^\"]*\"|'[^']*'", "", found[3])) or UNSEEN_STYLE.search(found[3])))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if not unseen:
                stack[-1].parts.append(html.unescape(page[at : end.start() if end else len(page)]))
            at = end.end() if end else len(page)
        elif len(stack) > DEEPEST:
            flat[tag] += 1
        else:
            stack.append(_Element(tag, unseen, stack[-1].exact or tag == "pre"))
    while len(stack) > 1:
        _close(stack)
    return stack[0].text()


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and visible text of every row of ``pages``."""

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[visible_text(page) for page in batch.pop("html")])

    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    return pages.select("page_id", "url", "html").mapInPandas(rendered, schema)
