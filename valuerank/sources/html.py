"""Reading stat tables out of one HTML page (a per-page helper run inside tasks).

A scanner keeps only tables: sections (``thead``, ``tbody``, ``tfoot``), rows
with their classes, and cells with their attributes, descendant text (that of
tables inside them too) and whether they hold a link. Markup inside HTML comments is never parsed, so a commented-out
copy of a table does not count. Cells and rows that are never closed end at
the next cell, row or section. Entities are decoded in text and attributes.

Two readers sit on top:

* :func:`attribute_rows` reads cells by their ``data-stat`` attribute from
  the first ``tbody`` of the first table with a given id.
* :func:`header_rows` names columns from the last header row, expands
  ``colspan`` and ``rowspan``, and reads every body row, then footer rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from html import unescape

# Columns that a cell may always span, as in the HTML standard; a table with more cells allows as many.
MAX_COLSPAN = 1000

_SECTIONS = ("thead", "tbody", "tfoot")


class Cell:
    __slots__ = ("tag", "_attrs", "_raw", "parts", "has_link")

    def __init__(self, tag: str, attrs: dict[str, str] | None = None, raw: str = ""):
        self.tag = tag
        self._attrs = attrs
        self._raw = raw
        self.parts: list[str] = []
        self.has_link = False

    @property
    def attrs(self) -> dict[str, str]:
        if self._attrs is None:
            self._attrs = _attrs(self._raw) if self._raw.strip() else {}
        return self._attrs

    @property
    def text(self) -> str:
        return "".join(self.parts).strip()

    @property
    def may_span(self) -> bool:
        """False when the cell certainly has no ``colspan`` or ``rowspan``."""
        if self._attrs is None:
            return "span" in self._raw.lower()
        return "colspan" in self._attrs or "rowspan" in self._attrs

    def span(self, name: str) -> int:
        if self._attrs is None and "span" not in self._raw.lower():
            return 1
        try:
            value = int(self.attrs.get(name, "1"))
        except ValueError:
            return 1
        return max(value, 1)


class Row:
    """A row and its cells. The cells of a plain row (see ``_PLAIN_ROW``) are built when they are asked for."""

    __slots__ = ("classes", "_cells", "_plain")

    def __init__(self, classes: list[str]):
        self.classes = classes
        self._cells: list[Cell] = []
        self._plain: list[tuple[str, str, str]] | None = None

    @property
    def cells(self) -> list[Cell]:
        if self._plain is not None:
            self._cells = [_plain_cell(*c) for c in self._plain]
            self._plain = None
        return self._cells

    @property
    def width(self) -> int:
        return len(self._cells if self._plain is None else self._plain)

    def plain_texts(self, columns: list[int] | None = None) -> list[str] | dict[int, str] | None:
        """The texts of a plain row whose cells cover one column each, or those of ``columns`` by number; None for other rows."""
        plain = self._plain
        if plain is None or any("span" in raw.lower() for _, raw, _ in plain if raw):
            return None
        if columns is not None:
            return {i: _plain_text(plain[i][2]) for i in columns if i < len(plain)}
        return [_plain_text(content) for _, _, content in plain]

    def data_cells(self, attr: str, values: frozenset[str]) -> dict[str, Cell]:
        """The first ``td`` for each of ``values`` of the attribute ``attr``; other cells of a plain row are not built."""
        found: dict[str, Cell] = {}
        if self._plain is None:
            for c in self._cells:
                if c.tag == "td" and (value := c.attrs.get(attr)) in values:
                    found.setdefault(value, c)
            return found
        for tag, raw, content in self._plain:
            if tag == "td" and (value := _attrs(raw).get(attr)) in values and value not in found:
                found[value] = _plain_cell(tag, raw, content)
        return found


class Section:
    __slots__ = ("kind", "rows", "implicit")

    def __init__(self, kind: str, implicit: bool = False):
        self.kind = kind
        self.rows: list[Row] = []
        self.implicit = implicit


class Table:
    __slots__ = ("attrs", "sections", "section", "row", "cell")

    def __init__(self, attrs: dict[str, str]):
        self.attrs = attrs
        self.sections: list[Section] = []
        self.section: Section | None = None
        self.row: Row | None = None
        self.cell: Cell | None = None

    @property
    def id(self) -> str | None:
        return self.attrs.get("id")

    def close_cell(self) -> None:
        self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        self.row = None

    def close_section(self) -> None:
        self.close_row()
        self.section = None

    def open_section(self, kind: str, implicit: bool = False) -> Section:
        self.close_section()
        self.section = Section(kind, implicit)
        self.sections.append(self.section)
        return self.section

    def open_row(self, classes: list[str]) -> Row:
        self.close_row()
        if self.section is None:
            self.open_section("tbody", implicit=True)
        self.row = Row(classes)
        self.section.rows.append(self.row)
        return self.row

    def open_cell(self, tag: str, attrs: dict[str, str] | None = None, raw: str = "") -> Cell:
        self.close_cell()
        if self.row is None:
            self.open_row([])
        self.cell = Cell(tag, attrs, raw)
        self.row.cells.append(self.cell)
        return self.cell


# One pass of a compiled pattern finds comments, raw-text elements, other
# declarations and tags; the text between them is cell text. Quoted
# attribute values may contain ``>``.
_QUOTED_ATTRS = r"""[^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*"""
_TOKEN = re.compile(
    r"<(?:"
    r"!--.*?(?:-->|\Z)"
    r"|(script|style|textarea|title)\b" + _QUOTED_ATTRS + r">.*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*>"
    r"|(/?)([A-Za-z][^\s/>]*)(" + _QUOTED_ATTRS + r")>)",
    re.DOTALL | re.IGNORECASE)
# The rest of a row, after its start tag, that holds nothing but cells of text, links
# and emphasis, closed or ended by the next cell. Such rows make up nearly all of a stat
# table, and two patterns read them whole; any other row is read tag by tag.
_PLAIN_ATTRS = r"""(?:\s[^<>"']*+(?:"[^"<>]*+"[^<>"']*+)*+)?+"""
_INLINE_TAG = rf"</?(?:a|strong|em){_PLAIN_ATTRS}>"
_PLAIN_CONTENT = rf"[^<]*+(?:{_INLINE_TAG}[^<]*+)*+"
_PLAIN_ROW = re.compile(rf"[^<]*+(?:<td{_PLAIN_ATTRS}>{_PLAIN_CONTENT}(?:</td>[^<]*+)?+|<th{_PLAIN_ATTRS}>{_PLAIN_CONTENT}(?:</th>[^<]*+)?+)*+</tr>")
_PLAIN_CELL = re.compile(rf"<(t[dh])({_PLAIN_ATTRS})>({_PLAIN_CONTENT})")
_PLAIN_TAG = re.compile(_INLINE_TAG)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_TABLE_TAGS = frozenset(("table", "thead", "tbody", "tfoot", "tr", "td", "th", "a"))


@lru_cache(maxsize=1024)
def _attrs(raw: str) -> dict[str, str]:
    """Attributes of a tag, not to be changed: the rows of a table repeat the same tags."""
    out: dict[str, str] = {}
    for m in _ATTR.finditer(raw):
        name = m.group(1).lower()
        if name not in out:
            value = m.group(2) if m.group(2) is not None else (
                m.group(3) if m.group(3) is not None else (m.group(4) or ""))
            out[name] = unescape(value)
    return out


def _plain_text(content: str) -> str:
    if "<" in content:
        content = _PLAIN_TAG.sub("", content)
    return (unescape(content) if "&" in content else content).strip()


def _plain_cell(tag: str, raw: str, content: str) -> Cell:
    cell = Cell(tag, None, raw)
    if content:
        cell.has_link = "<a" in content
        text = _PLAIN_TAG.sub("", content) if cell.has_link or "<" in content else content
        if text:
            cell.parts = [unescape(text)]
    return cell


def _add_text(stack: list[Table], text: str) -> None:
    """Add text to the open cell of the innermost table and to those around it."""
    for table in stack:
        if table.cell is not None:
            table.cell.parts.append(text)


def parse_tables(html: str, keep: Callable[[Table, int], bool] | None = None) -> list[Table]:
    """Every table outside comments, in document order.

    With ``keep`` (given each table and
    its index), only tables it accepts get their sections, rows and cells;
    the others are tracked for nesting alone, and scanning ends when the
    first accepted table closes, so later tables are not listed.
    """
    html = html or ""
    tables: list[Table] = []
    stack: list[Table] = []
    kept: list[bool] = []
    done_after: Table | None = None
    pos = 0
    while (m := _TOKEN.search(html, pos)) is not None:
        raw_tag, slash, tag, raw = m.group(1, 2, 3, 4)
        here = stack[-1] if stack and kept[-1] else None
        if stack and m.start() > pos:
            _add_text(stack, html[pos:m.start()])
        pos = m.end()
        if tag is None:
            if raw_tag is not None:
                # Raw-text element inside a cell: keep its text.
                _add_text(stack, re.sub(r"^<[^>]*>|</[^>]*>$", "", m.group(0)))
            continue
        if tag not in _TABLE_TAGS:
            tag = tag.lower()
            if tag not in _TABLE_TAGS:
                continue
        if slash == "/":
            if not stack:
                continue
            if tag == "table":
                t = stack.pop()
                kept.pop()
                t.close_section()
                if t is done_after:
                    break
            elif here is None:
                continue
            elif tag in _SECTIONS:
                here.close_section()
            elif tag == "tr":
                here.close_row()
            elif tag in ("td", "th"):
                here.close_cell()
            continue
        if tag == "table":
            t = Table(_attrs(raw))
            wanted = keep is None or keep(t, len(tables))
            if keep is not None and wanted and done_after is None:
                done_after = t
            tables.append(t)
            stack.append(t)
            kept.append(wanted)
            continue
        if tag == "a":
            for table in stack:
                if table.cell is not None:
                    table.cell.has_link = True
        if here is None:
            continue
        if tag in _SECTIONS:
            here.open_section(tag)
        elif tag == "tr":
            row = here.open_row(_attrs(raw).get("class", "").split() if "class" in raw.lower() else [])
            if len(stack) == 1 and (plain := _PLAIN_ROW.match(html, pos)):
                row._plain = _PLAIN_CELL.findall(html, pos, plain.end())
                here.close_row()
                pos = plain.end()
        elif tag in ("td", "th"):
            here.open_cell(tag, None, raw)
    else:
        _add_text(stack, html[pos:])
    for t in tables:
        for sec in t.sections:
            for row in sec.rows:
                for cell in row._cells:
                    if cell.parts:
                        cell.parts = [unescape("".join(cell.parts))]
    return tables


def _none(table: Table, index: int) -> bool:
    return False


def table_ids(html: str) -> list[str | None]:
    """The id (or None) of every table outside comments, in document order."""
    return [t.id for t in parse_tables(html, keep=_none)]


# -- attribute reader --------------------------------------------------------------------------

def attribute_rows(html: str, table_id: str, name_stat: str, id_attr: str,
                   stats: dict[str, str]) -> list[dict] | None:
    """Body rows of the first table with ``table_id``; None when there is no such table.

    Per ``tr`` of its first ``tbody``: ``row_no`` (from 1), ``is_thead``, the
    name cell (first ``td`` whose ``data-stat`` is ``name_stat``), whether it
    has a link, its text and its ``id_attr`` attribute (empty when absent),
    and for each output field the text of the first ``td`` with the mapped
    ``data-stat`` (None when absent).
    """
    tables = parse_tables(html, keep=lambda t, i: t.id == table_id)
    table = next((t for t in tables if t.id == table_id), None)
    if table is None:
        return None
    body = next((s for s in table.sections if s.kind == "tbody" and not s.implicit), None)
    if body is None:
        return []
    out = []
    read = frozenset((name_stat, *stats.values()))
    for i, row in enumerate(body.rows, start=1):
        cells = row.data_cells("data-stat", read)
        name = cells.get(name_stat)
        rec = {
            "row_no": i,
            "is_thead": "thead" in row.classes,
            "has_name_cell": name is not None,
            "has_link": bool(name is not None and name.has_link),
            "player": name.text if name is not None else None,
            "player_id": name.attrs.get(id_attr, "") if name is not None else None,
        }
        for field, stat in stats.items():
            cell = cells.get(stat)
            rec[field] = cell.text if cell is not None else None
        out.append(rec)
    return out


# -- header reader -----------------------------------------------------------------------------

def _expand(rows: list[Row], widest: int, columns: list[int] | None = None) -> list[dict[int, str]]:
    """Lay rows out on a grid: colspan fills up to ``widest`` columns, rowspan fills rows below.

    Columns other than ``columns`` may be left out.
    """
    grid: list[dict[int, str]] = []
    carried: dict[int, tuple[str, int]] = {}
    for row in rows:
        if not carried and (texts := row.plain_texts(columns)) is not None:
            grid.append(texts if columns is not None else dict(enumerate(texts)))
            continue
        if not carried and not any(c.may_span for c in row.cells):
            grid.append({i: c.text for i, c in enumerate(row.cells)})
            continue
        line: dict[int, str] = {}
        nxt: dict[int, tuple[str, int]] = {}
        col = 0

        def take_carried(upto: int | None) -> None:
            nonlocal col
            while col in carried and (upto is None or col <= upto):
                text, left = carried[col]
                line[col] = text
                if left > 1:
                    nxt[col] = (text, left - 1)
                col += 1

        for cell in row.cells:
            take_carried(None)
            text = cell.text
            rs = cell.span("rowspan")
            for _ in range(min(cell.span("colspan"), widest)):
                line[col] = text
                if rs > 1:
                    nxt[col] = (text, rs - 1)
                col += 1
        for c in sorted(carried):
            if c not in line:
                text, left = carried[c]
                line[c] = text
                if left > 1:
                    nxt[c] = (text, left - 1)
        carried = nxt
        grid.append(line)
    return grid


def _column_names(header_line: dict[int, str]) -> list[str]:
    """A name for each column; a name that is taken counts on (``.1``, ``.2``) until it is free."""
    width = max(header_line) + 1 if header_line else 0
    names: dict[str, None] = {}
    repeats: dict[str, int] = {}
    for i in range(width):
        name = base = header_line.get(i) or f"Unnamed: {i}"
        while name in names:
            repeats[base] = repeats.get(base, 0) + 1
            name = f"{base}.{repeats[base]}"
        names[name] = None
    return list(names)


def header_rows(html: str, wanted: Callable[[str], object] | None = None) -> tuple[list[str], list[dict]] | None:
    """Columns and body rows of the first table; None when the page has no table.

    Rows come from every ``tbody`` (or rows outside any section), then every
    ``tfoot``, in document order, numbered from 1. Each row maps every column
    name to the text of the cell covering it, or None when blank or missing.
    With no ``thead``, leading rows made only of ``th`` cells are the header.
    With ``wanted``, rows hold only the columns whose names it accepts.
    """
    tables = parse_tables(html, keep=lambda t, i: i == 0)
    if not tables:
        return None
    table = tables[0]
    head_rows = [r for s in table.sections if s.kind == "thead" for r in s.rows]
    bodies = [s for s in table.sections if s.kind == "tbody"]
    feet = [s for s in table.sections if s.kind == "tfoot"]
    body_rows_by_section = [list(s.rows) for s in bodies]
    if not head_rows and body_rows_by_section:
        first = body_rows_by_section[0]
        while first and first[0].cells and all(c.tag == "th" for c in first[0].cells):
            head_rows.append(first.pop(0))
    widest = max(MAX_COLSPAN, sum(r.width for section in table.sections for r in section.rows))
    header_grid = _expand(head_rows, widest)
    names = _column_names(header_grid[-1]) if header_grid else []
    chosen = [(i, name) for i, name in enumerate(names) if wanted is None or wanted(name)]
    out = []
    row_no = 0
    for section_rows in body_rows_by_section + [list(s.rows) for s in feet]:
        for line in _expand(section_rows, widest, [i for i, _ in chosen]):
            row_no += 1
            cells = {name: (line.get(i) or None) for i, name in chosen}
            out.append({"row_no": row_no, "cells": cells})
    return names, out
