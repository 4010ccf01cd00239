"""Extract one HTML table by id, with the standard library's parser.

Runs inside Spark tasks (``mapInPandas``); it is a small per-page helper, not a
general HTML library. Cell text is the text of the cell and everything nested
in it (links, marks), with character references decoded and outer white
space removed. Header cells (``th``) and data cells (``td``) both count.
"""

from __future__ import annotations

from html.parser import HTMLParser


class _TableParser(HTMLParser):
    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.depth = 0          # nesting depth of tables inside the target
        self.found = False
        self.section = None     # 'thead', 'tbody', 'tfoot' or None
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.header: list[str] | None = None
        self.rows: list[list[str]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif not self.found and dict(attrs).get("id") == self.table_id:
                self.found = True
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self.section = tag
        elif tag == "tr":
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
            return
        if self.depth != 1:
            return
        if tag in ("td", "th") and self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
            self.cell = None
        elif tag == "tr" and self.row is not None:
            if self.header is None and (self.section == "thead" or self.section is None):
                self.header = self.row
            elif self.row:
                self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell.append(data)


def extract_table(html: str, table_id: str) -> tuple[list[str], list[list[str]]]:
    """(header cells, body rows) of the first table with ``id == table_id``.

    Raises ``ValueError`` when the page has no such table.
    """
    parser = _TableParser(table_id)
    parser.feed(html)
    parser.close()
    if not parser.found or parser.header is None:
        raise ValueError(f"no table with id {table_id!r}")
    return parser.header, parser.rows
