"""Read the raw fields of one statistics page.

The fields are defined by element relations (first matching element,
its parent, its next sibling), which single regular expressions cannot
follow. Each page is read to its end in one pass over its markup, which leaves
a light tree: elements keep their attributes as written, and text is a
plain string. This is the only per-page Python in the library; it returns
raw text and leaves number parsing to Spark expressions.

Tree rules, matching lenient HTML parsing: tag and attribute names are
lower case; an end tag closes the nearest open element of its name and is
ignored when none is open; void elements hold nothing; script and style
bodies, comments and declarations are not text.
"""

from __future__ import annotations

import re
from html import unescape

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

_NAME = r"[a-zA-Z][^\s/>\x00]*+"
_ATTRIBUTES = r"""(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# One construct of the markup; the number of the last group tells which.
_MARKUP = re.compile(
    r"((?:<tr>(?:<td>[^<&]*+</td>)++</tr>)++)"  # 1: table rows of plain cells
    r"|<(td|th|li)>([^<&]++)</\2>"  # 3: a plain cell or item, with its text
    rf"|<([sS][cC][rR][iI][pP][tT]|[sS][tT][yY][lL][eE])(?=[\s/>]){_ATTRIBUTES}>(.*?)(?=</(?i:\4)[\s/>]|\Z)"  # 5: hidden text
    rf"|<({_NAME})({_ATTRIBUTES})>"  # 7: a start tag
    rf"|</({_NAME})[^>]*+>"  # 8: an end tag
    r"|<!\[CDATA\[(.*?)\]\]>"  # 9: text as it stands
    r"|<!--(?:(?=-?>)|(.*?)(?:--!?(?=>)|\Z))>?"  # 10: a comment
    r"|<([!?/][^>]*+)>",  # 11: a declaration or another comment
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")


_ROW = re.compile("<tr>(.*?)</tr>", re.S)
_CELL = re.compile("<td>([^<]*+)</td>")


class Element:
    __slots__ = ("tag", "written", "children", "parent", "index")

    def __init__(self, tag, written, parent):
        self.tag = tag
        self.written = written
        self.children = []
        self.parent = parent
        if parent is not None:
            self.index = len(parent.children)
            parent.children.append(self)

    def attribute(self, name: str) -> str | None:
        """The attribute's value, the last one if it is repeated; ``""`` without a value."""
        found = None
        for key, value in _ATTRIBUTE.findall(self.written):
            if key.lower() == name:
                found = unescape(value[1:-1] if value[:1] in ("'", '"') and value[:1] == value[-1:] else value)
        return found


class Hidden(str):
    """Text of a script or style, which is not page text."""


class Comment(str):
    """A comment or declaration."""


class Rows(str):
    """Table rows of plain cells as they were written, which is most of a page; they count as one child."""


def _add_text(node: Element, text: str, kind: type = str) -> None:
    children = node.children
    if children and type(children[-1]) is kind:
        children[-1] = kind(children[-1] + text)
    else:
        children.append(text if kind is str else kind(text))


class Page:
    """A page's tree, with its elements listed by tag in document order.

    Rows of plain cells become elements only if one is the 'Owners' cell, or with ``all_rows``.
    """

    def __init__(self, html: str, all_rows: bool = False):
        self.root = node = Element("#document", "", None)
        self.by_tag: dict[str, list[Element]] = {}
        by_tag = self.by_tag
        at = 0
        for match in _MARKUP.finditer(html):
            start = match.start()
            if start > at:
                _add_text(node, unescape(html[at:start]))
            at = match.end()
            which = match.lastindex
            if which == 1:
                rows = match[1]
                if all_rows or "<td>Owners</td>" in rows:
                    self._add_rows(node, rows)
                else:
                    node.children.append(Rows(rows))
            elif which == 3:
                tag, text = match.group(2, 3)
                element = Element(tag, "", node)
                element.children.append(text)
                by_tag.setdefault(tag, []).append(element)
            elif which == 8:
                tag = match[8].lower()
                closed = node
                while closed is not None and closed.tag != tag:
                    closed = closed.parent
                if closed is not None:
                    node = closed.parent
            elif which == 7 or which == 5:
                tag = match[which - 1].lower()
                element = Element(tag, match[7] or "", node)
                by_tag.setdefault(tag, []).append(element)
                if which == 5:
                    node = element
                    if match[5]:
                        _add_text(node, match[5], Hidden)
                elif tag not in VOID_ELEMENTS and not element.written.endswith("/"):
                    node = element
            elif which == 9:
                _add_text(node, match[9])
            else:
                node.children.append(Comment(match[which] if which else ""))
        if at < len(html):
            _add_text(node, unescape(html[at:]))

    def _add_rows(self, node: Element, rows: str) -> None:
        for row in _ROW.findall(rows):
            tr = Element("tr", "", node)
            self.by_tag.setdefault("tr", []).append(tr)
            for text in _CELL.findall(row):
                td = Element("td", "", tr)
                self.by_tag.setdefault("td", []).append(td)
                if text:
                    td.children.append(text)

    def all(self, tag: str) -> list[Element]:
        return self.by_tag.get(tag, [])


def elements(node: Element):
    """Descendant elements in document order."""
    stack = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, Element):
            yield item
            stack.extend(reversed(item.children))


def strings(node: Element):
    """Descendant text strings in document order (no comments, scripts or styles)."""
    stack = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, Element):
            stack.extend(reversed(item.children))
        elif type(item) is str:
            yield item
        elif type(item) is Rows:
            yield from _CELL.findall(item)


def stripped_text(node: Element) -> str:
    """Every text node stripped of outer whitespace, empty ones dropped, joined with nothing."""
    return "".join(s.strip() for s in strings(node))


def stripped_parts(node: Element) -> list[str]:
    return [p for p in (s.strip() for s in strings(node)) if p]


def sole_string(node: Element) -> str | None:
    """The element's only text node, followed down through single children; else None. A comment is no text node."""
    while len(node.children) == 1:
        child = node.children[0]
        if type(child) is Rows:
            cells = _CELL.findall(child)
            return cells[0] or None if len(cells) == 1 else None
        if not isinstance(child, Element):
            return None if type(child) is Comment else child
        node = child
    return None


def next_sibling(node: Element, tag: str) -> Element | None:
    siblings = node.parent.children
    for at in range(node.index + 1, len(siblings)):
        if isinstance(siblings[at], Element) and siblings[at].tag == tag:
            return siblings[at]
    return None


def first(node: Element, tag: str, test=None) -> Element | None:
    return next((el for el in elements(node) if el.tag == tag and (test is None or test(el))), None)


def labelled(page: Page, tag: str, test) -> Element | None:
    """The first ``tag`` element whose sole string passes ``test``."""
    return next((el for el in page.all(tag) if (text := sole_string(el)) is not None and test(text)), None)


def _title(page: Page) -> str:
    h1 = next((el for el in page.all("h1") if el.attribute("itemprop") == "name"), None)
    return "N/A" if h1 is None else stripped_text(h1)


def _first_li(heading: Element) -> Element | None:
    """First li of the heading's next ul sibling; only the first ul sibling counts."""
    ul = next_sibling(heading, "ul")
    return None if ul is None else first(ul, "li")


def _store_data(text: str) -> bool:
    return "store data" in text.lower()


def _followers(page: Page) -> str | None:
    """First list item after the 'store data' heading; a looser heading search only if none exists."""
    heading = labelled(page, "h3", _store_data)
    if heading is not None:
        li = _first_li(heading)
    else:
        loose = (_first_li(h3) for h3 in page.all("h3") if _store_data("".join(strings(h3))))
        li = next((li for li in loose if li is not None), None)
    return None if li is None else stripped_text(li)


def _reviews(page: Page) -> tuple[str | None, str | None]:
    """Positive and negative text from the tooltip beside the 'user reviews' label; a bar also separates parts."""
    label = labelled(page, "strong", lambda text: "user reviews" in text.lower())
    tip = None if label is None else first(label.parent, "span", lambda el: "tooltip" in (el.attribute("class") or "").split())
    parts = [] if tip is None else "|".join(stripped_parts(tip)).split("|")
    return (parts[0], parts[1]) if len(parts) >= 2 else (None, None)


def _owners(page: Page) -> tuple[str | None, str | None]:
    """The cell after the exact 'Owners' cell: its text before the first ' ± ', and the margin after it."""
    label = labelled(page, "td", lambda text: text == "Owners")
    cell = None if label is None else next_sibling(label, "td")
    if cell is None:
        return None, None
    estimate, sign, margin = stripped_text(cell).partition(" ± ")
    return estimate, margin if sign else None


def _history(page: Page) -> list[tuple[str, str]]:
    """Day and count of every row with two cells or more in the page's first table of class 'history'."""
    table = next((el for el in page.all("table") if "history" in (el.attribute("class") or "").split()), None)
    rows = []
    for tr in elements(table) if table is not None else ():
        if tr.tag == "tr":
            cells = [el for el in tr.children if isinstance(el, Element) and el.tag == "td"]
            if len(cells) >= 2:
                rows.append((stripped_text(cells[0]), stripped_text(cells[1])))
    return rows


def _fields(page: Page) -> tuple[str | None, ...]:
    return _title(page), _followers(page), *_reviews(page), *_owners(page)


def read_fields(html: str) -> tuple[str | None, ...]:
    """(title, followers, positive, negative, owners, margin, error) as raw text for one page, read as a whole."""
    try:
        return *_fields(Page(html)), None
    except Exception as exc:
        return None, None, None, None, None, None, f"{type(exc).__name__}: {exc}"


def read_history(html: str) -> list[tuple[str, str]]:
    """The page's daily history as raw text; a page whose fields cannot be read has none."""
    try:
        page = Page(html, all_rows=True)
        _fields(page)
        return _history(page)
    except Exception:
        return []
