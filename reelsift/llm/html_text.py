"""The visible text of web pages, laid out as a reader sees it.

Tags build the tree of open elements, with those that HTML lets authors leave out closed as browsers
do. Text of hidden elements is left out; the rest is written block by block, with blank lines around
paragraphs, marks before list items and table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.session import prepare

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S | re.X)
NEVER_ENDS = re.compile("<[!?]")
ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
NOTED = re.compile("hidden|visibility|display|colspan|start", re.I)  # other attributes are not read
STYLE = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)(\s*!\s*important)?", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noframes".split())
UNSEEN = frozenset("head script style template noscript title iframe noframes datalist "
                   "object audio video canvas".split())
#: All else, and text, ends a head that is still open.
IN_HEAD = frozenset("html head base basefont bgsound link meta title script style template noscript noframes".split())
#: Inside drawings and formulas, what describes them or is kept for later use.
UNSEEN_PARTS = frozenset("desc metadata defs symbol annotation annotation-xml".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre xmp figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form "
    "header html legend li main menu nav option section summary tbody td tfoot th thead tr".split())
#: An element that opens closes those of the first set, up to the nearest one of the second.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
} | dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "caption"}, {"table"}))
SCOPE = {"table", "td", "th", "caption", "button", "foreignobject"}
WIDEST = 60  # columns of longer cells are not padded


def named_values(attributes: str) -> dict[str, str]:
    """Attributes of a tag by name in lower case; of several with one name, the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def hides(named: dict[str, str]) -> tuple[bool, bool | None]:
    """Whether attributes take their element out of the page, and whether they make its text invisible.

    The latter is None where it is left to the elements around; those inside can show themselves again.
    The last declaration in a style counts, important ones first.
    """
    declared = sorted(STYLE.findall(named.get("style", "")), key=lambda d: bool(d[2]))
    style = {name.lower(): value.lower() for name, value, _ in declared}
    veils = {"hidden": True, "collapse": True, "visible": False, "initial": False}
    return "hidden" in named or style.get("display") == "none", veils.get(style.get("visibility"))


def whole_number(value: str | None) -> int:
    """The number that an attribute's value starts with, else 1."""
    digits = re.match(r"\s*(\d{1,4})", value or "")
    return int(digits[1]) if digits else 1


class Flow:
    """Text under way: breaks are kept back until more text comes, white space becomes one blank."""

    def __init__(self):
        self.parts, self.breaks, self.blank, self.indent = [], 0, False, ""

    def write(self, text: str, as_is: bool = False) -> None:
        if not as_is:
            words = text.split()
            self.blank |= text[:1].isspace()
            if not words:
                return
            ends, text = text[-1].isspace(), " ".join(words)
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks + self.indent)
        elif self.blank and self.parts and not as_is:
            self.parts.append(" ")
        elif not self.parts:
            self.parts.append(self.indent)
        self.parts.append(text.replace("\n", "\n" + self.indent) if as_is else text)
        self.breaks, self.blank = 0, not as_is and ends

    def end_line(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def text(self) -> str:
        return "\n".join([line.rstrip() for line in "".join(self.parts).split("\n")]).strip("\n")


def aligned(rows: list[list[str]]) -> str:
    """Cells under each other in columns; a cell may have several lines."""
    cells = [[c.split("\n") for c in row] for row in rows]
    widths: list[int] = []
    for row in cells:
        for i, lines in enumerate(row):
            if i == len(widths):
                widths.append(0)
            widths[i] = max([widths[i], *(len(x) for x in lines if len(x) <= WIDEST)])
    out = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            line = [(c[k] if k < len(c) else "").ljust(w) for c, w in zip(row, widths, strict=False)]
            out.append("  ".join(line).rstrip())
    return "\n".join(out)


class Page:
    """Open elements of a page and the text written so far."""

    def __init__(self):
        self.open, self.count = [], Counter()
        self.hidden, self.veiled = 0, False  # elements that are left out, and whether text is invisible
        self.flow, self.outer = Flow(), []   # cells are written apart, then laid out as a table
        self.lists, self.tables = [], []

    @property
    def shows(self) -> bool:
        return not self.hidden and not self.veiled

    def start(self, tag: str, attributes: str) -> None:
        if "head" in self.count and tag not in IN_HEAD:
            self.close({"head"}, {"template", "noscript"})
        drawn = "svg" in self.count or "math" in self.count
        if attributes.endswith("/") and (drawn or tag in ("svg", "math")):
            return  # only there does a slash close an element
        if drawn and tag == "text":
            self.flow.blank = True  # labels stand apart
        if "p" in self.count and tag in BLOCKS and tag not in ("td", "th", "caption"):
            self.close({"p"}, SCOPE)
        if tag in IMPLIED:
            self.close(*IMPLIED[tag])
        if tag == "br":
            self.flow.breaks += not self.hidden
            return
        if tag in VOID:
            if tag == "hr":
                self.flow.end_line(2)
            return
        named = named_values(attributes) if attributes and NOTED.search(attributes) else {}
        left_out, veiled = hides(named) if named else (False, None)
        unseen = left_out or tag in UNSEEN or (drawn and tag in UNSEEN_PARTS)
        self.open.append((tag, unseen, self.flow.indent, self.veiled))
        self.veiled = self.veiled if veiled is None else veiled
        self.count[tag] += 1
        self.hidden += unseen
        if self.hidden or tag not in BLOCKS:
            return
        if tag == "table":
            self.flow.end_line(2)
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.outer.append((self.flow, whole_number(named.get("colspan"))))
            self.flow = Flow()
        else:
            nested = tag in ("ul", "ol") and self.lists
            self.flow.end_line(2 if tag in SPACED and not nested else 1)
            if tag in ("ul", "ol"):
                self.lists.append(None if tag == "ul" else whole_number(named.get("start")))
            elif tag == "li":
                mark = "- "
                if self.lists and self.lists[-1] is not None:
                    mark = f"{self.lists[-1]}. "
                    self.lists[-1] += 1
                if not self.veiled:
                    self.flow.write(mark, as_is=True)
                self.flow.indent += " " * min(len(mark), 60 - len(self.flow.indent))

    def end(self, tag: str) -> None:
        if tag in self.count:
            self.close({tag}, SCOPE - {tag} if tag not in ("table", "tr", "tbody") else {"table"} - {tag})
        elif tag == "p":
            self.flow.end_line(2)

    def close(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless ``within`` ends first."""
        if not any(t in self.count for t in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                while len(self.open) > at:
                    self.leave()
                return
            if self.open[at][0] in within:
                return

    def leave(self) -> None:
        tag, unseen, indent, self.veiled = self.open.pop()
        self.count[tag] -= 1
        if not self.count[tag]:
            del self.count[tag]
        seen = not self.hidden
        self.hidden -= unseen
        if not seen or tag not in BLOCKS:
            return
        if tag in ("td", "th") and self.outer and self.tables:
            cell = self.flow.text()
            self.flow, span = self.outer.pop()
            self.tables[-1][-1] += [cell] + [""] * (min(span, 100) - 1)
            return
        if tag == "table" and self.tables:
            laid_out = aligned(self.tables.pop())
            if laid_out.strip():
                self.flow.end_line(2)
                self.flow.write(laid_out, as_is=True)
        elif tag in ("ul", "ol") and self.lists:
            self.lists.pop()
        self.flow.indent = indent
        self.flow.end_line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)


def visible_text(source: str | None) -> str:
    """Text of one page; empty for a null or empty page, and for one that shows nothing."""
    source, page, at = source or "", Page(), 0
    last = source.rfind(">") + 1  # behind it no tag can end
    while True:
        tag = TAG.search(source, at, last)
        text = source[at:tag.start()] if tag else NEVER_ENDS.split(source[at:], maxsplit=1)[0]
        if page.hidden and page.open[-1][0] == "head" and text.strip():
            page.leave()
        if text and page.shows:
            text = html.unescape(text) if "&" in text else text
            page.flow.write(text, as_is="pre" in page.count and bool(text.strip("\n")))
        if not tag:
            break
        at = tag.end()
        if at == last and tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            break
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if tag[1] or tag[4]:
            page.end(name)
            continue
        page.start(name, tag[3] or tag[6] or "")
        if name in RAW and page.open and page.open[-1][0] == name:  # no tags inside
            end = re.compile(f"</{name}", re.I).search(source, at)
            inside = source[at:end.start() if end else None]
            if name == "textarea" and page.shows:
                page.flow.write(html.unescape(inside))
            elif name == "xmp" and page.shows and inside.strip():
                page.flow.write(inside.strip("\n"), as_is=True)
            at = end.start() if end else len(source)
    while page.open:
        page.leave()
    return page.flow.text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Visible text of whole pages: ``id_col, text string``, one row per input row.

    Null and empty pages, and pages that show nothing, have an empty text. Broken markup is read as
    far as it goes: tags that are never closed end with the page, stray ends are ignored.
    """
    prepare(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), html_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string"
                           ).withColumnRenamed("id", id_col)
