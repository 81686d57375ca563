"""Main text of web pages, by comparing each page with its nearest neighbour on the same host.

Pages whose URLs lie close together come from the same template.  Their lines are
aligned by a longest common subsequence, and the lines that both share, such as
menus and notices, are deleted.  A page's own markup supports this: text marked as
navigation, advertising, comments and the like is no candidate, and text in an
``article`` or ``main`` element stays even where the neighbour has it too.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from attention_curves.llm.batches import few_rows

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)|"
                   r"<[!?][^>]*(?:>|\Z)|</?([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>", re.S | re.I)
CLOSING = re.compile(r"</([a-zA-Z][a-zA-Z0-9:-]*)")
# Elements whose text is never the page's own: navigation, page furniture, forms and controls.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas"}
PAGE_PARTS = {"header", "nav", "footer", "h1"}  # a form around one of these is the page itself
# Names in a class, id or role that mark furniture, alone or joined as in ``cookie-notice``.
_MARK = (r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|gdpr|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|"
         r"sidebar|side-bar|widget|footer|masthead|comments?|disqus|repl(?:y|ies)|share|sharing|social|related|recommended|newsletter|subscribe|signup|"
         r"pagination|pager|complementary|contentinfo|search)")
MARKS = re.compile(rf"{_MARK}(?:[-_]+{_MARK})*", re.I)
COMMENTS = re.compile(r"comments?|disqus|repl(?:y|ies)", re.I)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role|(aria-label))\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SHARE = 32 << 20  # bytes of pages that a task compares, if that makes no more than PARTS tasks
PARTS = 50_000
BORDER = 8  # different pages that a task sees beyond each end of its own


@lru_cache(maxsize=10_000)
def is_marked(attributes: str) -> bool:
    """Whether an element's whole class names, id, role or label call it furniture."""
    for label, *values in NAMES.findall(attributes):
        value = "".join(values)
        if any(map(MARKS.fullmatch, [value.strip()] if label else value.split())):
            return True
    return False


class _Furniture:
    """Elements around the current place whose text is not the page's own, and the lines that such elements have held."""

    def __init__(self):
        self.opened: list[list] = []  # name, elements of that name open inside it, first line, whether it holds comments
        self.places: dict[str, list[int]] = {}  # places in ``opened`` by name
        self.edges: list[tuple[int, int]] = []  # lines where furniture begins (1) and ends (-1)

    def open(self, name: str, line: int, comments: bool) -> None:
        self.places.setdefault(name, []).append(len(self.opened))
        self.opened.append([name, 1, line, comments or bool(self.opened) and self.opened[-1][3]])

    def forget(self, keep: int = 0) -> None:
        """What is open from a place on is no furniture after all."""
        while len(self.opened) > keep:
            self.places[self.opened.pop()[0]].pop()

    def count(self, name: str, closing: bool) -> int | None:
        """Follow an element inside the furniture; returns the place of the furniture that it ends."""
        place = self.places.get(name)
        if place:
            self.opened[place[-1]][1] += -1 if closing else 1
            if not self.opened[place[-1]][1]:
                return place[-1]
        return None

    def close(self, place: int, line: int) -> None:
        self.edges += [(self.opened[place][2], 1), (line, -1)]
        self.forget(place)

    def own(self, found: list) -> list:
        steps = [0] * (len(found) + 1)
        for line, step in self.edges:
            steps[line] += step
        return [line for line, depth in zip(found, accumulate(steps)) if not depth]


def lines_of(html: str) -> list[tuple[str, bool]]:
    """Text of a page's blocks in page order, without furniture; true for those inside an article or main element.

    An element that holds an article or main element is no furniture, whatever it is
    called, unless it holds comments; nor is a form around the whole page.
    """
    found: list[tuple[str, bool]] = []
    text: list[str] = []
    at = inside = 0
    furniture, last = _Furniture(), {m[1].lower(): m.start() for m in CLOSING.finditer(html)}

    def end_block() -> None:
        line = " ".join(unescape("".join(text)).split())
        if line:
            found.append((line, inside > 0))
        text.clear()

    for token in TOKEN.finditer(html):
        text.append(html[at:token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        closing = html[token.start() + 1] == "/"
        if name not in INLINE:
            end_block()
        ended = furniture.count(name, closing)
        if ended is not None:
            end_block()
            furniture.close(ended, len(found))
            continue
        marked = not closing and is_marked(token[3])
        if name in ("article", "main") and not marked and not (furniture.opened and furniture.opened[-1][3]):
            inside = max(0, inside + (-1 if closing else 1))
            furniture.forget()
        elif not closing and name not in EMPTY and name != "body" and name != "html" and not token[3].endswith("/"):
            if name in PAGE_PARTS and furniture.opened and furniture.opened[-1][0] == "form":
                furniture.forget(len(furniture.opened) - 1)
            if ((marked or name in FURNITURE and not (name == "header" and inside))
                    and last.get(name, -1) >= at):  # an element without an end would take the rest of the page with it
                end_block()
                furniture.open(name, len(found), marked and bool(COMMENTS.search(token[3])))
    text.append(html[at:])
    end_block()
    if furniture.opened:
        furniture.close(0, len(found))
    return furniture.own(found)


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Positions of ``lines`` in a longest common subsequence with ``others``, by bit-parallel dynamic programming."""
    masks: dict[str, int] = {}
    for i, line in enumerate(lines):
        masks[line] = masks.get(line, 0) | 1 << i
    full = (1 << len(lines)) - 1
    row, rows = full, []
    for line in others:  # a zero at bit i of a row: the common part grows with line i
        match = row & masks.get(line, 0)
        row = (row + match | row - match) & full
        rows.append(row)
    found, i, j = set(), len(lines) - 1, len(others) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


def _evidence(lines: Iterable[str]) -> Counter:
    """Word pairs of unshared lines; short lines with digits, such as dates and counters, also change between copies."""
    found: Counter = Counter()
    for line in lines:
        words = line.split()
        if len(words) > 5 or not any(map(str.isdigit, line)):
            found.update(zip(["", *words], words))
    return found


def template_lines(lines: list[str], others: list[str]) -> set[int] | None:
    """Positions of the lines that two pages share; none if they are copies, which show no template.

    Pages are copies if one of them has no lines of its own, or if half of what
    they don't share is the same again, as in an edited paragraph.
    """
    if lines == others:
        return None
    shared = shared_lines(lines, others)
    own = _evidence(t for i, t in enumerate(lines) if i not in shared)
    theirs = _evidence((Counter(others) - Counter(lines[i] for i in shared)).elements())
    return shared if own and theirs and 4 * (own & theirs).total() < own.total() + theirs.total() else None


def main_text(lines: list[tuple[str, bool]], *neighbours: list[tuple[str, bool]]) -> str:
    """A page's own lines, joined by spaces, by the first neighbour that is no copy."""
    texts = [t for t, _ in lines]
    found = (template_lines(texts, [t for t, _ in other]) for other in neighbours)
    shared = next((x for x in found if x is not None), set())
    return " ".join(t for i, (t, inside) in enumerate(lines) if inside or i not in shared)


def own_texts(pages: Iterable[tuple]) -> Iterator[tuple]:
    """Each page with its main text, for pages ``(host, path, html, ...)`` in order.

    Copies that follow each other are held until the next other page, so that all
    of them have the nearest other page before and after them to compare with.
    """
    last, group = None, []  # the page before the group, and copies in a row

    def ready(after):
        done = None
        for page, lines in group:
            around = sorted((x for x in (last, after) if x), key=lambda x: -len(os.path.commonprefix([x[0][1], page[1]])))
            case = (id(lines), *(id(x) for x in around))
            if not done or done[0] != case:
                done = case, main_text(lines, *(x[1] for x in around))
            yield page, done[1]

    for page in pages:
        page, lines = (*page[:2], *page[3:]), lines_of(page[2] or "")
        if group:
            before, others = group[-1]
            near = page[0] and page[0] == before[0]
            if near and lines == others:
                lines = others  # held once
            elif not near or template_lines([t for t, _ in lines], [t for t, _ in others]) is not None:
                yield from ready((page, lines) if near else None)
                last, group = group[-1] if near else None, []
        group.append((page, lines))
    yield from ready(None)


def _key(host: str, path: str, page_id: int | None) -> tuple:
    """Sorts as Spark does."""
    return host, path, page_id is not None, page_id or 0


def _borders(pages: DataFrame, parts: int) -> tuple[list[tuple], dict[tuple, set[int]]]:
    """First page of each part but the first, and the pages that other parts have to see as well, with these parts."""
    def run(batches):
        part, first, last, start = TaskContext.get().partitionId(), {}, {}, None
        for batch in batches:
            for host, path, page_id, content in zip(*(c.to_pylist() for c in batch.columns)):
                start = start or (host, path, page_id)
                if host == start[0] and len(first) < BORDER:
                    first.setdefault(content, (host, path, page_id))
                if last and next(iter(last.values()))[0] != host:
                    last = {}
                last.pop(content, None)
                last[content] = host, path, page_id
                if len(last) > BORDER:
                    del last[next(iter(last))]
        rows = [(part, False, *x, c) for c, x in first.items()] + [(part, True, *x, c) for c, x in reversed(last.items())]
        if rows:
            kinds = pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), kinds)], names=["part", "at_end", "host", "path", "page_id", "content"])

    ends: dict[int, tuple[list, list]] = {}
    for r in (pages.select("host", "path", "page_id", F.xxhash64("html").alias("content")).repartitionByRange(parts, "host", "path", "page_id")
              .sortWithinPartitions("host", "path", "page_id")
              .mapInArrow(run, "part int, at_end boolean, host string, path string, page_id bigint, content bigint").collect()):
        ends.setdefault(r.part, ([], []))[r.at_end].append((_key(r.host, r.path, r.page_id), r.content))
    found = [ends[part] for part in sorted(ends)]
    seen: dict[tuple, set[int]] = {}

    def show(part: int, host: str, others: Iterable[int], at_end: bool) -> None:
        contents: set[int] = set()
        for other in others:
            for key, content in found[other][at_end]:
                if key[0] == host and content not in contents and len(contents) < BORDER:
                    contents.add(content)
                    seen.setdefault(key, set()).add(part)
            if len(contents) == BORDER or found[other][not at_end][0][0][0] != host:
                return

    for part, (first, last) in enumerate(found):
        if first[0][0][0]:
            show(part, first[0][0][0], range(part - 1, -1, -1), True)
        if last[0][0][0]:
            show(part, last[0][0][0], range(part + 1, len(found)), False)
    return [first[0][0] for first, _ in found[1:]], seen


def extract_text(pages: DataFrame, share: int = SHARE) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Pages are sorted by host and URL path over the whole cluster, so even a host
    with most of the pages is spread over many tasks.  A page is compared with the
    nearest one before or after it that is no copy, whichever shares the longer
    path.  Tasks also see the pages next to their own, so the result doesn't depend
    on how pages are dealt out (unless over ``BORDER`` edited copies lie there).

    A null page, or one without text of its own, gives an empty text.  A null or
    odd URL has no host and no neighbour.  Repeated rows are repeated; other
    columns are ignored; an empty table gives an empty result.  Very long pages
    take time in proportion to their length.
    """
    part = lambda n: F.coalesce(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)", n), F.lit(""))
    placed = pages.select("page_id", "url", "html", part(1).alias("host"), part(2).alias("path"))
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    starts, seen = _borders(placed, min(-(-size // share), PARTS) or 1)

    def deal(batches):
        for batch in few_rows(batches):
            keys = [*map(_key, *(batch.column(c).to_pylist() for c in ("host", "path", "page_id")))]
            rows = [(i, bisect_right(starts, key), False) for i, key in enumerate(keys)]
            rows += [(i, other, True) for i, key in enumerate(keys) for other in seen.get(key, ())]
            at, parts, extra = zip(*rows)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(parts, pa.int32()), pa.array(extra)],
                                             names=[*batch.schema.names, "part", "extra"])

    def run(batches):
        rows = (row for batch in few_rows(batches) for row in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "html", "page_id", "url", "extra"))))
        own = ((page_id, url, text, len(text)) for (_, _, page_id, url, extra), text in own_texts(rows) if not extra)
        while found := [*islice(own, 500)]:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found), (pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                             names=["page_id", "url", "text", "n_chars"])

    return (placed.mapInArrow(deal, "page_id bigint, url string, html string, host string, path string, part int, extra boolean")
            .repartitionById(len(starts) + 1, "part").sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint"))
