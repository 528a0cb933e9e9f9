"""HTML element extraction: captured markup to elements with text and attributes.

Spark has no HTML parser, and its XPath functions reject ordinary HTML, so this
is the one stage that runs Python on executors. It runs through ``mapInArrow``:
each task parses the pages of its partition with the standard library's
``html.parser`` and hands back Arrow batches. Everything downstream of the
extraction is Spark.

Selectors are simple: ``tag``, ``.class``, ``#id``, ``tag.class``, ``tag#id``,
``*`` (every element) and ``:root`` (the fragment itself). A class selector
matches one of the element's white-space separated classes.

For each matched element the extractor returns:

* ``text``: the text as a page shows it: each innermost block (``div``, ``p``,
  ``td``, ...) is one line, text kept as written, lines joined with newlines.
* ``raw_text``: every text node below the element, concatenated as written.
* ``first_child_text``: the ``raw_text`` of the element's first child node.

Script and style contents are never text. Entities are decoded.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parser runs in Python workers. Its functions and classes travel with the
# task by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT = T.StructType([
    T.StructField("selector", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("id_attr", T.StringType()),
    T.StructField("class_attr", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("first_child_text", T.StringType()),
])

# Markup parsed per output batch: bounds the parsed elements a Python worker
# holds at once, whatever the number of rows Spark sends in one Arrow batch.
MAX_MARKUP_BYTES = 1024 * 1024
# Spark limits Arrow batches by rows alone. A blank row follows each page for
# every so many characters of its markup, so a batch of 10,000 rows holds some
# 10 MB of markup, however long the pages are.
MARKUP_PER_ROW = 1024

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SKIP = frozenset(("script", "style"))
_BLOCK = frozenset((
    "address article aside blockquote body caption dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul").split())
# Start tags that end an open paragraph.
_CLOSES_P = frozenset((
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul").split())


def _parse_selector(sel: str):
    if sel in ("*", ":root"):
        return sel, None, None, None
    tag, cls, ident = sel, None, None
    if "#" in sel:
        tag, ident = sel.split("#", 1)
    elif "." in sel:
        tag, cls = sel.split(".", 1)
    return sel, (tag.lower() or None), cls, ident


class _Capture:
    __slots__ = ("selector", "pos", "tag", "id_attr", "class_attr", "depth", "raw",
                 "lines", "pending", "first_child", "child_open")

    def __init__(self, selector, pos, tag, id_attr, class_attr, depth):
        self.selector, self.pos, self.tag = selector, pos, tag
        self.id_attr, self.class_attr, self.depth = id_attr, class_attr, depth
        self.raw: list[str] = []
        self.lines: list[str] = []
        self.pending: list[str] = []
        self.first_child: list[str] | None = None
        self.child_open = False

    def flush(self, force: bool) -> None:
        text = "".join(self.pending)
        if force or text.strip():
            self.lines.append(text)
        self.pending = []

    def result(self) -> dict:
        if self.pending or not self.lines:
            self.flush(force=False)
        return {"selector": self.selector, "pos": self.pos, "tag": self.tag,
                "id_attr": self.id_attr, "class_attr": self.class_attr,
                "depth": self.depth, "text": "\n".join(self.lines),
                "raw_text": "".join(self.raw),
                "first_child_text": None if self.first_child is None
                else "".join(self.first_child)}


class _Frame:
    __slots__ = ("tag", "captures", "block_child")

    def __init__(self, tag):
        self.tag = tag
        self.captures: list[_Capture] = []
        self.block_child = False


class _Extractor(HTMLParser):
    def __init__(self, selectors):
        super().__init__(convert_charrefs=True)
        self.selectors = [_parse_selector(s) for s in selectors]
        self.counts = {s[0]: 0 for s in self.selectors}
        self.stack: list[_Frame] = []
        self.active: list[_Capture] = []
        self.done: list[_Capture] = []
        self.skip = 0
        self._skip_tag = None
        for sel, *_ in self.selectors:
            if sel == ":root":
                self._open_capture(sel, "#document", None, None, -1)

    def _open_capture(self, sel, tag, ident, cls, depth):
        cap = _Capture(sel, self.counts[sel], tag, ident, cls, depth)
        self.counts[sel] += 1
        self.active.append(cap)
        return cap

    # -- tree bookkeeping -------------------------------------------------
    def _pop(self) -> None:
        frame = self.stack.pop()
        depth = len(self.stack)
        block = frame.tag in _BLOCK
        for cap in self.active:
            if cap.depth < depth and block:
                cap.flush(force=not frame.block_child)
            if cap.child_open and cap.depth == depth - 1:
                cap.child_open = False
        for cap in frame.captures:
            if block:
                cap.flush(force=not frame.block_child)
            self.active.remove(cap)
            self.done.append(cap)

    def _close_to(self, tag: str, stop: frozenset) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t == tag:
                while len(self.stack) > i:
                    self._pop()
                return
            if t in stop:
                return

    def handle_starttag(self, tag, attrs):
        if self.skip:
            return
        if tag == "p" or tag in _CLOSES_P:
            self._close_to("p", frozenset(("div", "td", "th", "li", "body", "html", "table")))
        if tag == "li":
            self._close_to("li", frozenset(("ul", "ol")))
        elif tag in ("td", "th"):
            self._close_to("td", frozenset(("tr", "table")))
            self._close_to("th", frozenset(("tr", "table")))
        elif tag == "tr":
            self._close_to("tr", frozenset(("table", "tbody", "thead", "tfoot")))
        if tag == "br":
            for cap in self.active:
                cap.flush(force=True)
            return
        depth = len(self.stack)
        block = tag in _BLOCK
        opens = tag not in _VOID and tag not in _SKIP
        for cap in self.active:
            if cap.depth == depth - 1 and cap.first_child is None:
                cap.first_child, cap.child_open = [], opens
            if block:
                cap.flush(force=False)
        if block and self.stack:
            self.stack[-1].block_child = True
        if tag in _SKIP:
            self.skip = 1
            self._skip_tag = tag
            return
        attr = dict(attrs)
        cls = attr.get("class")
        ident = attr.get("id")
        tokens = cls.split() if cls else ()
        frame = _Frame(tag)
        for sel, s_tag, s_cls, s_id in self.selectors:
            if sel == ":root":
                continue
            if sel != "*":
                if s_tag is not None and s_tag != tag:
                    continue
                if s_cls is not None and s_cls not in tokens:
                    continue
                if s_id is not None and s_id != ident:
                    continue
            frame.captures.append(self._open_capture(sel, tag, ident, cls, depth))
        if tag not in _VOID or frame.captures:
            self.stack.append(frame)
        if tag in _VOID and frame.captures:
            self._pop()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack and self.stack[-1].tag == tag:
            self._pop()

    def handle_endtag(self, tag):
        if self.skip:
            if tag == self._skip_tag:
                self.skip = 0
            return
        if tag == "br":
            for cap in self.active:
                cap.flush(force=True)
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._pop()
                return

    def handle_data(self, data):
        if self.skip:
            return
        depth = len(self.stack)
        for cap in self.active:
            cap.raw.append(data)
            cap.pending.append(data)
            if cap.depth == depth - 1 and cap.first_child is None:
                cap.first_child = [data]
            elif cap.child_open:
                cap.first_child.append(data)

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._pop()
        for cap in list(self.active):
            self.done.append(cap)
        self.active = []
        self.done.sort(key=lambda c: (c.selector, c.pos))
        return [c.result() for c in self.done]


def select(html: str | None, selectors: list[str]) -> list[dict] | None:
    """Elements of one HTML string matched by ``selectors``, in document order."""
    if html is None:
        return None
    parser = _Extractor(selectors)
    parser.feed(html)
    return parser.finish()


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dtype)


def select_elements(df: DataFrame, columns: dict[str, list[str]], drop: bool = True) -> DataFrame:
    """Add ``<col>_elements`` for every HTML column in ``columns``.

    ``columns`` maps a column of type ``string`` or ``array<string>`` to its
    selectors. A string column gives ``array<element>``; an array column gives
    one element list per fragment, ``array<array<element>>``. Null HTML gives
    null. Rows keep their other columns, one output row per input row, so the
    stage adds no shuffle. With ``drop`` the HTML columns are not returned.
    """
    is_array = {f.name: isinstance(f.dataType, T.ArrayType)
                for f in df.schema.fields if f.name in columns}
    fields = [f for f in df.schema.fields if not (drop and f.name in columns)]
    keep = [f.name for f in fields]
    for name in columns:
        out = T.ArrayType(ELEMENT)
        if is_array[name]:
            out = T.ArrayType(out)
        fields.append(T.StructField(f"{name}_elements", out))
    out_schema = T.StructType(fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields])
    sel_by_col = {k: list(v) for k, v in columns.items()}

    def length(name):
        if is_array[name]:
            return F.aggregate(name, F.lit(0).cast("long"),
                               lambda n, h: n + F.coalesce(F.length(h), F.lit(0)))
        return F.length(name).cast("long")

    markup = sum((F.coalesce(length(name), F.lit(0)) for name in columns), F.lit(0).cast("long"))
    paced = df.select("*", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor(markup / MARKUP_PER_ROW))).alias("_blank"))
    paced = paced.select(*[F.when(F.col("_blank") == 0, F.col(c)).alias(c) for c in df.columns],
                         (F.col("_blank") == 0).alias("_page"))

    def parse_slice(batch):
        data = {name: batch.column(name) for name in keep}
        for name, sels in sel_by_col.items():
            values = batch.column(name).to_pylist()
            if is_array[name]:
                parsed = [None if v is None else [select(h, sels) for h in v] for v in values]
            else:
                parsed = [select(h, sels) for h in values]
            data[f"{name}_elements"] = pa.array(
                parsed, type=arrow_schema.field(f"{name}_elements").type)
        return pa.RecordBatch.from_arrays([data[f.name] for f in arrow_schema],
                                          schema=arrow_schema)

    def parse(batches):
        for batch in batches:
            pages = batch.filter(batch.column("_page"))
            for piece in _slices(pages, list(sel_by_col), MAX_MARKUP_BYTES):
                yield parse_slice(piece)

    return paced.mapInArrow(parse, out_schema)


def _slices(batch: pa.RecordBatch, columns: list[str], max_bytes: int):
    """Consecutive row slices of ``batch`` holding at most ``max_bytes`` of the
    markup ``columns`` each (a single larger row is a slice of its own)."""
    sizes = np.zeros(batch.num_rows, dtype=np.int64)
    for name in columns:
        col = batch.column(name)
        if pa.types.is_list(col.type) or pa.types.is_large_list(col.type):
            lens = pc.fill_null(pc.binary_length(pc.list_flatten(col)), 0).to_numpy()
            parents = pc.list_parent_indices(col).to_numpy()
            sizes += np.bincount(parents, weights=lens, minlength=batch.num_rows).astype(np.int64)
        else:
            sizes += pc.fill_null(pc.binary_length(col), 0).to_numpy()
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if batch.num_rows > start or batch.num_rows == 0:
        yield batch.slice(start, batch.num_rows - start)


def extract_elements(snapshots: DataFrame, selectors: list[str]) -> DataFrame:
    """The elements of each page's HTML chosen by ``selectors``, one row each.

    Output columns follow the recorded ``elements`` table: ``snapshot_id``,
    ``selector``, ``pos`` (per selector, in document order), ``tag``,
    ``id_attr``, ``class_attr`` and ``text`` (as the page shows it), plus
    ``raw_text``. A selector that names a class is reported by its class name,
    as the recorded table does.
    """
    pages = snapshots.where(F.col("html").isNotNull()).select("snapshot_id", "html")
    parsed = select_elements(pages, {"html": selectors})
    return (parsed
            .select("snapshot_id", F.explode("html_elements").alias("e"))
            .select("snapshot_id",
                    F.regexp_replace("e.selector", r"^[a-z0-9]*[.#]", "").alias("selector"),
                    "e.pos", "e.tag", "e.id_attr", "e.class_attr", "e.text", "e.raw_text"))
