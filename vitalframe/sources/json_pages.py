"""Landed JSON pages: validity, shape, and the records inside them.

A page body is one HTTP response.  Records must keep the exact text they had
in the body (spacing, escapes and number spellings), which Spark's JSON
reader does not preserve once it re-serialises a nested value, so pages are
split by a small scanner over Python's own JSON decoder, run batch-wise
through Arrow on the executors, one page at a time.  Everything after the
split (typing, batching, counting) runs as Spark expressions.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to split pages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Page shapes.
ARRAY, EMPTY, OTHER, INVALID = "array", "empty", "other", "invalid"

_WS = " \t\n\r"
DEEP = object()
_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


class NumberText(str):
    """A JSON number as the text it was written with, however long."""


def _decoder() -> json.JSONDecoder:
    """A strict decoder: the non-standard NaN and Infinity literals are refused.

    Numbers stay text, so none is too long to read.
    """
    return json.JSONDecoder(parse_constant=_reject_constant, parse_int=NumberText, parse_float=NumberText)


def _encodable(text: str | None) -> str | None:
    """Halves of surrogate pairs, which escapes can spell but UTF-8 can't hold, become U+FFFD."""
    return text if text is None or text.isascii() else _HALF_PAIR.sub("\ufffd", text)


def page_shape(body: str | None) -> tuple[str, int]:
    """(shape, element count) of a page body.

    ``invalid`` for NULL or text that is not one strict JSON value; ``empty``
    for ``[]`` or ``{}``; ``array`` for a non-empty array; ``other`` for any
    other JSON value.
    """
    if body is None:
        return INVALID, 0
    try:
        value = _decoder().decode(body)
    except RecursionError:
        shape, elements = parse_page(body)
        return shape, len(elements)
    except ValueError:
        return INVALID, 0
    if isinstance(value, list):
        return (ARRAY, len(value)) if value else (EMPTY, 0)
    return (EMPTY, 0) if value == {} else (OTHER, 0)


_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:([\[\]{}:,])|("(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")"""
    r"""|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null)"""
)


def _end_of_value(s: str, i: int) -> int:
    """End of the JSON value that starts at ``s[i]``, however deep it is nested."""
    open_signs: list[str] = []
    wanted = "value"
    while True:
        token = _TOKEN.match(s, i)
        if token is None:
            raise ValueError(f"not JSON at {i}")
        i, sign = token.end(), token[1]
        if sign is None:
            if wanted in ("key", "key or end") and token[2]:
                wanted = "colon"
                continue
            fits = wanted in ("value", "value or end")
        elif sign in "[{":
            fits = wanted in ("value", "value or end")
            open_signs.append(sign)
            if fits:
                wanted = "value or end" if sign == "[" else "key or end"
                continue
        elif sign in "]}":
            first = "value or end" if sign == "]" else "key or end"
            fits = bool(open_signs) and wanted in ("next", first) and open_signs.pop() == ("[" if sign == "]" else "{")
        elif sign == ":":
            fits = wanted == "colon"
            if fits:
                wanted = "value"
                continue
        else:
            fits = wanted == "next" and bool(open_signs)
            if fits:
                wanted = "value" if open_signs[-1] == "[" else "key"
                continue
        if not fits:
            raise ValueError(f"not JSON at {i}")
        if not open_signs:
            return i
        wanted = "next"


def _decoded(decoder: json.JSONDecoder, s: str, i: int) -> tuple[object, int]:
    """The value at ``s[i]`` and its end; a value nested too deep for the decoder is returned as ``DEEP``."""
    try:
        return decoder.raw_decode(s, i)
    except RecursionError:
        return DEEP, _end_of_value(s, i)


def _skip(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _WS:
        i += 1
    return i


def _scan_object(s: str, i: int, decoder: json.JSONDecoder) -> tuple[dict, int]:
    """Fields of the object starting at ``s[i] == '{'``, values as written."""
    fields: dict[str, str | None] = {}
    i = _skip(s, i + 1)
    if s[i] == "}":
        return fields, i + 1
    while True:
        key, i = json.decoder.scanstring(s, i + 1)
        i = _skip(s, i)
        i = _skip(s, i + 1)  # past ':'
        start = i
        value, i = _decoded(decoder, s, start)
        if value is None or isinstance(value, str):
            fields[key] = value
        else:
            fields[key] = s[start:i]
        i = _skip(s, i)
        if s[i] == ",":
            i = _skip(s, i + 1)
            continue
        return fields, i + 1


def split_array(body: str) -> Iterator[tuple[int, str, bool, dict | None]]:
    """Elements of a JSON array body: (index, raw text, is object, fields);
    nothing for ``{}``.  Text that is not one strict JSON array raises ValueError on the way.

    ``raw`` is the element's text exactly as in the body.  ``fields`` maps each
    key of an object to its decoded string, the text of a number, boolean or
    nested value as written, or None for JSON null; a repeated key keeps its
    last value.
    """
    s = body
    decoder = _decoder()
    i = _skip(s, 0)
    if s[i : i + 1] != "[":
        return  # an empty object page holds no records
    i = _skip(s, i + 1)
    index = 0
    while index or s[i : i + 1] != "]":
        start = i
        value, i = _decoded(decoder, s, start)
        if s[start] == "{":
            # Objects are decoded whole at C speed; only one holding a boolean
            # or nested value needs the field-by-field scan that keeps those
            # values' text as written.
            flat = value is not DEEP and all(v is None or isinstance(v, str) for v in value.values())
            fields = value if flat else _scan_object(s, start, decoder)[0]
            yield index, s[start:i], True, {_encodable(k): _encodable(v) for k, v in fields.items()}
        else:
            yield index, s[start:i], False, None
        i = _skip(s, i)
        if s[i : i + 1] == "]":
            break
        if s[i : i + 1] != ",":
            raise ValueError(f"not JSON at {i}")
        i = _skip(s, i + 1)
        index += 1
    if _skip(s, i + 1) < len(s):
        raise ValueError(f"more text after the array at {i}")


def parse_page(body: str | None) -> tuple[str, list[tuple[int, str, bool, dict | None]]]:
    """The shape of a page body (see :func:`page_shape`) and its elements (see :func:`split_array`), in one pass."""
    if body is None:
        return INVALID, []
    try:
        begin = _skip(body, 0)
        if body[begin : begin + 1] == "[":
            elements = list(split_array(body))
            return (ARRAY if elements else EMPTY), elements
        value, end = _decoded(_decoder(), body, begin)
        if _skip(body, end) < len(body):
            return INVALID, []
        return (EMPTY if value == {} else OTHER), []
    except ValueError:
        return INVALID, []


FIELDS = pa.map_(pa.string(), pa.string())
RECORDS = pa.list_(pa.struct([("is_object", pa.bool_()), ("raw", pa.string()), ("fields", FIELDS)]))


def _page_of_records(elements: list[tuple[int, str, bool, dict | None]]) -> pa.Array:
    """The elements of a page as one value of type ``RECORDS``, built column by column."""
    starts, keys, values = [], [], []
    for _, _, _, fields in elements:
        starts.append(None if fields is None else len(keys))  # no start: no map
        if fields:
            keys += fields
            values += fields.values()
    maps = pa.MapArray.from_arrays(pa.array([*starts, len(keys)], pa.int32()), pa.array(keys, pa.string()), pa.array(values, pa.string()))
    columns = [pa.array([e[2] for e in elements], pa.bool_()), pa.array([e[1] for e in elements], pa.string()), maps]
    return pa.ListArray.from_arrays(pa.array([0, len(elements)], pa.int32()), pa.StructArray.from_arrays(columns, ["is_object", "raw", "fields"])).cast(RECORDS)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with ``shape``, ``elements``, ``good`` and their ``records`` in place of the body.

    One pass over each body gives all of it.  ``good`` pages answered 200 with valid JSON.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                page = batch.slice(at, 1)
                shape, elements = parse_page(page.column(6)[0].as_py())
                good = page.column(7)[0].as_py() == 200 and shape != INVALID
                found = [pa.array([shape]), pa.array([len(elements)], pa.int64()), pa.array([good]), _page_of_records(elements)]
                yield pa.RecordBatch.from_arrays([*page.columns[:6], page.column(7), *found], names)

    kept = ["page_id", "run_id", "feed", "endpoint", "page_offset", "error"]
    names = [*kept, "http_status", "shape", "elements", "good", "records"]
    schema = (
        "page_id bigint, run_id bigint, feed string, endpoint string, page_offset bigint, error string, http_status int, "
        "shape string, elements bigint, good boolean, records array<struct<is_object:boolean,raw:string,fields:map<string,string>>>"
    )
    return pages.select(*kept, "body", "http_status").mapInArrow(parse, schema)


SHAPE_TYPE = T.StructType([T.StructField("shape", T.StringType()), T.StructField("elements", T.LongType())])


@F.pandas_udf(SHAPE_TYPE)
def page_shape_udf(bodies: pd.Series) -> pd.DataFrame:
    shapes = [page_shape(b) for b in bodies]
    return pd.DataFrame({"shape": [s for s, _ in shapes], "elements": [n for _, n in shapes]})


ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("record_pos", T.LongType()),
        T.StructField("is_object", T.BooleanType()),
        T.StructField("raw", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    ]
)


def _value_kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, NumberText):
        return "number"
    if isinstance(value, str):
        return "string"
    return "other"


def object_key_kinds(body: str | None) -> Iterator[tuple[str, str]]:
    """(key, value kind) for every key of every object element of a body that
    is a valid JSON array; nothing for any other body.

    A key repeated within one object counts once, by its last value.
    """
    try:
        value = _decoder().decode(body) if body is not None else None
    except (ValueError, RecursionError):
        return
    if not isinstance(value, list):
        return
    for element in value:
        if isinstance(element, dict):
            for k, v in element.items():
                yield _encodable(k), _value_kind(v)


KEY_KIND_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)


def _key_kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        feeds, keys, kinds = [], [], []
        for feed, body in zip(pdf["feed"], pdf["body"]):
            for k, kind in object_key_kinds(body):
                feeds.append(feed)
                keys.append(k)
                kinds.append(kind)
        yield pd.DataFrame({"feed": feeds, "source_key": keys, "kind": kinds})


def key_observations(array_pages: DataFrame) -> DataFrame:
    """One row per (object, key) of pages whose body is a valid JSON array:
    feed, key and JSON value kind.  One parse per page validates and reads it."""
    return array_pages.select("feed", "body").mapInPandas(_key_kinds, KEY_KIND_SCHEMA)


def _key_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sets: Counter = Counter()
        for feed, body in zip(pdf["feed"], pdf["body"]):
            try:
                value = _decoder().decode(body) if body is not None else None
            except (ValueError, RecursionError):
                continue
            if isinstance(value, list):
                sets.update((feed, tuple(sorted({_encodable(k) for k in element}))) for element in value if isinstance(element, dict))
        yield pd.DataFrame({"feed": [f for f, _ in sets], "keys": [list(k) for _, k in sets], "records": list(sets.values())})


def object_key_sets(array_pages: DataFrame) -> DataFrame:
    """``feed``, ``keys`` and ``records``: how many objects of a page have exactly these keys."""
    return array_pages.select("feed", "body").mapInPandas(_key_sets, "feed string, keys array<string>, records bigint")


def _explode_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        cols: dict[str, list] = {f.name: [] for f in ELEMENT_SCHEMA.fields}
        for run_id, feed, page_id, offset, body in zip(
            pdf["run_id"], pdf["feed"], pdf["page_id"], pdf["page_offset"], pdf["body"]
        ):
            for index, raw, is_object, fields in split_array(body):
                cols["run_id"].append(run_id)
                cols["feed"].append(feed)
                cols["page_id"].append(page_id)
                cols["record_pos"].append(int(offset) + index)
                cols["is_object"].append(is_object)
                cols["raw"].append(raw)
                cols["fields"].append(fields)
        if cols["run_id"]:
            yield pd.DataFrame(cols)


def with_page_shape(pages: DataFrame) -> DataFrame:
    """Add ``shape`` and ``elements`` (see :func:`page_shape`) and ``good``:
    the page answered 200 with a valid JSON body."""
    shaped = pages.withColumn("_shape", page_shape_udf(F.col("body")))
    good = (F.col("http_status") == 200) & (F.col("_shape.shape") != INVALID)
    return shaped.select(
        *[c for c in pages.columns],
        F.col("_shape.shape").alias("shape"),
        F.col("_shape.elements").alias("elements"),
        F.coalesce(good, F.lit(False)).alias("good"),
    ).drop("_shape")


def page_elements(array_pages: DataFrame) -> DataFrame:
    """One row per element of valid JSON array pages (``{}`` pages give none).

    Input columns: run_id, feed, page_id, page_offset, body.  Output follows
    :data:`ELEMENT_SCHEMA`; ``record_pos`` is page_offset plus the element index.
    """
    cols = array_pages.select("run_id", "feed", "page_id", "page_offset", "body")
    return cols.mapInPandas(_explode_pages, ELEMENT_SCHEMA)
