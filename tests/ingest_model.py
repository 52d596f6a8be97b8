"""A plain-Python model of loading landed pages, written from the load rules.

It is deliberately naive (one page at a time, one record at a time) and
serves as the brute-force answer the Spark jobs are compared against.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from vitalframe.schemas import FEEDS

NUMBER = re.compile(r"[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?")
INFINITY = re.compile(r"[+-]?(?:inf|infinity)", re.IGNORECASE)


class Num(str):
    """A JSON number kept as the text it was written with."""


def _strict(name):
    raise ValueError(name)


def parse(body):
    return json.loads(body, parse_constant=_strict, parse_float=Num, parse_int=Num)


def page_kind(status, body):
    if status != 200 or body is None:
        return "failed", None
    try:
        v = parse(body)
    except ValueError:
        return "failed", None
    if isinstance(v, list):
        return ("array" if v else "empty"), v
    if isinstance(v, dict) and not v:
        return "empty", None
    return "other", None


def field_text(v):
    if v is None or isinstance(v, str):
        return v  # Num is a str subclass holding the number's text
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def clean_count(v, kind):
    """(value, violation, infinite)"""
    if v is None:
        return None, False, False
    s = v.replace(",", "").strip()
    if NUMBER.fullmatch(s):
        d = float(s)
        if math.isinf(d):
            return None, False, True
        t = math.trunc(d)
        lo, hi = (-(2**31), 2**31 - 1) if kind == "int" else (-(2**63), 2**63 - 1)
        if lo <= t <= hi:
            return t, False, False
        return None, True, False
    if INFINITY.fullmatch(s):
        return None, False, True
    return None, False, False


def clean_decimal(v):
    if v is None:
        return None, False, False
    s = v.replace(",", "").strip()
    if not NUMBER.fullmatch(s):
        return None, False, False
    if not math.isfinite(float(s)):
        return None, False, False
    try:
        q = Decimal(s.replace("_", "")).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True, False
    if abs(q) >= 10**12:
        return None, True, False
    return q, False, False


def clean_date(v):
    if v is None or v == "":
        return None, False, False
    head = v[:10]
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        try:
            return dt.date.fromisoformat(head), False, False
        except ValueError:
            pass
    return None, True, False


def clean_text(v, limit):
    if v is None or limit is None or len(v) <= limit:
        return v, False, False
    if v[limit:].strip(" ") == "":
        return v[:limit], False, False
    return v, True, False


def type_record(spec, element):
    """(row_error, violation, {column: value})"""
    if not isinstance(element, dict):
        return "not_object", False, {f.column: None for f in spec.fields}
    values, violation, infinite = {}, False, False
    for f in spec.fields:
        key = next((k for k in f.keys if k in element), f.keys[-1])
        raw = field_text(element.get(key))
        if f.kind == "date":
            out = clean_date(raw)
        elif f.kind in ("int", "bigint"):
            out = clean_count(raw, f.kind)
        elif f.kind == "decimal":
            out = clean_decimal(raw)
        else:
            out = clean_text(raw, f.limit)
        values[f.column] = out[0]
        violation |= out[1]
        infinite |= out[2]
    if infinite:
        return "infinite", False, values
    return None, violation, values


def load(pages, batch_size=1000, max_rows=None):
    """Model of a load over landed page rows (dicts).

    Returns (outcomes, typed) where outcomes maps (run_id, feed) to
    (pages, fetched, inserted, failed, status) and typed maps (run_id, feed)
    to a list of dicts with record_pos, batch_no, row_error, violation,
    loads, reason, element and the typed columns.
    """
    seen, distinct = set(), []
    for p in pages:
        if p["page_id"] in seen:
            continue
        seen.add(p["page_id"])
        if max_rows is not None and p["page_offset"] >= max_rows:
            continue
        distinct.append(p)
    fetches = {}
    for p in distinct:
        fetches.setdefault((p["run_id"], p["feed"]), []).append(p)
    outcomes, typed = {}, {}
    for key, fpages in fetches.items():
        kinds = [(p, *page_kind(p["http_status"], p["body"])) for p in sorted(fpages, key=lambda p: p["page_offset"])]
        n_pages = len(fpages)
        if any(k == "other" for _, k, _ in kinds):
            outcomes[key] = (n_pages, 0, 0, 0, "FAILED")
            continue
        if all(k in ("failed", "empty") for _, k, _ in kinds):
            outcomes[key] = (n_pages, 0, 0, 0, "NO_DATA")
            continue
        if any(k == "failed" for _, k, _ in kinds):
            outcomes[key] = (n_pages, 0, 0, 0, "FAILED")
            continue
        spec = FEEDS[key[1]]
        rows = []
        for p, k, elements in kinds:
            if k != "array":
                continue
            for i, e in enumerate(elements):
                pos = p["page_offset"] + i
                if max_rows is not None and pos >= max_rows:
                    continue
                err, viol, values = type_record(spec, e)
                rows.append(dict(record_pos=pos, batch_no=pos // batch_size, row_error=err, violation=viol, element=e, **values))
        bad_batches = {r["batch_no"] for r in rows if r["violation"]}
        for r in rows:
            r["loads"] = r["row_error"] is None and r["batch_no"] not in bad_batches
            r["reason"] = (
                r["row_error"] if r["row_error"] else
                "batch_violation" if r["violation"] else
                "batch_rolled_back" if not r["loads"] else None
            )
        failed = sum(1 for r in rows if not r["loads"])
        outcomes[key] = (n_pages, len(rows), len(rows) - failed, failed, "SUCCESS" if failed == 0 else "PARTIAL")
        typed[key] = rows
    return outcomes, typed
