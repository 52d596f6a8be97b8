"""One pass over a page body validates it and splits it, however deep it is nested (bodies made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given
from hypothesis import strategies as st

from vitalframe.plans.ingest import FeedLoad
from vitalframe.schemas import FEED_PAGES
from vitalframe.sources.json_pages import ARRAY, EMPTY, INVALID, OTHER, _end_of_value, page_shape, parse_page

VALUES = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(), lambda v: st.lists(v, max_size=4) | st.dictionaries(st.text(), v, max_size=4), max_leaves=20)


def _valid(text):
    def refuse(name):
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=refuse)
        return True
    except ValueError:
        return False


@given(VALUES, st.booleans(), st.integers(0, 200), st.sampled_from(["", ",", "]", "}", '"', "x", ":", "\\", "1", " ", "\n", "\x01", "NaN"]))
def test_both_scanners_accept_what_is_json(value, ascii_only, at, inserted):
    text = json.dumps(value, ensure_ascii=ascii_only)
    for body in (text, text[:at] + inserted + text[at:], text[:at]):
        try:
            whole = not body[_end_of_value(body, 0) :].strip(" \t\n\r")
        except ValueError:
            whole = False
        assert whole == _valid(body)
        shape, elements = parse_page(body)
        assert (shape != INVALID) == _valid(body) and (shape, len(elements)) == page_shape(body)


def test_elements_keep_their_text():
    body = ' [ {"a": 1.50, "b": [1, {"c":2}], "a": "x\\u00e9"} , 5,null,\n[1 ,2]] '
    assert parse_page(body) == (ARRAY, [(0, '{"a": 1.50, "b": [1, {"c":2}], "a": "x\\u00e9"}', True, {"a": "xé", "b": '[1, {"c":2}]'}), (1, "5", False, None), (2, "null", False, None), (3, "[1 ,2]", False, None)])
    assert [parse_page(b)[0] for b in (None, "", "[]", "{}", "3", '{"a":1}', "[1,]", "[1] 2", "[1", "[NaN]")] == [INVALID, INVALID, EMPTY, EMPTY, OTHER, OTHER, INVALID, INVALID, INVALID, INVALID]


def test_deep_nesting_is_valid():
    deep = "[" * 200_000 + "]" * 200_000
    shape, elements = parse_page(f'[{{"a": {deep}, "b": "x"}}, {deep}]')
    assert shape == ARRAY and elements[0][3] == {"a": deep, "b": "x"} and elements[1][1:] == (deep, False, None)
    assert parse_page(f'[{{"a": {deep[:-1]}}}]')[0] == INVALID and parse_page('{"a": ' + deep + "}")[0] == OTHER
    assert page_shape(f"[{deep}]") == (ARRAY, 1)


def test_outputs_share_one_parse(spark):
    rows = [(1, 1, "covid_deaths", "e", 0, dt.datetime(2024, 1, 1), 200, None, '[{"state": "a"}]')]
    load = FeedLoad(spark.createDataFrame(rows, FEED_PAGES))
    plans = [load.status, load.typed("covid_deaths"), load.outcomes(), load.id_ranges("covid_deaths")]
    for plan in plans:
        text = plan._jdf.queryExecution().explainString(plan.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
        assert "MapInArrow" not in text and "MapInPandas" not in text and "ArrowEvalPython" not in text
