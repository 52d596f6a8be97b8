"""Texts, groups and label counts at the edge of what a corpus holds; all rows are made up for the tests."""

from __future__ import annotations

import os
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalframe.llm import sharding
from vitalframe.llm.byte_bpe import ByteBpe
from vitalframe.llm.quality import fit_quality, good_documents, quality_scores


def test_a_group_with_much_of_the_bytes_keeps_the_driver_small(spark, monkeypatch):
    n = 250_000
    rows = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("key"), F.when(F.col("id") == 7, n * 30).otherwise(F.col("id") % 1999 + 1).alias("size"))
    groups = rows.persist()
    met, cells = [], sharding._cells

    def counted(*args):
        found = cells(*args)
        met.append(len(found))
        return found

    monkeypatch.setattr(sharding, "_cells", counted)
    cuts = sharding.minimax_cuts(groups, 24)
    assert met[0] <= 65_536 and sum(met[1:]) < 20_000
    plain = groups.orderBy("key").toPandas()
    ends = list(accumulate(plain["size"]))

    def fill(capacity):
        found, filled = [], 0
        for _ in range(24):
            at = bisect_right(ends, filled + capacity)
            found.append(at)
            if at == len(ends):
                return found
            filled = ends[at - 1] if at else 0
        return None

    low, high = int(plain["size"].max()), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(middle) else (middle + 1, high)
    begins = [plain["key"][at] if at < n else "g" for at in fill(low)[:-1]]
    shard = lambda starts: np.searchsorted(np.array(starts), plain["key"].to_numpy().astype(str), side="right")
    assert (shard(cuts) == shard(begins)).all()
    groups.unpersist()


@pytest.fixture(scope="module")
def coder():
    return ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("sign", [" ", "\n", "a", "é", "7", "."])
def test_a_million_equal_signs_come_back(coder, sign):
    text = "start " + sign * 1_000_000 + "x"
    assert coder.decode(coder.encode(text)).decode() == text


@pytest.mark.parametrize("tail", ["", "x", " x", "\nx", "7", "."])
@pytest.mark.parametrize("blank", [" ", "\n", " \n", "　"])
def test_long_blanks_keep_their_tokens(coder, blank, tail):
    for size in (9_998, 10_000, 12_001):
        text = "ab" + (blank * size)[:size] + tail
        assert coder.encode(text) == coder.encoding.encode_ordinary(text)


SCHEMA = "doc_id long, text string"
LABELS = "doc_id long, quality int"


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1), (2, 0)], 0.75), ([(0, 0), (1, 0)], 0.25), ([(0, None), (9, 1)], 0.5)])
def test_without_enough_labels_every_text_scores_the_same(spark, labels, score):
    docs = spark.createDataFrame([(0, "one text"), (1, ""), (2, None), (3, "another one")], SCHEMA)
    scores = quality_scores(docs, fit_quality(docs, spark.createDataFrame(labels, LABELS))).collect()
    assert len(scores) == 4 and all(abs(r.score - score) < 1e-9 for r in scores)


def test_a_few_labels_of_either_kind_are_enough(spark):
    good = ["the committee met on monday and agreed on the plan", "in spring the river rises and the fields turn green"]
    bad = ["zxq zxq 00 zxq $$ zxq 11 zxq", "zxq $$ 00 zxq zxq 22 $$ zxq"]
    docs = spark.createDataFrame(list(enumerate((good + bad) * 3)), SCHEMA)
    model = fit_quality(docs, spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(12)], LABELS))
    assert {r.id % 4 < 2 for r in quality_scores(docs, model).where("score >= 0.5").collect()} == {True}


def test_an_empty_corpus_stays_empty(spark):
    docs = spark.createDataFrame([], SCHEMA)
    model = fit_quality(docs, spark.createDataFrame([(1, 1)], LABELS))
    assert not quality_scores(docs, model).collect() and not good_documents(docs, model).collect()
