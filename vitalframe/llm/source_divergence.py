"""How far the word use of each source lies from that of every other source and of its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions.exact import int_div
from vitalframe.llm.staging import staged, text_or_empty

#: Probabilities are counted in units of one over this; PRIOR occurrences are added to each term.
SCALE, PRIOR = 1_000_000_000, 5
#: Terms of a language that one pair task compares, about.
SLICE = 65_536
#: Terms of a group that a task counts before it hands them on, and rows that it hands on together.
HELD, SENT = 100_000, 10_000
COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
#: Terms are runs of letters and of signs beyond ASCII; everything else parts them.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def group_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the terms of ``lang``, ``source``, ``text`` rows, one group of a batch after the other.

    Only one group's terms are held at a time, so memory doesn't grow with the
    number of sources or the rows that Spark puts in a batch.
    """
    columns: list[list] = [[] for _ in COUNTED]

    def handed_on() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, COUNTED.types)], schema=COUNTED)
        for c in columns:
            c.clear()
        return out

    for batch in batches:
        groups: dict[tuple[str, str], list[int]] = {}
        for i, group in enumerate(zip(*(c.to_pylist() for c in batch.columns[:2]))):
            groups.setdefault(group, []).append(i)
        for group, rows in groups.items():
            n, held = Counter(), Counter()
            for i in rows:
                found = Counter(batch.column(2)[i].as_py().translate(LETTERS).split())
                n.update(found)
                held.update(found.keys())
                if len(n) > HELD or i == rows[-1]:
                    size = len(n) + 1
                    for c, values in zip(columns, ([group[0]] * size, [group[1]] * size, [*map(bytes.decode, n), None], [*n.values(), 0], [*map(held.__getitem__, n), 0])):
                        c += values
                    n, held = Counter(), Counter()
                    if len(columns[0]) > SENT:
                        yield handed_on()
    yield handed_on()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` that hold it.

    Groups without terms have one row with a null ``term``.
    """
    counted = docs.mapInArrow(group_counts, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE (count + PRIOR) / total), exact for counts of any size."""
    if len(counts) and counts.max() > 2**62 // SCALE - PRIOR:
        counts = counts.astype(object)
    return (1 + (counts + PRIOR) * SCALE // total).astype(np.int64)


def gallop(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the common members of two sorted arrays, found by leaping through the longer one."""
    if len(a) > len(b):
        there, here = gallop(b, a)
        return here, there
    at = np.searchsorted(b, a)
    hit = at < len(b)
    hit[hit] = b[at[hit]] == a[hit]
    return np.flatnonzero(hit), at[hit]


def distance(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int]) -> tuple[int, int]:
    """Summed difference of shares over the terms that either group has, and the number of these terms.

    A group is its sorted terms, their counts and the total that shares refer to.
    """
    p, q = shares(*a[1:]), shares(*b[1:])
    none_a, none_b = (int(shares(np.zeros(1, np.int64), g[2])[0]) for g in (a, b))
    in_a, in_b = gallop(a[0], b[0])
    apart = int(np.abs(p[in_a] - q[in_b]).sum())
    apart += int(np.abs(np.delete(p, in_a) - none_b).sum()) + int(np.abs(np.delete(q, in_b) - none_a).sum())
    return apart, len(p) + len(q) - len(in_a)


def _share(count: F.Column, total: str) -> F.Column:
    return (int_div((count.cast("decimal(38,0)") + PRIOR) * F.lit(SCALE), F.col(total)) + 1).cast("long")


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", slice_terms: int = SLICE) -> DataFrame:
    """Compare the sources of each language by the terms that ``min_docs`` of its documents hold.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` has the distance to every other source of the language, farthest
    first; part ``term`` the ``top`` terms that the source uses more than its language.

    Null texts, languages and sources count as empty ones.  Repeated rows count
    each time; texts may have any length; a source without terms is compared
    like any other; an empty table gives an empty result.
    """
    rows = docs.select(text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source"), text_or_empty(text_col).cast("binary").alias("text"))
    counts = staged(term_counts(rows), "term-counts")
    vocabulary = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
    # Numbers are unique, not gapless: the written table keeps them.
    terms = staged(vocabulary.select(F.col("lang").alias("_lang"), F.col("term").alias("_term"), "lang_n", F.monotonically_increasing_id().alias("term_id")), "terms")
    kept = staged(counts.join(terms, (F.col("lang") == F.col("_lang")) & (F.col("term") == F.col("_term"))).select("lang", "source", "term", "n", "lang_n", "term_id"), "kept-terms")

    sizes = terms.groupBy("_lang").agg(F.count(F.lit(1)).alias("size"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).toDF("_l", "_s", "total")
    groups = counts.select("lang", "source").distinct().join(totals, (F.col("lang") == F.col("_l")) & (F.col("source") == F.col("_s")), "left").join(sizes, F.col("lang") == F.col("_lang"), "left")
    prior = PRIOR * F.coalesce("size", F.lit(0))
    groups = staged(groups.select("lang", "source", F.coalesce("size", F.lit(0)).alias("size"), (F.coalesce("total", F.lit(0)) + prior).alias("total"), (F.coalesce("lang_total", F.lit(0)) + prior).alias("lang_total")), "groups")

    # Each group's terms are cut into slices of bounded size, the same for all groups of a language.
    slices = F.greatest(F.ceil(F.col("size") / slice_terms), F.lit(1)).cast("int")
    lists = kept.join(groups.select("lang", "source", "size"), ["lang", "source"]).groupBy("lang", "source", F.pmod(F.xxhash64("term_id"), slices).cast("int").alias("slice")).agg(
        F.sort_array(F.collect_list(F.struct("term_id", "n"))).alias("found")
    )
    sliced = groups.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))).join(lists, ["lang", "source", "slice"], "left")
    group = F.struct(F.coalesce("found.term_id", F.array().cast("array<long>")).alias("terms"), F.coalesce("found.n", F.array().cast("array<long>")).alias("counts"), "total")
    sliced = staged(sliced.select("lang", "slice", "size", "source", group.alias("group")), "term-slices")
    other = sliced.select(F.col("lang").alias("_lang"), F.col("slice").alias("_slice"), F.col("source").alias("other"), F.col("group").alias("other_group"))
    pairs = sliced.join(other, (F.col("lang") == F.col("_lang")) & (F.col("slice") == F.col("_slice")) & (F.col("source") < F.col("other")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = lambda g: (g["terms"].values.to_numpy(), g["counts"].values.to_numpy(), g["total"].as_py())
        for batch in batches:
            size, ours, theirs = batch.columns[3:]
            # Without terms there is nothing to compare, and shares have no total.
            found = [distance(group(a), group(b)) if n.as_py() else (0, 0) for n, a, b in zip(size, ours, theirs)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array([f[k] for f in found], pa.int64()) for k in (0, 1))], ["lang", "source", "other", "apart", "terms"])

    compared = pairs.select("lang", "source", "other", "size", "group", "other_group").mapInArrow(compare, "lang string, source string, other string, apart long, terms long")
    summed = compared.groupBy("lang", "source", "other").agg(F.sum("apart").alias("apart"), F.sum("terms").alias("terms"))
    # Terms that neither group has differ by the same amount each.
    none = F.when(F.col("size") > 0, _share(F.lit(0), "total")).otherwise(0)
    absent = groups.select("lang", "source", "size", none.alias("none"))
    theirs = absent.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))
    value = F.col("apart") + (F.col("size") - F.col("terms")) * F.abs(F.col("none") - F.col("other_none"))
    priced = staged(summed.join(absent, ["lang", "source"]).join(theirs, ["lang", "other"]).select("lang", "source", "other", value.alias("value")), "distances")
    pair = priced.unionByName(priced.select("lang", F.col("source").alias("other"), F.col("other").alias("source"), "value")).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")

    more = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (_share(F.col("n"), "total") - _share(F.col("lang_n"), "lang_total")).alias("value")).where("value > 0")
    term = more.select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    leading = term.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pair.withColumn("rank", F.row_number().over(order)).unionByName(leading)
