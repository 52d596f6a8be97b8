"""Removal of long passages that occur more than once, by sorting suffixes.

A byte is removed if a string of ``LENGTH`` bytes that also starts anywhere
else covers it.  Sorting a suffix for every byte would move the corpus many
times over, so suffixes are sorted for runs of neighbouring starts at once:

1. Every string of ``LENGTH`` bytes has an anchor, the ``SEED_BYTES``-byte
   piece with the least hash, which depends on nothing but the string.  Starts
   that share an anchor form a run.  A run whose whole text occurs twice is
   repeated; one whose anchor piece occurs once is not; the rest is open.
2. Open runs are cut into blocks of ``BLOCK`` starts on a grid laid from the
   anchor, and judged likewise by the text all their strings share.
3. Blocks still open are judged start by start.

Each step sorts its suffixes by their leading bytes, then by fingerprints of
what follows: sampled splitters deal them over ranges, each range is sorted
column by column, and every suffix is compared with its neighbours, across
the borders of ranges too.  No group is ever gathered, so a passage that a
third of all documents share is spread over as many ranges as it fills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.staging import staged, text_or_empty

LENGTH, SEED_BYTES, BLOCK = 400, 160, 16
#: Starts of a long text that are looked at together.
CHUNK = 1 << 20
U = np.uint64
SUFFIXES = "lead long, core long, full long, id long, text_key long, anchor int, first int, last int"
STEP = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


TABLES: dict[str, np.ndarray] = {}


def tables() -> dict[str, np.ndarray]:
    """A random value per byte, and the powers of the rolling hash and of its inverse."""
    if not TABLES:
        powers = np.full((2, CHUNK + 4 * LENGTH), 1, dtype=U)
        powers[0, 1:], powers[1, 1:] = STEP, pow(STEP, -1, 1 << 64)
        TABLES["up"], TABLES["down"] = np.cumprod(powers, axis=1, dtype=U)
        TABLES["byte"] = _mixed(np.arange(1, 257, dtype=U) * U(STEP)) | U(1)
    return TABLES


class Part:
    """A part of a text with the hash of any string in it at hand."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data + bytes(8), dtype=np.uint8)
        t = tables()
        self.sums = np.zeros(len(data) + 1, dtype=U)
        np.cumsum(t["byte"][self.bytes[:-8]] * t["up"][: len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * tables()["down"][start] + (end - start).astype(U))

    def leads(self, start: np.ndarray) -> np.ndarray:
        """The first seven bytes at each start as a number that sorts like them."""
        lead = np.zeros(len(start), dtype=np.int64)
        for i in range(7):
            lead = lead << 8 | self.bytes[start + i]
        return lead


def anchored_runs(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of starts with one anchor: lead, core, full, anchor, first, last."""
    for base in range(0, len(data) - LENGTH + 1, CHUNK):
        part = Part(data[base : base + CHUNK + LENGTH - 1])
        n = len(part.sums) - 1
        low = U(2 * CHUNK - 1)
        at = np.arange(n - SEED_BYTES + 1)
        least = (part.hashes(at, at + SEED_BYTES) & ~low) | at.astype(U)
        width, done = LENGTH - SEED_BYTES + 1, 1
        while done < width:  # the minimum over each string's pieces, doubling the reach
            more = min(done, width - done)
            least = np.minimum(least[:-more], least[more:])
            done += more
        anchors = (least & low).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
        last = np.concatenate((first[1:] - 1, [len(anchors) - 1]))
        anchor = anchors[first]
        core = part.hashes(anchor, anchor + SEED_BYTES)
        yield part.leads(anchor), core, part.hashes(first, last + LENGTH), base + anchor, base + first, base + last


def finer_runs(data: bytes, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut runs into blocks of ``width`` starts, counted from their anchor."""
    low, high = (anchor - last) // width, (anchor - first) // width
    count = high - low + 1
    anchor = np.repeat(anchor, count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    last, first = anchor - nth * width, anchor - nth * width - width + 1
    runs = np.unique(np.stack((first, last)), axis=1)  # blocks that several anchors open count once
    for base in range(0, len(data), CHUNK):
        first, last = runs[:, (runs[0] >= base) & (runs[0] < base + CHUNK)] if base else runs[:, runs[0] < CHUNK]
        if not len(first):
            continue
        part = Part(data[base : base + CHUNK + 2 * LENGTH])
        # A block that juts out of the text is judged by its starts inside; its
        # full text then equals only that of blocks cut off in the same way.
        f, l = np.maximum(first, 0), np.minimum(last, len(data) - LENGTH)
        missing = (f - first) * 2 * width + last - l
        inside = f <= l
        f, l, shared = f[inside] - base, l[inside] - base, (last[inside] - base, first[inside] + LENGTH - base)
        full = part.hashes(f, l + LENGTH) + missing[inside].astype(U)
        yield part.leads(shared[0]), part.hashes(*shared), full, l + base, f + base, l + base


def _suffix_batch(found: list[tuple], ids: list) -> pa.RecordBatch:
    names = [c.split()[0] for c in SUFFIXES.split(", ")]
    columns = [np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(6)]
    counts = [len(f[0]) for f in found]
    who = np.repeat(np.arange(len(found)), counts)
    own = [pa.array([i[k] for i in ids], pa.int64()).take(pa.array(who)) for k in (0, 1)]
    long = [pa.array(c.astype(U).view(np.int64)) for c in columns[:3]]
    return pa.RecordBatch.from_arrays([*long, *own, *(pa.array(c.astype(np.int32)) for c in columns[3:])], names)


def repeated_runs(suffixes: DataFrame, label: str) -> DataFrame:
    """Judge suffix rows by their neighbours in sorted order.

    A run is ``repeated`` if a neighbour has the same full text, and ``open`` if
    one shares its core but not its full text.  A repeated run may be open too:
    runs that differ from it may still share some of its strings, and meet them
    in the next step through one of its copies.
    """
    keys = ["lead", "core", "full"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(table: pa.Table, before: tuple | None, after: tuple | None, edge_first: bool, edge_last: bool) -> pa.Table:
            k = np.stack([table[c].to_numpy() for c in keys])
            same = np.zeros((2, k.shape[1] + 1), dtype=bool)  # with the row before: core, full
            inner = k[:, 1:] == k[:, :-1]
            same[0, 1:-1], same[1, 1:-1] = inner[:2].all(0), inner.all(0)
            for at, other in ((0, before), (-1, after)):
                if other is not None:
                    equal = k[:, at] == other
                    same[:, at] = equal[:2].all(), equal.all()
            near = same[0] & ~same[1]  # one core, two texts
            repeated, apart = same[1, 1:] | same[1, :-1], near[1:] | near[:-1]
            edge = np.zeros(len(repeated), dtype=bool)
            edge[0] |= edge_first
            edge[-1] |= edge_last
            for name, column in (("repeated", repeated), ("open", apart), ("edge", edge)):
                table = table.append_column(name, pa.array(column))
            return table.filter(pa.array(edge | repeated | apart)).combine_chunks()

        held, before, first = None, None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if held is not None:
                after = np.array([table[c][0].as_py() for c in keys])
                yield from judged(held, before, after, first, False).to_batches()
                before, first = np.array([held[c][-1].as_py() for c in keys]), False
            held = table
        if held is not None:
            yield from judged(held, before, None, first, True).to_batches()

    ranges = suffixes.repartitionByRange(*keys, "id", "first").sortWithinPartitions(*keys, "id", "first")
    found = staged(ranges.mapInArrow(compare, SUFFIXES + ", repeated boolean, open boolean, edge boolean"), label)
    # The two outermost rows of each range meet those of the other ranges here.
    edges = found.where("edge")
    count = lambda *by: edges.groupBy(*by).count()
    full = count(*keys).withColumnRenamed("count", "full_count")
    core = count("lead", "core").withColumnRenamed("count", "core_count")
    settled = (
        edges.join(full, keys)
        .join(core, ["lead", "core"])
        .withColumn("repeated", F.col("repeated") | (F.col("full_count") > 1))
        .withColumn("open", F.col("open") | (F.col("core_count") > F.col("full_count")))
    )
    columns = ["id", "text_key", "anchor", "first", "last", "repeated", "open"]
    return found.where("not edge").select(*columns).unionByName(settled.select(*columns))


def _packed(docs: DataFrame) -> DataFrame:
    """``id``, ``text_key`` and the compressed UTF-8 text, which is what joins by document move."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = pa.array([coder.compress(t.as_py()) for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], ["id", "text_key", "packed"])

    return docs.mapInArrow(pack, "id long, text_key long, packed binary")


def _with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join each text with the list of its runs."""
    lists = runs.groupBy("id", "text_key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    lists = lists.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "runs")
    return texts.join(lists, texts["id"].eqNullSafe(F.col("_id")) & (texts["text_key"] == F.col("_key")), how).drop("_id", "_key")


def _run_arrays(runs: pa.ListScalar) -> list[np.ndarray]:
    values = runs.values
    return [values.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("anchor", "first", "last")]


def _finer(open_texts: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in ("id", "text_key", "packed", "runs")}
                found = list(finer_runs(decoder.decompress(row["packed"].as_py()), *_run_arrays(row["runs"]), width))
                if found:
                    yield _suffix_batch(found, [(row["id"].as_py(), row["text_key"].as_py())] * len(found))

    return open_texts.select("id", "text_key", "packed", "runs").mapInArrow(cut, SUFFIXES)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated passages out of every text.

    Returns per row of ``docs``: ``id``, ``n_bytes``, ``spans`` (removed runs
    as start and end in bytes) and ``kept``, the bytes that remain.  Strings
    are judged on the input: all copies of a passage go.  A null text is
    empty; texts shorter than ``LENGTH`` bytes stay whole.  Repeated rows are
    copies of each other.
    """
    text = text_or_empty(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, key, data in zip(*(batch.column(n) for n in range(3))):
                for runs in anchored_runs(data.as_py()):
                    found.append(runs)
                    ids.append((doc_id.as_py(), key.as_py()))
            yield _suffix_batch(found, ids)

    runs = repeated_runs(texts.mapInArrow(anchored, SUFFIXES), "anchored-runs")
    repeated = [runs.where("repeated")]
    open_texts = _packed(texts)
    for width in (BLOCK, 1):
        open_texts = staged(_with_runs(open_texts.drop("runs"), runs.where("open"), "inner"), "open-texts")
        runs = repeated_runs(_finer(open_texts, width), f"runs-of-{width}")
        repeated.append(runs.where("repeated"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = zstandard.ZstdDecompressor()
        for batch in batches:
            out = []
            for doc_id, packed, runs in zip(*(batch.column(n) for n in ("id", "packed", "runs"))):
                data = decoder.decompress(packed.as_py())
                spans = merged_spans(*_run_arrays(runs)[1:]) if runs.is_valid else []
                ends = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                out.append({"id": doc_id.as_py(), "n_bytes": len(data), "spans": [{"start": a, "end": b} for a, b in spans], "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema=CUT)

    every = _with_runs(_packed(texts), repeated[0].unionByName(repeated[1]).unionByName(repeated[2]), "left")
    return every.select("id", "packed", "runs").mapInArrow(cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


CUT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def merged_spans(first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the strings that start from ``first`` to ``last``."""
    order = np.argsort(first)
    start, end = first[order], np.maximum.accumulate(last[order] + LENGTH)
    opens = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
    return list(zip(start[opens].tolist(), end[np.concatenate((opens[1:] - 1, [len(end) - 1]))].tolist()))
