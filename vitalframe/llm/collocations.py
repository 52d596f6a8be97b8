"""Phrases whose words keep company: counts from suffix subtrees over groups of prefixes, scored against chance."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions.exact import int_div
from vitalframe.llm.staging import staged

#: Words of the longest phrase, and so the depth of the subtrees.
DEPTH = 5
#: Distinct suffixes that one subtree group should hold.
BUDGET = 400_000
#: Entries a task counts before it hands them on.
HELD = 300_000
#: Hashed counters: 2 ** CELL_BITS for word pairs and as many for triples, handed on in blocks of 2 ** BLOCK_BITS.
CELL_BITS, BLOCK_BITS = 24, 16
#: One sign stands for every end of a piece; the signs it stands for never occur in words.
STOP = b"."
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
#: Words whose hashes a task remembers, and pairs that it gathers before it counts them.
REMEMBERED = 1 << 20


def words_of(text: bytes) -> list[bytes]:
    """Words of a text in order, A-Z lower-cased, with ``STOP`` between its pieces."""
    return text.translate(PLAIN).replace(STOP, b" . ").split(b" ")


class RunHashes(dict):
    """64-bit hashes of words, remembered; a piece's end hashes to 0."""

    def __init__(self, lang: str):
        super().__init__({STOP: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode())

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self[STOP] = 0
        found = self[word] = xxhash.xxh64_intdigest(word, self.seed) or 1
        return found

    def cells(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counters of each pair of neighbours and of each triple, and which pairs lie in one piece."""
        h = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
        triples = pairs[:-1] * np.uint64(0x165667B19E3779F9) + h[2:]
        cell = lambda x: ((x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        return cell(pairs), cell(triples) + (1 << CELL_BITS), (h[:-1] != 0) & (h[1:] != 0)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            words = [w for w in words_of(text.as_py()) if w]
            if words:
                yield lang.as_py(), words


def _counted(counts: Counter) -> pa.RecordBatch:
    keys = list(counts)
    columns = [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1].decode() for k in keys], pa.string()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def word_and_run_counts(texts: DataFrame, least: int) -> tuple[DataFrame, bytes]:
    """Occurrences of each word (``lang``, ``phrase``, ``n``), and a bit for each
    counter of word pairs and triples that reaches ``least``.

    Runs of words share counters, so a frequent one always has its bit; the bits
    only keep most others out of the shuffle.  They take 4 MB whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, RunHashes] = {}
        words, runs, waiting = Counter(), np.zeros(2 << CELL_BITS, np.uint8), []
        top = min(least, 255)

        def settle() -> None:
            cells, n = np.unique(np.concatenate(waiting), return_counts=True)
            runs[cells] = np.minimum(runs[cells] + n, top)
            waiting.clear()

        def rows() -> pa.RecordBatch:
            out = _counted(words)
            words.clear()
            return pa.RecordBatch.from_arrays([*out.columns, pa.nulls(len(out), pa.int32()), pa.nulls(len(out), pa.binary())], names)

        names, held = ["lang", "phrase", "n", "block", "cells"], 0
        for lang, found in _texts(batches):
            for word, n in Counter(found).items():
                words[lang, word] += n
            pairs, triples, whole = hashes.setdefault(lang, RunHashes(lang)).cells(found)
            waiting += [pairs[whole], triples[whole[:-1] & whole[1:]]]
            held += 2 * len(pairs)
            if held > 2 * REMEMBERED:
                settle()
                held = 0
            if len(words) > HELD:
                yield rows()
        if waiting:
            settle()
        yield rows()
        blocks = runs.reshape(-1, 1 << BLOCK_BITS)
        for b in np.flatnonzero(blocks.any(1)):
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.string()), pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()), pa.array([b], pa.int32()), pa.array([zstandard.compress(blocks[b].tobytes(), 1)])], names)

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(1 << BLOCK_BITS, np.int64)
        for cells in group["cells"]:
            total += np.frombuffer(zstandard.decompress(cells.as_py()), np.uint8)
        return pa.table({"block": group["block"][:1], "bits": pa.array([np.packbits(total >= min(least, 255)).tobytes()])})

    counted = staged(texts.mapInArrow(count, "lang string, phrase string, n long, block int, cells binary"), "word-counts")
    words = counted.where("block is null").where(F.col("phrase") != STOP.decode()).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    bits = bytearray(2 << CELL_BITS - 3)
    size = 1 << BLOCK_BITS - 3
    for row in counted.where("block is not null").select("block", "cells").groupBy("block").applyInArrow(add, "block int, bits binary").collect():
        bits[row["block"] * size : (row["block"] + 1) * size] = row["bits"]
    return words, bytes(bits)


def phrase_suffixes(texts: DataFrame, bits: bytes, depth: int = DEPTH) -> DataFrame:
    """Distinct runs of 2 to ``depth`` words that start somewhere in a piece, with their number ``n``.

    A run ends before the first pair or triple of words that is surely rare: no
    frequent phrase goes past it.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        hashes: dict[str, RunHashes] = {}
        found: Counter = Counter()
        for lang, words in _texts(batches):
            pairs, triples, whole = hashes.setdefault(lang, RunHashes(lang)).cells(words)
            on = whole & frequent[pairs]
            length, ahead, longer = on.astype(np.int64), on, on[1:] & frequent[triples]
            for step in range(1, depth - 1):
                ahead = ahead[:-1] & longer[step - 1 :]
                length[: len(ahead)] += ahead
            starts = np.flatnonzero(length)
            for i, n in zip(starts.tolist(), length[starts].tolist()):
                found[lang, b" ".join(words[i : i + n + 1])] += 1
            if len(found) > HELD:
                yield _counted(found)
                found.clear()
        yield _counted(found)

    runs = texts.mapInArrow(suffixes, "lang string, phrase string, n long")
    return runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def subtree_groups(suffixes: DataFrame, budget: int = BUDGET, depth: int = DEPTH) -> DataFrame:
    """Give every suffix the ``lead`` (words of its prefix) and ``part`` of its subtree group.

    Prefixes start as single words; those with more than ``budget`` suffixes are
    told apart by one word more.  Prefixes are then filled into groups up to the
    budget, so no group holds more than twice as many suffixes.  ``suffixes`` must be
    a stored table.
    """
    prefix = lambda n: F.substring_index("phrase", " ", n)
    led = suffixes.withColumn("lead", F.lit(1))
    for words in range(1, depth):
        heavy = led.where(F.col("lead") == words).groupBy("lang", prefix(words).alias("_prefix")).count().where(F.col("count") > budget)
        heavy = staged(heavy.select(F.col("lang").alias("_lang"), "_prefix"), "heavy-prefixes")
        if heavy.isEmpty():
            break
        longer = led.join(heavy, (F.col("lang") == F.col("_lang")) & (prefix(words) == F.col("_prefix")), "left")
        led = longer.withColumn("lead", F.when((F.col("lead") == words) & F.col("_prefix").isNotNull(), words + 1).otherwise(F.col("lead"))).drop("_lang", "_prefix")
    led = led.withColumn("prefix", F.expr("substring_index(phrase, ' ', lead)"))
    cell = F.pmod(F.xxhash64("lang", "prefix"), F.lit(1 << 16))
    # A cell's prefixes are filled in order: the running total tells the group.
    sizes = led.groupBy("lang", "prefix", "lead").agg(F.count(F.lit(1)).alias("_size")).withColumn("_cell", F.pmod(cell, F.lit(64)))
    before = Window.partitionBy("_cell").orderBy("lang", "prefix", "lead").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.concat_ws("-", "_cell", F.floor((F.sum("_size").over(before) - F.col("_size")) / budget))
    placed = sizes.select(F.col("lang").alias("_lang"), F.col("prefix").alias("_prefix"), F.col("lead").alias("_lead"), part.alias("part"))
    same = (F.col("lang") == F.col("_lang")) & (F.col("prefix") == F.col("_prefix")) & (F.col("lead") == F.col("_lead"))
    return led.join(placed, same).select("lang", "phrase", "n", "lead", "part")


def phrase_counts(suffixes: DataFrame, least: int, budget: int = BUDGET, depth: int = DEPTH) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of all phrases of 2 to ``depth`` words with ``least`` occurrences."""

    def subtrees(group: pa.Table) -> pa.Table:
        rows = sorted((lang, phrase.split(" "), n, lead) for lang, phrase, n, lead in zip(*(group[c].to_pylist() for c in ("lang", "phrase", "n", "lead"))))
        found: list[tuple[str, str, int]] = []
        path: list[str] = []
        totals: list[int] = []
        at_lang, at_lead = None, 1

        def close(upto: int) -> None:
            # A node's total is known once its last leaf is passed.  Nodes above the group's prefix go on in other groups.
            while len(path) > upto:
                n = totals.pop()
                if len(path) > 1 and (n >= least or len(path) < at_lead):
                    found.append((at_lang, " ".join(path), n))
                path.pop()
                if totals:
                    totals[-1] += n

        for lang, words, n, lead in rows:
            common = 0
            if lang == at_lang:
                while common < len(path) and common < len(words) and path[common] == words[common]:
                    common += 1
            close(common)
            at_lang, at_lead = lang, lead
            for word in words[common:]:
                path.append(word)
                totals.append(0)
            totals[-1] += n
        close(0)
        return pa.table([pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "n"])

    counted = subtree_groups(suffixes, budget, depth).groupBy("part").applyInArrow(subtrees, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang", budget: int = BUDGET) -> DataFrame:
    """The phrases of each language that occur most above chance.

    Words are runs of anything but blanks, A-Z lower-cased; phrases of 2 to 5
    words never cross ``. , ; : ! ?`` or a line's end.  Returns ``lang``, ``rank``,
    ``phrase``, its occurrences ``a``, those of the two parts of its weakest cut ``l``
    and ``r``, the language's words ``n`` and ``score``: floor(1000 a n / (l r)).
    Phrases with fewer than ``least`` occurrences and phrases that only occur inside
    one longer phrase are left out.

    A null language is ``und``.  Null and empty texts have no words; repeated
    rows count each time; texts may have any length; an empty table gives an
    empty result.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    words, bits = word_and_run_counts(texts, least)
    words = staged(words, "words")
    phrases = staged(phrase_counts(staged(phrase_suffixes(texts, bits), "suffixes"), least, budget), "phrases")

    parts = F.split("phrase", " ")
    size = F.size(parts)
    join = lambda start, length: F.array_join(F.slice(parts, start, length), " ")
    # A phrase that holds another as often as that occurs makes it needless; one more word is enough to look for.
    inner = phrases.where(size > 2).select("lang", "n", F.explode(F.array(join(F.lit(1), size - 1), join(F.lit(2), size - 1))).alias("phrase")).distinct()
    kept = phrases.join(inner, ["lang", "phrase", "n"], "left_anti")

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", join(F.lit(1), F.col("k")).alias("_left"), join(F.col("k") + 1, size - F.col("k")).alias("_right")
    )
    counts = staged(phrases.unionByName(words.where(F.col("n") >= least)), "phrase-counts")
    of = lambda side, name: counts.select(F.col("lang").alias(f"_{name}_lang"), F.col("phrase").alias(f"_{name}_phrase"), F.col("n").alias(name))
    same = lambda side, name: (F.col("lang") == F.col(f"_{name}_lang")) & (F.col(side) == F.col(f"_{name}_phrase"))
    cuts = cuts.join(of("_left", "l"), same("_left", "l")).join(of("_right", "r"), same("_right", "r"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("_total")).withColumnRenamed("lang", "_in")
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    cuts = cuts.join(totals, F.col("lang") == F.col("_in")).withColumn("score", int_div(wide("a") * F.lit(1000) * wide("_total"), wide("l") * wide("r")).cast("long"))
    weakest = cuts.groupBy("lang", "phrase", "a", "_total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("_total").alias("n"), "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
