"""Balanced shards of whole groups: the smallest largest shard over a fixed order."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.ranking import gapless_rank
from vitalframe.llm.staging import staged, text_or_empty

# Hex digits of the group key that the first histogram resolves, and that each
# closer look adds: 65,536 cells, then 256 within each cell still in doubt.
FIRST_DIGITS = 4
MORE_DIGITS = 2


def greedy_cuts(sizes: np.ndarray, shards: int, capacity: int) -> np.ndarray | None:
    """End positions of shards filled in order up to ``capacity``; None if more than ``shards`` are needed."""
    ends = np.cumsum(sizes)
    cuts, filled = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, filled + capacity, side="right"))
        cuts.append(at)
        if at == len(ends):
            return np.array(cuts + [at] * (shards - len(cuts)))
        if at == (cuts[-2] if len(cuts) > 1 else 0):
            return None
        filled = int(ends[at - 1])
    return None


def _least(fits: Callable[[int], bool], low: int, high: int) -> int:
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    return low


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which the ordered ``sizes`` fit into ``shards`` contiguous shards."""
    if not len(sizes):
        return 0
    low, high = max(int(sizes.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    return _least(lambda capacity: greedy_cuts(sizes, shards, capacity) is not None, low, high)


def surely_needed(sizes: np.ndarray, largest: np.ndarray, shards: int) -> int:
    """A capacity that ``shards`` can't do without, whatever the order of the groups inside each cell.

    A cell's largest group stays whole and lies where it suits best; the rest of
    the cell can be cut anywhere.  So a group that takes much of a shard counts
    in full, although its cell holds others.
    """
    ends = np.cumsum(sizes)

    def fits(capacity: int) -> bool:
        filled, waiting = 0, -1  # bytes in full shards; the cell whose largest group they left out
        for _ in range(shards):
            upto = filled + capacity
            at = int(np.searchsorted(ends, upto, side="right"))
            if at == len(ends):
                return True
            begin = int(ends[at - 1]) if at else 0
            group, loose = int(largest[at]), int(sizes[at] - largest[at])
            # A shard that begins in this cell has taken some of it before.
            here = upto - max(begin, filled)
            if filled > begin and waiting != at:
                filled = upto
            elif here >= group:
                filled = upto
            else:
                filled, waiting = min(upto, begin + loose), at
        return False

    return _least(fits, max(int(largest.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum()))


def _cells(groups: DataFrame, digits: int, inside: list[str] | None) -> dict[str, tuple[int, int, int]]:
    """Per key prefix of ``digits``: total size, largest group and number of groups."""
    prefix = F.substring("key", 1, digits)
    if inside is not None:
        groups = groups.where(F.substring("key", 1, digits - MORE_DIGITS).isin(inside))
    rows = groups.groupBy(prefix.alias("p")).agg(F.sum("size"), F.max("size"), F.count(F.lit(1))).collect()
    return {r[0]: (int(r[1]), int(r[2]), int(r[3])) for r in rows}


def minimax_cuts(groups: DataFrame, shards: int) -> list[str]:
    """Keys at which shards 1, 2, ... begin, over ``groups`` (``key`` hex, ``size``) in key order.

    The driver sees a histogram of key prefixes, never the groups.  Cells taken
    whole give a capacity that surely suffices; cells taken as divisible give
    one that is surely needed.  Every exact cut lies between the cuts of these
    two, so only the cells there are resolved further, until each holds one
    group.  The cuts then equal those of a search over all groups.
    """
    cells, digits = _cells(groups, FIRST_DIGITS, None), FIRST_DIGITS
    while True:
        names = sorted(cells)
        table = np.array([cells[n] for n in names], dtype=np.int64).reshape(-1, 3)
        sizes, single = table[:, 0], table[:, 2] == 1
        enough = smallest_capacity(sizes, shards)
        if single.all() or not len(names):
            break
        needed = surely_needed(sizes, table[:, 1], shards)
        ends = np.cumsum(sizes)
        doubt = np.zeros(len(names), dtype=bool)
        low = high = 0
        for _ in range(shards - 1):
            first = int(np.searchsorted(ends, low + needed, side="right"))
            last = int(np.searchsorted(ends, high + enough, side="right"))
            doubt[first : last + 1] = True
            low = max(low, int(ends[first - 1]) if first else 0)
            whole = last < len(names) and single[last]  # a cut never falls inside one group
            high = int(ends[last - 1] if last else 0) if whole else min(high + enough, int(ends[-1]))
        open_cells = [n for n, d, s in zip(names, doubt, single) if d and not s and len(n) == digits]
        if not open_cells:
            break
        digits += MORE_DIGITS
        finer = _cells(groups, digits, open_cells)
        for name in open_cells:
            del cells[name]
        cells |= finer
        # Cells outside the doubtful ranges keep their shorter prefix; those
        # resolved to a single group do too, and are never asked for again.
    cuts = greedy_cuts(sizes, shards, enough) if len(names) else []
    return [names[c] if c < len(names) else "g" for c in cuts[:-1]]


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8) -> DataFrame:
    """Deal ``docs`` into ``shards`` of near equal bytes, equal texts together.

    Returns ``id``, ``size`` (UTF-8 bytes plus ``overhead``), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 in each shard).  Groups of equal
    texts are ordered by their SHA-256 and cut where the fullest shard is
    smallest.  A null text is empty; rows without an id or with a repeated one
    are dealt like any other.  A group larger than an even share fills a shard
    of its own.  An empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("key"),
        ),
        "shard-rows",
    )
    groups = staged(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    shard = F.lit(0)
    for cut in minimax_cuts(groups, shards):
        shard = shard + (F.col("key") >= cut).cast("int")
    placed = rows.withColumn("shard", shard)
    return gapless_rank(placed, "shard", ["id", "text_crc32", "size"], "slot").drop("key")
