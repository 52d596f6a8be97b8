"""Near-duplicate documents by SimHash, linked through the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.components import connected_components
from vitalframe.llm.staging import staged, text_or_empty, without_rows

SEED = 42
#: Binary Golay code: 23-bit words, 12 of them free, every word within 3 bits of exactly one codeword.
CODE_BITS, PARITY_BITS, RADIUS, GENERATOR = 23, 11, 3, 0b101011100011
#: Rows of one anchor compared by one task; larger anchors are cut into tiles.
TILE = 32_768
BLOCK = 256


def shingle_bits(text: bytes, words_per_shingle: int) -> int:
    """The SimHash of a text's word shingles (see ``fingerprints``)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - words_per_shingle + 1)
    last = ends[min(words_per_shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` (xxhash64) and 64-bit ``fingerprint`` of every row.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a bit is
    set if more than half of the shingles' XXH64 hashes have it.  A shorter
    text is one shingle, a text without words has fingerprint 0.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [shingle_bits(t.as_py(), shingle) for t in batch.column(2)]
            column = pa.array(np.array(bits, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), column], ["id", "text_key", "fingerprint"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "id long, text_key long, fingerprint long")


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: equal for words that differ by a codeword."""
    rest = words.copy()
    for bit in range(CODE_BITS - 1, PARITY_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - PARITY_BITS), 0)
    return rest


def nearby_errors(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the bit patterns of up to ``distance`` bits with it, and how many there are."""
    patterns = np.array([sum(1 << b for b in bits) for k in range(distance + 1) for bits in combinations(range(CODE_BITS), k)])
    of = syndrome(patterns)
    counts = np.bincount(of, minlength=1 << PARITY_BITS)
    table = np.full((1 << PARITY_BITS, counts.max()), -1, dtype=np.int64)
    order = np.argsort(of, kind="stable")
    nth = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    table[of[order], nth] = patterns[order]
    return table, counts


def anchor_rows(prints: DataFrame, distance: int) -> DataFrame:
    """Copy each ``fingerprint`` to the anchors around it: ``anchor``, ``fingerprint``, ``home``.

    The 64 bits are cut into three blocks.  Fingerprints within ``distance``
    bits differ by at most a third of that in some block.  There, the anchor
    that covers one of them (its ``home``) lies within the covering radius plus
    that share of the other, which is therefore copied to it too.
    """
    share = distance // 3
    table, _ = nearby_errors(RADIUS + share)
    blocks = ((0, 21), (21, 21), (42, 22))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, (low, width) in enumerate(blocks):
                word = (values >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
                errors = table[syndrome(word)]
                row, column = np.nonzero(errors >= 0)
                error = errors[row, column]
                anchor = number << CODE_BITS | (word[row] ^ error)
                home = np.bitwise_count(error) <= RADIUS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int32)), pa.array(values[row].view(np.int64)), pa.array(home)], ["anchor", "fingerprint", "home"]
                )

    return prints.select("fingerprint").mapInArrow(spread, "anchor int, fingerprint long, home boolean")


def spanning_links(homes: np.ndarray, others: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between ``homes`` and ``others`` within ``distance`` bits, enough to connect all that are connected.

    Each value is reached once, so a cluster of n costs n links, not n squared.
    """
    near = lambda a, b: np.bitwise_count(a[:, None] ^ b[None, :]) <= distance
    linked = np.zeros(len(homes), dtype=bool)
    for at in range(0, len(homes), BLOCK):
        linked[at : at + BLOCK] = near(homes[at : at + BLOCK], others).sum(1) > np.isin(homes[at : at + BLOCK], others)
    homes, found = homes[linked], []
    while len(homes):
        frontier, homes = homes[:1], homes[1:]
        while len(frontier):
            now, frontier = frontier[:BLOCK], frontier[BLOCK:]
            close = near(now, others)
            hit = close.any(0)
            reached = others[hit]
            found.append((now[close.argmax(0)[hit]], reached))
            others = others[~hit]
            for at in range(0, len(reached), BLOCK):
                part = reached[at : at + BLOCK]
                close = near(part, homes)
                hit = close.any(0)
                found.append((part[close.argmax(0)[hit]], homes[hit]))
                frontier, homes = np.concatenate((frontier, homes[hit])), homes[~hit]
    return found


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``x``, ``y`` that connect all distinct fingerprints within ``distance`` bits (at most 5)."""
    if distance > 5:
        raise ValueError("three blocks cover at most 5 differing bits")
    rows = staged(anchor_rows(prints, distance), "anchors")
    # At most three times 4,096 anchors, whatever the number of fingerprints.
    tiles = rows.groupBy("anchor").agg(
        F.ceil(F.count_if("home") / TILE).cast("int").alias("home_tiles"), F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")
    ).where("home_tiles > 0")
    tile = lambda n: F.pmod(F.xxhash64("fingerprint"), F.greatest(F.col(n), F.lit(1))).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sized = rows.join(F.broadcast(tiles), "anchor")
    homes = sized.where("home").select("anchor", tile("home_tiles").alias("i"), each("tiles").alias("j"), "fingerprint", "home")
    visits = sized.select("anchor", each("home_tiles").alias("i"), tile("tiles").alias("j"), "fingerprint", F.lit(False).alias("home"))

    def compare(group: pa.Table) -> pa.Table:
        values, home = group["fingerprint"].to_numpy().view(np.uint64), group["home"].to_numpy()
        found = spanning_links(values[home], values[~home], distance)
        x, y = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.uint64) for k in (0, 1))
        apart = x != y
        return pa.table({"x": x[apart].view(np.int64), "y": y[apart].view(np.int64)})

    return homes.unionAll(visits).groupBy("anchor", "i", "j").applyInArrow(compare, "x long, y long")


def near_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per row of ``docs``: ``id``, ``text_key``, ``fingerprint``,
    ``component_id``, the smallest id in the group, and ``root``, a fingerprint
    that tells groups apart even where an id is repeated in several.  A null text counts as
    empty; empty texts link with each other like any others.  Rows without an
    id belong to groups but never name them; a group without ids has a null
    ``component_id``.  An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # A written table has no partitioning that would tie the join to one task per group.
    names = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-names")
    named = staged(rooted.select("fingerprint", "root").join(names, "root"), "components")
    return prints.join(named, "fingerprint").select("id", "text_key", "fingerprint", "component_id", "root")


def without_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Groups without any id stay whole.
    """
    groups = staged(near_groups(docs, shingle, distance, id_col, text_col), "near-groups")
    others = groups.where("component_id is not null and not id <=> component_id").select("id", "text_key")
    # Rows of one group may share the id to keep but not the text: then one text stays.
    heads = groups.where("id = component_id").select("root", "id", "text_key").distinct()
    spare = heads.subtract(heads.groupBy("root", "id").agg(F.min("text_key").alias("text_key")))
    dropped = others.union(spare.drop("root"))
    return without_rows(docs, staged(dropped.select("id", "text_key").distinct(), "near-dropped"), id_col, text_col)
