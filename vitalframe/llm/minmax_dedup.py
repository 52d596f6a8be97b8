"""Near-duplicate documents by min-max hashing of their word shingles, confirmed on the full sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.components import connected_components
from vitalframe.llm.staging import staged, text_or_empty

SEED = 42
#: Permutations; each gives its minimum and its maximum to the signature.
PERMUTATIONS = 84
#: Two permutations, so four values, make a band.  Sets with similarity 0.8 share none of the 42 bands once in 4 x 10^9.
PER_BAND = 2
#: Signatures must agree in this share of their values before full sets are compared: six standard deviations below 0.8.
LIKELY = 0.6
#: Members of one bucket, and hashes of one group of sets, that a task compares; larger ones are cut into tiles.
TILE = 8192
TILE_HASHES = 4_000_000
#: Words whose hashes a task remembers.
WORDS = 1 << 20
#: Bits of a text's hash that tell whether its full set may be needed.
BITS = 24

_MULTIPLIERS = np.random.default_rng(SEED).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word, SEED)
        return found


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def shingle_set(text: bytes, words_per_shingle: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; one for a shorter text, none without words."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(words_per_shingle, len(words))
    mixed = np.full(len(words) - width + 1, np.uint64(width), np.uint64)
    for k in range(width):
        mixed = _scrambled(mixed + h[k : len(h) - width + 1 + k] * _MIX[k % len(_MIX)])
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest hash of a set under each permutation, in turn."""
    values = np.empty((PERMUTATIONS, 2), np.uint64)
    low, high = np.full(PERMUTATIONS, 2**64 - 1, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 4096):
        permuted = _MULTIPLIERS[:, None] * shingles[None, at : at + 4096]
        np.minimum(low, permuted.min(1), out=low)
        np.maximum(high, permuted.max(1), out=high)
    values[:, 0], values[:, 1] = low, high
    return values.ravel()


def _sketches(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_key``, ``n_shingles``, and a digest, band keys and short signature of the set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, bands, shorts = [], [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), shingle, hashes)
                values = _scrambled(signature(found)) if len(found) else np.empty(0, np.uint64)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                grouped = values.reshape(-1, 2 * PER_BAND)
                key = np.arange(len(grouped), dtype=np.uint64)
                for column in grouped.T:
                    key = _scrambled(key * _MIX[0] + column)
                bands.append(key.view(np.int64))
                shorts.append((values & np.uint64(255)).astype(np.uint8).tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(shorts, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "text_key", "n_shingles", "digest", "bands", "short"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "id long, text_key long, n_shingles long, digest binary, bands array<long>, short binary")


def spanning_links(homes: list[int], pool: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect every one of ``homes`` with all of ``pool`` that it leads to.

    Each number is reached once, so a cluster of n like sets costs about n comparisons, not n squared.
    """
    links: list[tuple[int, int]] = []
    done: set[int] = set()
    for home in homes:
        if home in done:
            continue
        pool, waiting = pool[pool != home], [home]
        while waiting and len(pool):
            now = waiting.pop()
            hit = near(now, pool)
            reached = pool[hit].tolist()
            links += [(now, x) for x in reached]
            waiting += reached
            done.update(reached)
            pool = pool[~hit]
    return links


def _linked(nodes: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"x": nodes[at[:, 0]], "y": nodes[at[:, 1]]})


def likely_links(sets: DataFrame) -> DataFrame:
    """Links ``x``, ``y`` between sets that share a band and most of their signature.

    ``sets`` is a stored table with ``node``, ``bands`` and ``short``.
    """
    rows = staged(sets.select("node", F.explode("bands").alias("band")), "bands")
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = rows.join(shared, "band").join(sets.select("node", "short"), "node")
    # Each pair of tiles of a bucket is a task of its own; nearly all buckets are one tile.
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    mine, other = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"), F.col("other")
    met = met.withColumn("tiles", tiles).select("band", "node", "short", mine.alias("mine"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    met = met.select("band", "node", "short", F.least("mine", other).alias("i"), F.greatest("mine", other).alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        values = np.frombuffer(b"".join(group["short"].to_pylist()), np.uint8).reshape(len(nodes), -1)
        least = LIKELY * values.shape[1]
        near = lambda now, pool: (values[pool] == values[now]).sum(1) >= least
        return _linked(nodes, spanning_links(range(len(nodes)), np.arange(len(nodes)), near))

    return met.groupBy("band", "i", "j").applyInArrow(compare, "x long, y long")


class Overlaps:
    """Sets of hashes side by side, with the owners of every hash."""

    def __init__(self, sets: pa.ChunkedArray, similarity: int):
        sets = sets.combine_chunks()
        self.sizes = np.diff(sets.offsets.to_numpy())
        self.ends = np.cumsum(self.sizes)
        self.codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        order = np.argsort(self.codes, kind="stable")
        self.owners = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self.upto = np.concatenate(([0], np.cumsum(np.bincount(self.codes))))
        self.similarity = similarity

    def near(self, now: int, pool: np.ndarray) -> np.ndarray:
        """Which of ``pool`` have at least the similarity (in percent) with ``now``."""
        mine = self.codes[self.ends[now] - self.sizes[now] : self.ends[now]]
        owners = np.concatenate([self.owners[a:b] for a, b in zip(self.upto[mine].tolist(), self.upto[mine + 1].tolist())])
        common = np.bincount(owners, minlength=len(self.sizes))[pool]
        return 100 * common >= self.similarity * (self.sizes[now] + self.sizes[pool] - common)


def member_bits(members: DataFrame) -> bytes:
    """A bit for each value of the low ``BITS`` bits of ``text_key``: 2 MB, whatever the number of members."""
    low = F.col("text_key").bitwiseAND((1 << BITS) - 1)
    places = members.select(F.shiftright(low, 16).cast("int").alias("block"), low.bitwiseAND(65_535).cast("int").alias("place")).distinct()

    def pack(group: pa.Table) -> pa.Table:
        bits = np.zeros(65_536, bool)
        bits[group["place"].to_numpy()] = True
        return pa.table({"block": group["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()])})

    found = {r["block"]: bytes(r["bits"]) for r in places.groupBy("block").applyInArrow(pack, "block int, bits binary").collect()}
    return b"".join(found.get(b, bytes(8192)) for b in range(1 << BITS - 16))


def full_sets(docs: DataFrame, members: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """The whole shingle sets of ``members`` (``node``, ``id``, ``text_key``): ``node``, ``root``, ``shingles``.

    Texts are read again where they lie.  Bits keep most of the others out, so
    that texts aren't shuffled; the join decides.
    """
    bits = member_bits(members)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, hashes = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool), WordHashes()
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(1).to_numpy() & ((1 << BITS) - 1)]))
            found = [shingle_set(t.as_py(), shingle, hashes).view(np.int64) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], ["_id", "_key", "shingles"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.xxhash64(text).alias("_key"), text.cast("binary").alias("text"))
    rows = rows.mapInArrow(sets, "_id long, _key long, shingles array<long>")
    found = rows.join(members, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("text_key")))
    return found.select("node", "root", "hub", "shingles").dropDuplicates(["node"])


def confirmed_links(sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``x``, ``y`` that connect all sets of one ``root`` with ``similarity`` percent in common.

    Every set is first compared with the ``hub`` of its group, which settles most.
    Only the rest is compared with all others of the group.  ``sets`` is a stored table.
    """
    hubs = sets.where("node = hub").select(F.col("hub").alias("_hub"), F.col("shingles").alias("_theirs"))
    common = F.size(F.array_intersect("shingles", "_theirs"))
    alike = 100 * common >= similarity * (F.size("shingles") + F.size("_theirs") - common)
    judged = staged(sets.join(hubs, F.col("hub") == F.col("_hub")).select("node", "root", "hub", F.size("shingles").alias("size"), alike.alias("alike")), "judged")
    stars = judged.where("alike AND node != hub").select(F.col("node").alias("x"), F.col("hub").alias("y"))
    rest = F.when(~F.col("alike"), F.col("size"))
    tiles = judged.groupBy("root").agg(F.ceil(F.sum(rest) / TILE_HASHES).cast("int").alias("home_tiles"), F.ceil(F.sum("size") / TILE_HASHES).cast("int").alias("tiles")).where("home_tiles > 0")
    tiles = tiles.withColumnRenamed("root", "_root")
    met = sets.join(judged.select(F.col("node").alias("_node"), "alike"), F.col("node") == F.col("_node")).join(tiles, F.col("root") == F.col("_root"))
    tile = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    homes = met.where(~F.col("alike")).select("root", tile("home_tiles").alias("i"), each("tiles").alias("j"), "node", "shingles", F.lit(True).alias("home"))
    visits = met.select("root", each("home_tiles").alias("i"), tile("tiles").alias("j"), "node", "shingles", F.lit(False).alias("home"))

    def compare(group: pa.Table) -> pa.Table:
        nodes, home = group["node"].to_numpy(), group["home"].to_numpy(zero_copy_only=False)
        overlaps = Overlaps(group["shingles"], similarity)
        found = _linked(nodes, spanning_links(np.flatnonzero(home).tolist(), np.arange(len(nodes)), overlaps.near))
        return found.filter(pa.compute.not_equal(found["x"], found["y"]))

    return stars.unionByName(homes.unionAll(visits).groupBy("root", "i", "j").applyInArrow(compare, "x long, y long"))


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have ``similarity`` percent of their union in common.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Returns
    one row per row of ``docs``: ``id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to) and ``kept`` (whether it is the row's own).

    Equal sets are one from the start.  Null texts and texts without words have
    an empty set and link with nothing.  Texts may have any length.  Rows without
    an id join groups but never name them.  An empty table gives an empty result.
    """
    rows = staged(_sketches(docs, shingle, id_col, text_col), "sketches")
    one = F.min(F.struct("id", "text_key", "bands", "short")).alias("one")
    distinct = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first_id"), one)
    # Numbers are unique, not gapless: the written table keeps them.
    sets = staged(distinct.select(F.monotonically_increasing_id().alias("node"), "digest", "first_id", "one.*"), "distinct-sets")
    likely = staged(likely_links(sets), "likely-links")
    groups = connected_components(likely)
    weight = likely.groupBy("x").agg(F.count(F.lit(1)).alias("links")).withColumnRenamed("x", "node")
    ranked = staged(groups.join(weight, "node", "left").select("node", "root", F.coalesce("links", F.lit(0)).alias("links")), "likely-groups")
    hubs = ranked.groupBy("root").agg(F.max(F.struct("links", "node"))["node"].alias("hub")).withColumnRenamed("root", "_root")
    members = ranked.join(hubs, F.col("root") == F.col("_root")).select("node", "root", "hub")
    members = staged(members.join(sets.select("node", "id", "text_key"), "node"), "members")
    links = confirmed_links(staged(full_sets(docs, members, shingle, id_col, text_col), "full-sets"), similarity)
    roots = connected_components(links).withColumnRenamed("node", "_node")
    rooted = staged(sets.join(roots, F.col("node") == F.col("_node"), "left").select("digest", "first_id", F.coalesce("root", "node").alias("root")), "rooted")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).withColumnRenamed("root", "_root")
    named = staged(rooted.join(names, F.col("root") == F.col("_root")).select(F.col("digest").alias("_digest"), "component_id"), "components")
    found = rows.join(named, (F.col("digest") == F.col("_digest")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select("id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
