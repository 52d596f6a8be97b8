"""Document fingerprints of spot signatures: content words that follow common words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.staging import staged

#: Common words of English, German, French and Spanish; text around them is prose, not boilerplate.
ANCHORS = (
    "a an and are as at be by for in is it of on that the this to was with "
    "das dem den der die ein eine für im ist mit nicht und von zu "
    "dans de des du en est et la le les par pour que qui un une "
    "con del el es las los para por se una y"
)
ANCHOR = "\x01"
WORD = f"[^ {ANCHOR}]++ "
#: An anchor word speaks for so many content words after it; words further from one open chains of their own.
REACH = 4
#: The chain that opens here, then the words that open none.
CHAIN = f"(?<= )(?={ANCHOR}?+({WORD}{ANCHOR}?+{WORD}))(?:{ANCHOR}(?:{WORD}){{1,{REACH}}}+|{WORD})"
#: Hex digits of a signature's hash.
DIGITS = 8


def with_signatures(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the text's set of spot signatures as sorted hashes of eight hex digits.

    A signature is a chain of two content words; case, punctuation and anchor
    words between them don't count.  A chain opens after every anchor word, and
    at every word with no anchor word among the ``REACH`` words before it, so
    lists and tables have signatures too and an edit only changes those around
    it.  A text too short for a chain is a single signature.  A null text is
    empty.  Equal texts have equal signatures.
    """
    clean = F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    anchors = f"(?<= )(?:{'|'.join(dict.fromkeys(ANCHORS.split()))}) "
    marked = F.regexp_replace(F.regexp_replace("_words", anchors, ANCHOR), f"{ANCHOR}+", ANCHOR)
    found = F.when(F.size("_chains") > 0, F.col("_chains")).otherwise(F.array("_words"))
    code = lambda chain: F.substring(F.lpad(F.hex(F.xxhash64(F.translate(chain, ANCHOR, ""))), 16, "0"), 1, DIGITS)
    return (
        df.withColumn("_words", F.concat(F.lit(" "), clean, F.lit(" ")))
        .withColumn("_chains", F.regexp_extract_all(marked, F.lit(CHAIN), F.lit(1)))
        .withColumn(name, F.sort_array(F.array_distinct(F.transform(found, code))))
        .drop("_words", "_chains")
    )


def fingerprint(signatures: Column) -> Column:
    """A signature set as one string."""
    return F.array_join(signatures, "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def like_sets(df: DataFrame, name: str, least: float = 0.7) -> DataFrame:
    """All pairs of different signature sets in column ``name`` whose likeness is ``least`` (above 0) or more.

    Columns: ``a`` and ``b``, the two sets, and ``likeness``.  Each pair comes
    once, however many rows hold its sets.

    Sets are partitioned by length, so wide that like sets lie in the same
    partition or in neighbouring ones.  There they meet through their rarest
    signatures: so many of each that like sets must share one.  A meeting so
    late in both sets that too few signatures are left is dropped uncompared.
    """
    slack = 1e-9  # keeps rounding from dropping pairs at exactly ``least``
    sets = staged(df.select(F.col(name).alias("set")).distinct().withColumn("key", F.sha2(fingerprint(F.col("set")), 256)), "signature-sets")
    each = sets.select("key", F.explode("set").alias("signature"))
    held = each.groupBy("signature").agg(F.count(F.lit(1)).alias("holders"))
    ranked = each.join(held, "signature").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("holders", "signature"))).alias("ranked"))
    n = F.size("ranked")
    ranked = ranked.select(
        "key",
        n.alias("n"),
        F.floor(F.log(n) / (math.log(1 / least) + slack)).alias("part"),
        F.posexplode(F.slice("ranked", 1, n - F.ceil(n * least - slack).cast("int") + 1)).alias("at", "found"),
    )
    rare = staged(ranked.select("key", "n", "part", "at", F.col("found.signature").alias("signature")), "rare-signatures")
    a = rare.select(F.col("key").alias("a_key"), F.col("n").alias("a_n"), F.col("at").alias("a_at"), F.col("part").alias("home"), F.explode(F.array("part", F.col("part") + 1)).alias("part"), "signature")
    left = F.least(F.col("a_n") - F.col("a_at"), F.col("n") - F.col("at"))
    met = a.join(rare, ["part", "signature"]).where((F.col("home") < F.col("part")) | (F.col("a_key") < F.col("key")))
    met = met.where(left >= (F.col("a_n") + F.col("n")) * least / (1 + least) - slack).select("a_key", F.col("key").alias("b_key")).distinct()
    sides = [sets.select(F.col("key").alias(f"{side}_key"), F.col("set").alias(side)) for side in "ab"]
    pairs = met.join(sides[0], "a_key").join(sides[1], "b_key")
    return pairs.select("a", "b", likeness(F.col("a"), F.col("b")).alias("likeness")).where(F.col("likeness") >= least)
