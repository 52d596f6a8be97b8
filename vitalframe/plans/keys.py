"""Source keys that a feed may have renamed or misspelt."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FEEDS, FeedSpec
from ..sources.json_pages import object_key_sets
from .ingest import FeedLoad

#: A spelling that loads accept in place of a declared key, but that isn't declared itself.
SPARE_KEYS = ("datavalueunit",)


def suggest_renamed_keys(load: FeedLoad, feeds: Mapping[str, FeedSpec] = FEEDS, most_edits: int = 2) -> DataFrame:
    """For each declared key of each feed, the unknown key that seems to have replaced it.

    A pair qualifies if no object has both keys and ``most_edits`` single-letter
    edits turn one into the other.  The closest pairs are settled first, and each
    key is used once.
    """
    spark = load.pages.sparkSession
    rows = [(name, key) for name, spec in feeds.items() for key in spec.source_keys if key not in SPARE_KEYS]
    declared = spark.createDataFrame(rows, "feed string, declared_key string")
    sets = object_key_sets(load.distinct_pages().filter(F.col("http_status") == 200)).groupBy("feed", "keys").agg(F.sum("records").alias("records"))
    sets = sets.checkpoint()
    seen = sets.select("feed", F.explode("keys").alias("key"), "records").groupBy("feed", "key").agg(F.sum("records").alias("records"))
    unknown = seen.join(declared, (seen["feed"] == declared["feed"]) & (F.col("key") == F.col("declared_key")), "left_anti")
    distance = F.levenshtein(F.lower("declared_key"), F.lower("key"))
    pairs = declared.join(unknown, "feed").select("feed", "declared_key", F.col("key").alias("suggested_key"), distance.alias("distance"), F.col("records").alias("suggested_records")).where(F.col("distance") <= most_edits)
    both = (pairs["feed"] == sets["feed"]) & F.array_contains(sets["keys"], F.col("declared_key")) & F.array_contains(sets["keys"], F.col("suggested_key"))
    ranked = pairs.join(sets, both, "left_anti").groupBy("feed").agg(F.sort_array(F.collect_list(F.struct("distance", "declared_key", "suggested_key", "suggested_records"))).alias("pairs"))
    free = lambda taken, pair: ~F.exists(taken, lambda t: (t["declared_key"] == pair["declared_key"]) | (t["suggested_key"] == pair["suggested_key"]))
    accepted = F.aggregate("pairs", F.slice("pairs", 1, 0), lambda taken, pair: F.when(free(taken, pair), F.array_append(taken, pair)).otherwise(taken))
    chosen = ranked.select("feed", F.explode(accepted).alias("pair")).select("feed", "pair.*")
    counts = seen.withColumnRenamed("key", "declared_key")
    found = declared.join(counts, ["feed", "declared_key"], "left").join(chosen, ["feed", "declared_key"], "left")
    return found.select("feed", "declared_key", F.coalesce("records", F.lit(0)).alias("records"), "suggested_key", "distance", "suggested_records")
