"""Quality reports over landed pages: fetch health, key inventory, field profile.

They explain a load's outcome before or after it runs: which pages failed,
which source keys the feeds really send (to catch renamed or retyped
fields), and how often each mapped key is missing, blank, unreadable or
refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleanse import clean
from ..schemas import FEEDS
from ..sources.json_pages import ARRAY, EMPTY, OTHER, key_observations
from .ingest import FeedLoad


def page_fetch_health(pages: DataFrame, load: FeedLoad) -> DataFrame:
    """Per fetch: landed rows, distinct pages, duplicates, failed, empty and
    other-JSON pages, records, request window and status."""
    landed = pages.groupBy("run_id", "feed").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )
    good = F.col("good")
    # Copies of a page are identical, so one row per page keeps any copy's facts.
    facts = load.parsed.groupBy("run_id", "feed", "page_id").agg(
        F.bool_or(~good).alias("failed"),
        F.bool_or(good & (F.col("shape") == EMPTY)).alias("empty"),
        F.bool_or(good & (F.col("shape") == OTHER)).alias("other"),
        F.max(F.when(good & (F.col("shape") == ARRAY), F.col("elements"))).alias("elements"),
    )
    per_page = facts.groupBy("run_id", "feed").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("failed").alias("failed_pages"),
        F.count_if("empty").alias("empty_pages"),
        F.count_if("other").alias("other_json_pages"),
        F.coalesce(F.sum("elements"), F.lit(0)).alias("records"),
    )
    status = load.outcomes().select("run_id", "feed", "status")
    out = landed.join(per_page, ["run_id", "feed"]).join(status, ["run_id", "feed"], "left")
    return out.select(
        "run_id",
        "feed",
        F.col("landed_rows").cast("bigint"),
        F.col("pages").cast("bigint"),
        (F.col("landed_rows") - F.col("pages")).cast("bigint").alias("duplicate_rows"),
        F.col("failed_pages").cast("bigint"),
        F.col("empty_pages").cast("bigint"),
        F.col("other_json_pages").cast("bigint"),
        F.col("records").cast("bigint"),
        "first_requested",
        "last_requested",
        "status",
    )


def record_key_inventory(load: FeedLoad) -> DataFrame:
    """Per feed and source key: objects holding it and counts of each value kind."""
    pages = load.distinct_pages().filter(F.col("http_status") == 200)
    seen = key_observations(pages)
    agg = seen.groupBy("feed", "source_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "string").alias("string_values"),
        F.count_if(F.col("kind") == "number").alias("number_values"),
        F.count_if(F.col("kind") == "null").alias("null_values"),
        F.count_if(F.col("kind") == "other").alias("other_values"),
    )
    mapped_pairs = [(name, k) for name, spec in FEEDS.items() for k in spec.source_keys]
    mapped = F.lit(False)
    for name, k in mapped_pairs:
        mapped = mapped | ((F.col("feed") == name) & (F.col("source_key") == k))
    return agg.select("feed", "source_key", "records", "string_values", "number_values", "null_values", "other_values", mapped.alias("mapped"))


def field_quality_profile(load: FeedLoad) -> DataFrame:
    """Per feed and mapped source key: missing, JSON null, blank, unreadable,
    refused and infinite values over the object records of loading fetches."""
    parts = []
    for name, spec in FEEDS.items():
        objects = load.records(name).filter(F.col("is_object"))
        fields = F.col("fields")
        stats = [F.count(F.lit(1)).alias("records")]
        keys = []
        for f in spec.fields:
            for k in f.keys:
                raw = fields.getItem(k)
                value, violation, infinite = clean(raw, f.kind, f.limit)
                present = F.map_contains_key(fields, k)
                filled = raw.isNotNull() & (raw != "")
                unparsed = filled & value.isNull() & ~violation & ~infinite
                i = len(keys)
                keys.append(k)
                stats += [
                    F.count_if(~present).alias(f"m{i}"),
                    F.count_if(present & raw.isNull()).alias(f"n{i}"),
                    F.count_if(raw == "").alias(f"b{i}"),
                    F.count_if(unparsed).alias(f"u{i}"),
                    F.count_if(violation).alias(f"v{i}"),
                    F.count_if(infinite).alias(f"x{i}"),
                ]
        agg = objects.agg(*stats)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("source_key"),
                        F.col(f"m{i}").alias("missing"),
                        F.col(f"n{i}").alias("json_null"),
                        F.col(f"b{i}").alias("blank"),
                        F.col(f"u{i}").alias("unparsed"),
                        F.col(f"v{i}").alias("violations"),
                        F.col(f"x{i}").alias("infinite"),
                    )
                    for i, k in enumerate(keys)
                ]
            )
        )
        parts.append(agg.select(F.lit(name).alias("feed"), "records", rows.alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "feed",
        "r.source_key",
        F.col("records").cast("bigint"),
        *[F.col(f"r.{c}").cast("bigint").alias(c) for c in ("missing", "json_null", "blank", "unparsed", "violations", "infinite")],
    )


def rejected_reasons_by_field(load: FeedLoad) -> DataFrame:
    """Per feed and source key: the refused records that the key's values caused.

    ``infinite`` records failed alone on the key's value, ``violations`` broke
    their batch with it, and ``rolled_back`` records were fine but shared a
    batch so broken.  A record that several keys spoil counts under each.  All
    figures come from one row per batch; keys without faults show zeros.
    """
    parts = []
    for name in load.feeds:
        spec = load.specs[name]
        fields, keys, flags = F.col("fields"), [], []
        for f in spec.fields:
            for n, k in enumerate(f.keys):
                # A later key is only read where the earlier ones are missing.
                read = F.lit(True)
                for earlier in f.keys[:n]:
                    read = read & ~F.map_contains_key(fields, earlier)
                _, violation, infinite = clean(F.when(read, fields.getItem(k)), f.kind, f.limit)
                flags += [violation.alias(f"v{len(keys)}"), infinite.alias(f"x{len(keys)}")]
                keys.append(k)
        batch = F.floor(F.col("record_pos") / F.lit(load.options.batch_size)).alias("batch_no")
        records = load.records(name).filter("is_object").select("run_id", batch, *flags)
        any_of = lambda kind: F.greatest(*[F.col(f"{kind}{i}") for i in range(len(keys))], F.lit(False))
        judged = records.withColumn("_alone", any_of("x")).withColumn("_breaks", any_of("v") & ~F.col("_alone"))
        per_batch = judged.groupBy("run_id", "batch_no").agg(
            F.count_if(~F.col("_alone") & ~F.col("_breaks")).alias("_others"),
            *[F.count_if(f"x{i}").alias(f"x{i}") for i in range(len(keys))],
            *[F.count_if(F.col("_breaks") & F.col(f"v{i}")).alias(f"v{i}") for i in range(len(keys))],
        )
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        per_key = [
            F.struct(
                F.lit(k).alias("source_key"),
                total(f"x{i}").alias("infinite"),
                total(f"v{i}").alias("violations"),
                F.count_if(F.col(f"v{i}") > 0).alias("broken_batches"),
                total(F.when(F.col(f"v{i}") > 0, F.col("_others"))).alias("rolled_back"),
            )
            for i, k in enumerate(keys)
        ]
        parts.append(per_batch.agg(F.array(*per_key).alias("k")).select(F.lit(name).alias("feed"), F.explode("k").alias("k")).select("feed", "k.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("caused_records", F.col("infinite") + F.col("violations") + F.col("rolled_back"))
