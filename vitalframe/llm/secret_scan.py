"""Secrets in documents, judged by who else in the corpus holds the same value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.staging import staged, text_or_empty

#: A name that announces a secret, then its value (the second group).
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 6
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: Unbroken runs, in which every access key and every hex string lies.
RUN = r"[A-Za-z0-9+/_=-]{20,}+"
#: Order of kinds that begin at the same place.
KINDS = ("assign", "access", "hex", "token")
#: A value in the hands of more owners is a published example, not a credential.
MAX_OWNERS = 3
MARK = "[secret]"


def _matches(text: F.Column, pattern: str, kind: str) -> F.Column:
    """All matches as (kind, n, gap, value); ``gap`` is the length of the text between a match and the one before."""
    return F.transform(
        F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("before")),
        lambda m, n: F.struct(F.lit(kind).alias("kind"), n.alias("n"), F.length(m["before"]).alias("gap"), m["value"].alias("value")),
    )


def _placed(rows: DataFrame, hits: F.Column, part_of: list[str], base: F.Column) -> DataFrame:
    """One row per hit with its ``start`` and ``end``; rows without hits stay, with nulls."""
    carried = [c for c in rows.columns if c != "text"]
    flat = rows.select(*carried, F.explode_outer(F.filter(hits, lambda h: h["value"].isNotNull())).alias("hit")).select(*carried, "hit.*")
    so_far = Window.partitionBy(*part_of, "kind").orderBy("n")
    end = base + F.sum(F.col("gap") + F.length("value")).over(so_far)
    return flat.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).drop("gap")


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_cols: tuple[str, ...] = ("source", "lang"), max_owners: int = MAX_OWNERS) -> DataFrame:
    """Find secrets in whole texts; one row per span and one with nulls per row of ``docs`` without any.

    Columns: ``row`` (tells repeated rows apart), ``id``, ``text_key``
    (xxhash64), ``kind``, ``start``, ``end`` (code points, end exclusive),
    ``owners``, ``repositories`` and ``live``.

    The value of every span is counted over the corpus by distinct owners and
    repositories.  With few of either it is a credential that somebody uses
    (``live``); one in many hands and many repositories is an example that
    everybody copies.  Assignments to telling names, access keys and long hex
    strings are returned with either verdict, other long mixed runs
    (``token``) only if they are live.

    A null text is empty.  Rows without an owner count as one owner.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("text_key"),
        F.xxhash64(F.col(owner_col)).alias("owner"),
        F.xxhash64(*repository_cols).alias("repository"),
        text.alias("text"),
    )
    hits = F.concat(_matches(F.col("text"), ASSIGN, "assign"), _matches(F.col("text"), RUN, "run"))
    found = staged(_placed(rows, hits, ["row"], F.lit(0)), "secret-candidates")

    secret = F.when(F.col("kind") == "assign", F.regexp_extract("value", ASSIGN, 2)).otherwise(F.col("value"))
    held = found.withColumn("held", F.sha2(secret, 256))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    runs = held.where("kind = 'run'")
    inner = runs.select("row", "id", "text_key", "owner", "repository", F.col("n").alias("run"), F.col("start").alias("base"), F.col("value").alias("text"))
    inside = _placed(inner, F.concat(_matches(F.col("text"), ACCESS, "access"), _matches(F.col("text"), HEX, "hex")), ["row", "run"], F.col("base"))
    spans = ["row", "id", "text_key", "kind", "start", "end"]
    valued = [*spans, "owner", "repository", "held"]
    assigned = held.where(F.col("kind") == "assign").where(F.length(secret) >= ASSIGN_LEAST).select(valued)
    strings = inside.where("kind is not null").withColumn("held", F.sha2("value", 256)).select(valued)
    tokens = runs.where(mixed).withColumn("kind", F.lit("token")).select(valued)
    values = staged(assigned.unionByName(strings).unionByName(tokens), "secret-values")
    counts = values.groupBy(F.col("held").alias("_held")).agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    # A written table has no partitioning that would tie the join to one task per value.
    counts = staged(counts, "secret-owners")
    judged = values.join(counts, F.col("held") == F.col("_held")).withColumn("live", F.least("owners", "repositories") <= max_owners)
    kept = judged.where((F.col("kind") != "token") | F.col("live")).select(*spans, "owners", "repositories", "live")
    every = found.select("row", "id", "text_key").distinct()
    return every.join(kept.drop("id", "text_key"), "row", "left")


def span_lists(spans: DataFrame) -> DataFrame:
    """One row per document row: ``row``, ``id``, ``text_key`` and ``found``, its spans (start, order of the kind, end, kind) in order."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", "kind"))
    return spans.groupBy("row", "id", "text_key").agg(F.sort_array(F.collect_list(span)).alias("found"))


def without_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with ``MARK`` in place of every live secret; ``n_chars``, where there is one, follows the new text.

    Published examples, which many owners hold, stay.
    """
    lists = span_lists(secret_spans(docs, id_col, text_col, **options).where("live"))
    known = staged(lists.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "found").dropDuplicates(["_id", "_key"]), "secret-spans")
    known = known.withColumnRenamed("found", "_found")
    text = F.col(text_col)
    clean = F.aggregate(
        "_found",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
        lambda done, s: F.when(
            s["start"] >= done["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(done["text"], text.substr(done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int")), F.lit(MARK)).alias("text"),
            ),
        ).otherwise(F.struct(F.greatest(s["end"], done["at"]).alias("at"), done["text"].alias("text"))),
        lambda done: F.concat(done["text"], text.substr(done["at"].cast("int") + 1, F.length(text))),
    )
    match = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(text_or_empty(text_col)) == F.col("_key"))
    joined = docs.join(known, match, "left").withColumn(text_col, F.when(F.col("_found").isNull(), text).otherwise(clean))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_found").isNull(), F.col("n_chars")).otherwise(F.length(text_col).cast("long")))
    return joined.select(*docs.columns)
