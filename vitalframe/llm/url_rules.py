"""Block and allow rules for URLs, matched by a sorted sweep over reversed hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ends a host in a key: sorts below every character of a host name, so a host
# comes right before its subdomains.
END = "\x01"
RULE = "struct<rule:string,action:string,host:string,path:string>"
CELLS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: F.Column) -> F.Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: F.Column) -> F.Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: F.Column) -> F.Column:
    """``www.example.org`` as ``org<END>example<END>www<END>``: a domain's key is a prefix of its subdomains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), END), F.lit(END))


def rule_edges(rules: DataFrame) -> DataFrame:
    """Where the set of active rules changes along the key order: ``key``, ``active``.

    A rule's host covers the interval of keys that begin with its key.  Such
    intervals nest or lie apart, so the stack of active rules at the opening
    of an interval is the rules on the host and its parent domains, found by
    equality; at its close it is the parent domains' rules.
    """
    rules = rules.withColumn("key", host_key(F.col("host")))
    by_host = rules.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("rule", "action", "host", "path"))).alias("own")
    )
    labels = F.split(F.col("key"), END)
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), END), F.lit(END)),
    )
    above = by_host.select(F.col("key").alias("at"), F.explode(parents).alias("parent"))
    found = above.join(by_host.withColumnRenamed("key", "parent"), "parent")
    stacks = found.groupBy("at").agg(
        F.flatten(F.collect_list("own")).alias("open"),
        F.flatten(F.collect_list(F.when(F.col("parent") != F.col("at"), F.col("own")))).alias("closed"),
    )
    opens = stacks.select(F.col("at").alias("key"), F.col("open").alias("active"))
    closes = stacks.select(F.concat("at", F.lit("\U0010ffff")).alias("key"), F.col("closed").alias("active"))
    return opens.unionByName(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` by ``rules`` (``action``, ``host``, ``path``).

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's path; the longest fitting rule wins (host and path together,
    ties by the longer host), and ``default`` holds where none fits.  Returns
    ``id``, ``host``, ``path``, ``rule`` (null if none) and ``verdict``.

    Rule edges and URLs are sorted together by reversed host, and the sweep
    carries the latest edge's stack of active rules to each URL.  URLs of one
    top-level domain are dealt over cells, each with that domain's edges, so a
    crowded domain is swept by many tasks.  A null URL, or one without
    ``://``, has an empty host and path and gets the default.  Rules with a
    null host or path are ignored; repeated rules count once.
    """
    named = (
        rules.where("host is not null and path is not null")
        .select("action", F.lower("host").alias("host"), "path")
        .distinct()
        .withColumn("rule", F.concat("host", "path"))
    )
    top = lambda key: F.substring_index(key, END, 1)
    edges = rule_edges(named).select(
        top(F.col("key")).alias("top"),
        F.explode(F.sequence(F.lit(0), F.lit(CELLS - 1))).alias("cell"),
        "key",
        F.lit(0).alias("is_url"),
        "active",
    )
    url = F.col(url_col).cast("string")
    urls = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    points = urls.select(
        top(host_key(F.col("host"))).alias("top"),
        F.pmod(F.xxhash64("id", "host", "path"), F.lit(CELLS)).cast("int").alias("cell"),
        host_key(F.col("host")).alias("key"),
        F.lit(1).alias("is_url"),
        "id",
        "host",
        "path",
    )
    sweep = Window.partitionBy("top", "cell").orderBy("key", "is_url")
    swept = (
        points.unionByName(edges, allowMissingColumns=True)
        .withColumn("active", F.last("active", ignorenulls=True).over(sweep))
        .where("is_url = 1")
    )
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    ranked = F.transform(
        fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), F.length(r["host"]).alias("h"), r["rule"].alias("rule"), r["action"].alias("action"))
    )
    best = F.array_max(ranked)
    return swept.select(
        "id", "host", "path", best["rule"].alias("rule"), F.coalesce(best["action"], F.lit(default)).alias("verdict")
    )
