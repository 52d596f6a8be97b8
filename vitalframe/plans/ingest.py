"""Loading landed feed pages into typed tables, with per-record and per-batch failure.

A *fetch* is every page one load run got from one feed, keyed by
``(run_id, feed)``.  Loading a fetch has three outcomes per record:

* a value that cannot be read becomes NULL;
* a record that is not a JSON object, or has an infinite number in an integer
  column, fails alone (``row_error``);
* a value the target table refuses (bad date, out-of-range integer, over-long
  text) is a ``violation`` that rolls back its whole batch of ``batch_size``
  records, cut by position before failing records are dropped.

Fetch statuses follow from the pages: FAILED when a good page holds JSON that
is neither an array nor an empty object, NO_DATA when every page failed or is
empty, FAILED when some page failed among good ones, else SUCCESS or PARTIAL
by whether any record failed.

All work is expressed on DataFrames: the only Python step parses each page body
once (see :mod:`vitalframe.sources.json_pages`) into a stored table of page facts
and records; batch rollback is a window over (run, batch) and every per-fetch
figure is an aggregate.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleanse import clean, text_to_read, value_read
from ..schemas import (
    BATCH_SIZE,
    FAILED,
    FEEDS,
    NO_DATA,
    PARTIAL,
    SUCCESS,
    FeedSpec,
)
from ..session import stored
from ..sources.json_pages import EMPTY, OTHER, parsed_pages

LOADS = "LOADS"  # a fetch whose records are loaded; final status SUCCESS or PARTIAL


@dataclass(frozen=True)
class LoadOptions:
    """How fetches are loaded.

    ``batch_size`` is the number of consecutive records that commit or roll
    back together (1 makes every record stand alone); ``max_rows`` caps each
    fetch to its records below that position, ignoring pages at or past it.
    """

    batch_size: int = BATCH_SIZE
    max_rows: int | None = None


def capped_pages(pages: DataFrame, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Landed page rows, without pages at or past the cap when one is set."""
    if options.max_rows is not None:
        return pages.filter(F.col("page_offset") < options.max_rows)
    return pages


def pages_of(pages: DataFrame, feed: str, spec: FeedSpec) -> DataFrame:
    """The landed pages of ``feed`` as pages of the declared feed ``spec``, which reads the same responses."""
    return pages.filter(F.col("feed") == feed).withColumn("feed", F.lit(spec.name))


def distinct_pages(pages: DataFrame, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Landed pages with repeated landings removed (copies share ``page_id``).

    Keyed by (run_id, feed, page_id) so a filter on the feed or run reaches
    below the de-duplication; copies are dropped map-side before the shuffle.
    """
    return capped_pages(pages, options).dropDuplicates(["run_id", "feed", "page_id"])


def _failure_text() -> Column:
    what = F.coalesce(
        F.col("error"),
        F.when(F.col("http_status").isNull(), F.lit("no response")),
        F.when(F.col("http_status") != 200, F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))),
        F.lit("response is not valid JSON"),
    )
    return F.concat(F.lit("page at offset "), F.col("page_offset").cast("string"), F.lit(" failed: "), what)


def fetch_status(shaped: DataFrame) -> DataFrame:
    """One row per fetch: endpoint, distinct pages and the page-level status
    (FAILED, NO_DATA, or LOADS for a fetch whose records are loaded), with the
    error text of a FAILED fetch."""
    good = F.col("good")
    other = good & (F.col("shape") == OTHER)
    empty = good & (F.col("shape") == EMPTY)
    failed = ~good
    first_failure = F.min(F.when(failed, F.struct(F.col("page_offset"), _failure_text().alias("t"))))
    first_other = F.min(F.when(other, F.col("page_offset")))
    agg = shaped.groupBy("run_id", "feed").agg(
        F.min("endpoint").alias("endpoint"),
        F.countDistinct("page_id").alias("pages"),
        F.bool_or(other).alias("_other"),
        F.bool_and(failed | empty).alias("_nothing"),
        F.bool_or(failed).alias("_failed"),
        first_failure.alias("_first_failure"),
        first_other.alias("_first_other"),
    )
    status = (
        F.when(F.col("_other"), F.lit(FAILED))
        .when(F.col("_nothing"), F.lit(NO_DATA))
        .when(F.col("_failed"), F.lit(FAILED))
        .otherwise(F.lit(LOADS))
    )
    error = (
        F.when(
            F.col("_other"),
            F.concat(
                F.lit("page at offset "),
                F.col("_first_other").cast("string"),
                F.lit(" is a JSON value other than an array"),
            ),
        )
        .when(F.col("_nothing"), F.lit(None).cast("string"))
        .when(F.col("_failed"), F.col("_first_failure.t"))
    )
    return agg.select("run_id", "feed", "endpoint", F.col("pages").cast("bigint"), status.alias("page_status"), error.alias("error_text"))


def loading_fetches(status: DataFrame) -> DataFrame:
    return status.filter(F.col("page_status") == LOADS).select("run_id", "feed")


def records(parsed: DataFrame, status: DataFrame, feed: str | None = None, options: LoadOptions = LoadOptions()) -> DataFrame:
    """One row per element of the parsed pages of loading fetches.

    The fetch list has one row per fetch, so adaptive execution broadcasts it.
    """
    if feed is not None:
        parsed = parsed.filter(F.col("feed") == feed)
    kept = parsed.join(loading_fetches(status), ["run_id", "feed"], "left_semi")
    out = kept.select("run_id", "feed", "page_id", "page_offset", F.posexplode("records").alias("_at", "_record"))
    out = out.select("run_id", "feed", "page_id", (F.col("page_offset") + F.col("_at")).alias("record_pos"), "_record.*")
    if options.max_rows is not None:
        out = out.filter(F.col("record_pos") < options.max_rows)
    return out


def page_records(load: FeedLoad) -> DataFrame:
    """Records of loading fetches: position, object flag and raw fields."""
    return load.records().select("run_id", "feed", "record_pos", "is_object", "fields")


def _field_raw(fields: Column, keys: Sequence[str]) -> Column:
    # The first key present in the record wins; a missing key reads as NULL.
    if len(keys) == 1:
        return fields.getItem(keys[0])
    expr = fields.getItem(keys[-1])
    for k in reversed(keys[:-1]):
        expr = F.when(F.map_contains_key(fields, k), fields.getItem(k)).otherwise(expr)
    return expr


def flag_records(recs: DataFrame, spec: FeedSpec, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Type every record of one feed and flag its own failures (no batch view).

    Output: run_id, record_pos, batch_no, row_error, violation, the typed
    columns and ``raw``.
    """
    recs = recs.filter(F.col("feed") == spec.name) if "feed" in recs.columns else recs
    # A projection for each step: Spark then works out each text and number once,
    # not anew wherever a check looks at it.
    named = lambda step, f: f"_{step}_{f.column}"
    spelled = [f for f in spec.fields if f.kind != "text"]
    found = [F.when(F.col("is_object"), _field_raw(F.col("fields"), f.keys)).alias(named("raw", f)) for f in spec.fields]
    recs = recs.select("run_id", "record_pos", "is_object", "raw", *found)
    recs = recs.select("*", *[text_to_read(F.col(named("raw", f)), f.kind).alias(named("text", f)) for f in spelled])
    recs = recs.select("*", *[value_read(F.col(named("text", f)), f.kind).alias(named("read", f)) for f in spelled])
    typed, violations, infinities = [], [], []
    for f in spec.fields:
        read = (F.col(named("text", f)), F.col(named("read", f))) if f in spelled else None
        value, violation, infinite = clean(F.col(named("raw", f)), f.kind, f.limit, read)
        typed.append((f.column, value))
        violations.append(violation)
        infinities.append(infinite)
    row_error = F.when(~F.col("is_object"), F.lit("not_object")).when(
        F.greatest(*infinities) if len(infinities) > 1 else infinities[0], F.lit("infinite")
    )
    violation = F.greatest(*violations) if len(violations) > 1 else violations[0]
    base = recs.select(
        "run_id",
        "record_pos",
        F.floor(F.col("record_pos") / F.lit(options.batch_size)).cast("bigint").alias("batch_no"),
        row_error.alias("row_error"),
        violation.alias("_violation"),
        *[F.when(F.col("is_object"), v).alias(c) for c, v in typed],
        "raw",
    )
    flagged = base.withColumn("violation", F.col("row_error").isNull() & F.col("_violation"))
    return flagged.select("run_id", "record_pos", "batch_no", "row_error", "violation", *spec.columns, "raw")


def typed_records(recs: DataFrame, spec: FeedSpec, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Type every record of one feed and flag failures.

    Output: :func:`flag_records` plus ``batch_failed``: some record of the
    record's batch has a violation, so the batch rolls back.  The batch view
    is a window over (run_id, batch_no), whose partitions hold at most
    ``batch_size`` records however large a fetch is.
    """
    flagged = flag_records(recs, spec, options)
    if options.batch_size == 1:
        batch_failed = F.col("violation")
    else:
        batch_failed = F.bool_or("violation").over(Window.partitionBy("run_id", "batch_no"))
    return flagged.withColumn("batch_failed", batch_failed).select(
        "run_id", "record_pos", "batch_no", "row_error", "violation", *spec.columns, "raw", "batch_failed"
    )


def loads(typed: DataFrame) -> Column:
    """A typed record loads when it has no row error and its batch committed."""
    return F.col("row_error").isNull() & ~F.col("batch_failed")


def reject_reason() -> Column:
    return (
        F.when(F.col("row_error").isNotNull(), F.col("row_error"))
        .when(F.col("violation"), F.lit("batch_violation"))
        .when(F.col("batch_failed"), F.lit("batch_rolled_back"))
    )


def fetch_outcomes(status: DataFrame, counts: DataFrame) -> DataFrame:
    """Status and fetched, inserted and failed record counts per fetch."""
    joined = status.join(counts, ["run_id", "feed"], "left")
    loading = F.col("page_status") == LOADS
    fetched = F.when(loading, F.coalesce("rows_fetched", F.lit(0))).otherwise(0).cast("bigint")
    failed = F.when(loading, F.coalesce("rows_failed", F.lit(0))).otherwise(0).cast("bigint")
    final = F.when(~loading, F.col("page_status")).when(failed == 0, F.lit(SUCCESS)).otherwise(F.lit(PARTIAL))
    return joined.select(
        "run_id",
        "feed",
        "endpoint",
        "pages",
        fetched.alias("rows_fetched"),
        (fetched - failed).alias("rows_inserted"),
        failed.alias("rows_failed"),
        final.alias("status"),
        "error_text",
    )


class FeedLoad:
    """Every derived DataFrame of one load over landed pages, built lazily on one stored parse.

    ``feeds`` lists built-in feeds by name and any others by their declaration.

    ``typed(feed)`` may be replaced by a materialised version (see
    :meth:`materialise`) so that several outputs share one parse.
    """

    def __init__(self, pages: DataFrame, options: LoadOptions = LoadOptions(), feeds: Sequence[str | FeedSpec] | None = None):
        self.options = options
        self.specs = {s.name: s for s in (FEEDS[f] if isinstance(f, str) else f for f in feeds or FEEDS)}
        self.feeds = list(self.specs)
        self.pages = pages
        # Stored once, so that no output parses a page again.
        self.parsed = stored(parsed_pages(self.distinct_pages()), "parsed-pages")
        self.status = fetch_status(self.parsed)
        self._typed: dict[str, DataFrame] = {}
        self._materialised = False
        self._outcomes: DataFrame | None = None

    def distinct_pages(self) -> DataFrame:
        return distinct_pages(self.pages, self.options)

    def records(self, feed: str | None = None) -> DataFrame:
        return records(self.parsed, self.status, feed, self.options)

    def typed(self, feed: str) -> DataFrame:
        if feed not in self._typed:
            self._typed[feed] = typed_records(self.records(feed), self.specs[feed], self.options)
        return self._typed[feed]

    def flagged(self, feed: str) -> DataFrame:
        """Per-record flags without the batch view: the materialised typed
        records when present, else a plan that needs no window."""
        if feed in self._typed and self._materialised:
            return self._typed[feed]
        return flag_records(self.records(feed), self.specs[feed], self.options)

    def materialise(self) -> None:
        """Checkpoint the typed records of every feed to the shared folder,
        so every output reads one parse and a lost executor recomputes nothing.
        The feeds are independent jobs and run side by side."""
        from concurrent.futures import ThreadPoolExecutor

        plans = {feed: self.typed(feed) for feed in self.feeds}
        with ThreadPoolExecutor(max_workers=len(plans)) as pool:
            done = {feed: pool.submit(df.checkpoint, True) for feed, df in plans.items()}
        self._typed.update({feed: f.result() for feed, f in done.items()})
        self._materialised = True

    def store_by_run(self) -> None:
        """Store the typed records, page facts and outcomes of all runs, so that :meth:`of_run` reads one run alone."""
        facts = self.parsed.select("run_id", "feed", "page_offset", "elements")
        self.status = stored(self.status, "fetch-status")
        self._typed = {feed: stored(self.typed(feed), "typed-records", "run_id") for feed in self.feeds}
        self._materialised = True
        self._outcomes = stored(self.outcomes(), "outcomes")
        self.parsed = stored(facts, "page-facts")

    def of_run(self, run_id: int) -> FeedLoad:
        """The load of one run, out of those stored by :meth:`store_by_run`."""
        part, only = copy.copy(self), lambda df: df.filter(F.col("run_id") == run_id)
        part.parsed, part.status, part._outcomes = only(self.parsed), only(self.status), only(self._outcomes)
        part._typed = {feed: only(df) for feed, df in self._typed.items()}
        return part

    def outcomes(self) -> DataFrame:
        """Fetch outcomes; record counts come from per-batch aggregates, so
        no window or sort runs over the records."""
        if self._outcomes is not None:
            return self._outcomes
        b = self.batches()
        counts = b.groupBy("run_id", "feed").agg(
            F.sum("records").alias("rows_fetched"),
            F.sum(F.col("records") - F.col("inserted")).alias("rows_failed"),
        )
        return fetch_outcomes(self.status.filter(F.col("feed").isin(*self.feeds)), counts)

    def id_ranges(self, feed: str, id_base: Column | int = 0) -> DataFrame:
        """One row per run: the id range (first_id, last_id) its rows take, told by the sizes of its pages.

        A run reserves an id for each record position, after the ranges of the
        runs before it and above ``id_base``.
        """
        pages = self.parsed.filter(F.col("feed") == feed).join(loading_fetches(self.status), ["run_id", "feed"], "left_semi")
        spans = pages.groupBy("run_id").agg(F.max(F.col("page_offset") + F.col("elements")).alias("_span")).filter(F.col("_span") > 0)
        order = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
        base = id_base if isinstance(id_base, Column) else F.lit(id_base)
        first = (base + F.coalesce(F.sum("_span").over(order), F.lit(0)) + 1).cast("bigint")
        return spans.select("run_id", first.alias("first_id"), (first + F.col("_span") - 1).cast("bigint").alias("last_id"))

    def stamped(self, feed: str, ingested_at: Column, id_base: Column | int = 0) -> DataFrame:
        """Accepted rows with a unique ``id`` and the load time.

        ``id`` is the run's first id plus ``record_pos``: unique, the same on any
        retry of the job, and above ``id_base`` (the table's largest id).
        """
        rows = self.accepted(feed).join(self.id_ranges(feed, id_base).select("run_id", "first_id"), "run_id")
        return rows.select((F.col("first_id") + F.col("record_pos")).cast("bigint").alias("id"), "run_id", "record_pos", ingested_at.alias("ingested_at"), *self.specs[feed].columns)

    def accepted(self, feed: str) -> DataFrame:
        """Typed rows that load, with run_id and record_pos (not yet stamped)."""
        t = self.typed(feed)
        return t.filter(loads(t)).select("run_id", "record_pos", *self.specs[feed].columns)

    def rejected(self) -> DataFrame:
        """Every record of a loading fetch that does not load, with its reason."""
        parts = []
        for feed in self.feeds:
            t = self.typed(feed)
            parts.append(
                t.filter(~loads(t)).select(
                    "run_id", F.lit(feed).alias("feed"), "record_pos", "batch_no", reject_reason().alias("reason"), "raw"
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def batches(self) -> DataFrame:
        """One row per load batch of each loading fetch."""
        parts = []
        for feed in self.feeds:
            t = self.flagged(feed)
            parts.append(
                t.groupBy("run_id", "batch_no").agg(
                    F.count(F.lit(1)).alias("records"),
                    F.count_if(F.col("row_error").isNotNull()).alias("row_failures"),
                    F.count_if(F.col("violation")).alias("violations"),
                ).withColumn("feed", F.lit(feed))
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        committed = F.col("violations") == 0
        return out.select(
            "run_id",
            "feed",
            "batch_no",
            "records",
            "row_failures",
            "violations",
            committed.alias("committed"),
            F.when(committed, F.col("records") - F.col("row_failures")).otherwise(0).cast("bigint").alias("inserted"),
        )
