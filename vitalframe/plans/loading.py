"""The load job: landed pages in, typed tables, quarantine and audit rows out.

Layout under a warehouse folder, every table partitioned by load run:

* ``death_counts``, ``chronic_indicators``, ``vaccination_counts`` by ``run_id``;
* ``rejected_records`` (quarantine, with reasons) by ``run_id`` and ``feed``;
* ``load_audit`` by ``run_id`` and ``pipeline_name``, one row per fetch.

Writes use dynamic partition overwrite, so a rerun of a run id replaces that
run's rows (data first, audit last) instead of adding to them.  A feed whose
write fails is audited FAILED with the error text; the other feeds go on.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import (
    FAILED,
    FEEDS,
    LOAD_AUDIT,
    NO_DATA,
    NO_DATA_MESSAGE,
    REJECTED_RECORDS,
    TABLE_SCHEMAS,
    FeedSpec,
)
from ..session import stored
from ..sinks.tables import clear_partition, dealt, ensure_table, overwrite_partitions, table_exists
from ..sources.landing import Request, land_feeds
from ..sources.paged_source import fetch_page
from .ingest import FeedLoad, LoadOptions

AUDIT_PARTITIONS = ["run_id", "pipeline_name"]
RUN_PARTITION = ["run_id"]
# Quarantine rows of one fetch: a fetch loaded on its own replaces only its rows.
QUARANTINE_PARTITIONS = ["run_id", "feed"]

Clock = Callable[[], dt.datetime]


def utc_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ts_literal(t: dt.datetime):
    """A timestamp without zone; a bare datetime literal would be zoned."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def create_tables(spark: SparkSession, warehouse: str, feeds: Iterable[FeedSpec] = FEEDS.values()) -> set[str]:
    """Create the typed, quarantine and audit tables if they are absent;
    returns those of the typed and audit tables created now (so known to be empty)."""
    created = set()
    for feed in feeds:
        if ensure_table(spark, os.path.join(warehouse, feed.table), feed.schema, RUN_PARTITION):
            created.add(feed.table)
    ensure_table(spark, os.path.join(warehouse, "rejected_records"), REJECTED_RECORDS, QUARANTINE_PARTITIONS)
    if ensure_table(spark, os.path.join(warehouse, "load_audit"), LOAD_AUDIT, AUDIT_PARTITIONS):
        created.add("load_audit")
    ensure_table(spark, os.path.join(warehouse, ID_RANGES), ID_RANGES_SCHEMA, ["table_name", "run_id"])
    return created


def _read(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(os.path.join(warehouse, name))


# One row per (table, run) with the id range the run's rows took, so the next
# load finds the largest id without scanning the table.
ID_RANGES = "id_ranges"
ID_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
    ]
)


def recorded_ranges(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The id range of each run in ``table``; a row's id is its run's first id plus its position in the fetch."""
    ranges = spark.read.schema(ID_RANGES_SCHEMA).parquet(os.path.join(warehouse, ID_RANGES))
    return ranges.filter(F.col("table_name") == table)


def _id_base(spark: SparkSession, warehouse: str, table: str, empty: bool, rewritten: DataFrame | None = None) -> int:
    """The largest id in ``table``, outside the runs (``run_id``) that are ``rewritten`` whole."""
    rest = lambda df: df if rewritten is None else df.join(rewritten, "run_id", "left_anti")
    top = rest(recorded_ranges(spark, warehouse, table)).agg(F.max("last_id")).first()[0]
    if top is None and not empty:
        # No recorded ranges: whatever the table holds was not loaded here; scan it once.
        top = rest(spark.read.schema("id bigint, run_id bigint").parquet(os.path.join(warehouse, table))).agg(F.max("id")).first()[0]
    return int(top or 0)


def _record_id_ranges(warehouse: str, table: str, ranges: DataFrame) -> None:
    """Record the id range each run of a load reserved (one row per run)."""
    out = ranges.select(F.lit(table).alias("table_name"), "run_id", "first_id", "last_id")
    overwrite_partitions(out, os.path.join(warehouse, ID_RANGES), ["table_name", "run_id"], few_rows=True)


def ingest_feeds(
    spark: SparkSession,
    pages: DataFrame,
    warehouse: str,
    options: LoadOptions = LoadOptions(),
    clock: Clock = utc_clock,
    feeds: Sequence[str | FeedSpec] | None = None,
    on_progress: Callable[[str], None] | None = None,
    prepared: FeedLoad | None = None,
) -> DataFrame:
    """Load every landed fetch and append one audit row per fetch.

    ``feeds`` names the feeds to load (default: all built-in ones); a further
    feed is given by its declaration, a ``FeedSpec``, and its table is created
    if absent.  ``on_progress`` is called with the name of each table after its write
    commits (monitoring hooks; an exception from it stops the job there).
    ``prepared`` is the load of these pages where it is typed already.
    Returns the audit rows written, one per fetch (run_id, pipeline_name).
    """
    progress = on_progress or (lambda step: None)
    started = clock()
    load = prepared or FeedLoad(pages, options, feeds)
    fresh = create_tables(spark, warehouse, load.specs.values())
    if not prepared:
        load.materialise()
    outcomes = load.outcomes() if prepared else stored(load.outcomes(), "outcomes")
    runs = outcomes.select("run_id").distinct()
    ingested_at = ts_literal(started)

    write_errors: dict[str, str] = {}
    stops: list[BaseException] = []

    def write_feed(feed: str) -> None:
        spec = load.specs[feed]
        try:
            base = _id_base(spark, warehouse, spec.table, spec.table in fresh, runs)
            rows = load.stamped(feed, ingested_at, base).select(*spec.schema.fieldNames())
            overwrite_partitions(rows, os.path.join(warehouse, spec.table), RUN_PARTITION)
            _record_id_ranges(warehouse, spec.table, load.id_ranges(feed, base))
        except Exception as exc:  # one feed failing never stops the others
            write_errors[feed] = f"{type(exc).__name__}: {exc}"
            return
        _report(spec.table)

    def write_quarantine() -> None:
        try:
            overwrite_partitions(load.rejected(), os.path.join(warehouse, "rejected_records"), QUARANTINE_PARTITIONS)
        except Exception as exc:
            for feed in load.feeds:
                write_errors.setdefault(feed, f"quarantine write failed: {type(exc).__name__}: {exc}")
            return
        _report("rejected_records")

    def _report(step: str) -> None:
        try:
            progress(step)
        except BaseException as exc:
            stops.append(exc)

    # The feed tables and the quarantine are independent writes: run them side by side.
    with ThreadPoolExecutor(max_workers=len(load.feeds) + 1) as pool:
        for f in [pool.submit(write_feed, feed) for feed in load.feeds] + [pool.submit(write_quarantine)]:
            f.result()
    if stops:
        raise stops[0]
    # A rerun also replaces what an earlier attempt left for fetches that now
    # have no such rows, and a failed write leaves none behind.
    broken = F.col("feed").isin(*write_errors)
    if fresh != {s.table for s in load.specs.values()} | {"load_audit"} or write_errors:
        empty, clean = broken | (F.col("rows_inserted") == 0), broken | (F.col("rows_failed") == 0)
        for run, feed, no_rows, no_rejects in outcomes.filter(empty | clean).select("run_id", "feed", empty, clean).toLocalIterator():
            spec = load.specs[feed]
            if no_rows:
                clear_partition(spark, os.path.join(warehouse, spec.table), spec.schema, {"run_id": run})
            if no_rejects:
                clear_partition(spark, os.path.join(warehouse, "rejected_records"), REJECTED_RECORDS, {"run_id": run, "feed": feed})

    completed = max(clock(), started)
    lost = broken & ~F.col("status").isin(NO_DATA, FAILED)
    texts = F.create_map(*[F.lit(x) for pair in write_errors.items() for x in pair]) if write_errors else F.lit(None)
    count = lambda c: F.when(lost, 0).otherwise(F.col(c)).cast("bigint").alias(c)
    error = (
        F.when(lost, texts[F.col("feed")] if write_errors else F.lit(None).cast("string"))
        .when(F.col("status") == NO_DATA, F.lit(NO_DATA_MESSAGE))
        .when(F.col("status") == FAILED, F.coalesce("error_text", F.lit("load failed")))
    )
    # One row per fetch is numbered here, never a record.
    number = F.row_number().over(Window.orderBy("run_id", "feed"))
    base = _id_base(spark, warehouse, "load_audit", "load_audit" in fresh)
    audit = outcomes.select(
        (F.lit(base) + number).cast("bigint").alias("id"),
        "run_id",
        F.col("feed").alias("pipeline_name"),
        F.col("endpoint").alias("source_endpoint"),
        *map(count, ("rows_fetched", "rows_inserted", "rows_failed")),
        F.when(lost, F.lit(FAILED)).otherwise(F.col("status")).alias("status"),
        ts_literal(started).alias("started_at"),
        ts_literal(completed).alias("completed_at"),
        error.alias("error_message"),
    )
    audit = stored(audit.select(*LOAD_AUDIT.fieldNames()), "audit-rows")
    overwrite_partitions(audit, os.path.join(warehouse, "load_audit"), AUDIT_PARTITIONS, few_rows=True)
    _record_id_ranges(warehouse, "load_audit", audit.groupBy("run_id").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")))
    progress("load_audit")
    return audit.select(
        "run_id", "pipeline_name", "source_endpoint", "rows_fetched", "rows_inserted", "rows_failed",
        "status", "started_at", "completed_at", "error_message",
    )


def fetch_and_load(
    spark: SparkSession,
    fetches: DataFrame,
    warehouse: str,
    request: Request = fetch_page,
    options: LoadOptions = LoadOptions(),
    clock: Clock = utc_clock,
    feeds: Sequence[str | FeedSpec] | None = None,
) -> DataFrame:
    """Fetch feeds of unknown size, land every response in the warehouse and load the landed pages.

    ``fetches`` has ``run_id``, ``feed`` and ``endpoint``.  Run again with the same
    run ids, it requests only what failed before and replaces the earlier load.
    Returns the audit rows, one per fetch.
    """
    pages = land_feeds(fetches, os.path.join(warehouse, "responses"), request=request)
    return ingest_feeds(spark, pages, warehouse, options, clock, feeds)


def read_warehouse(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder with its declared schema."""
    return _read(spark, warehouse, name)


def adopt_tables(spark: SparkSession, tables: Mapping[str, DataFrame], warehouse: str) -> None:
    """Start a warehouse with the rows of typed and audit tables loaded elsewhere.

    Tables that the warehouse has already are left as they are.
    """
    for name, rows in tables.items():
        path = os.path.join(warehouse, name)
        if not table_exists(spark, path):
            # The audit table has a file for each fetch, with a row or a few.
            audit = name == "load_audit"
            keys = AUDIT_PARTITIONS if audit else RUN_PARTITION
            dealt(rows, keys, few_rows=audit).write.partitionBy(*keys).parquet(path)


def load_runs(spark: SparkSession, pages: DataFrame, warehouse: str, runs: Iterable[int], options: LoadOptions = LoadOptions()) -> None:
    """Load the given runs of ``pages`` into one lasting warehouse, each by an execution of its own.

    The pages of all runs are parsed and typed together first.
    """
    runs = list(runs)
    load = FeedLoad(pages.filter(F.col("run_id").isin(*runs)), options)
    load.store_by_run()
    for run in runs:
        ingest_feeds(spark, pages.filter(F.col("run_id") == run), warehouse, options, prepared=load.of_run(run))


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows per (table, run) of the typed and audit tables of a warehouse."""
    parts = []
    for name in ("death_counts", "chronic_indicators", "vaccination_counts", "load_audit"):
        parts.append(
            _read(spark, warehouse, name).groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "run_id", "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
