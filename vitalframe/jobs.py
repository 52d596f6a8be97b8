"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the tables it
needs with their declared schemas and returns the result DataFrame of the
matching plan; jobs that write tables do so under a fresh folder of the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .plans import audit as audit_plans
from .plans import chronic as chronic_plans
from .plans import deaths as death_plans
from .plans import distribution as distribution_plans
from .plans import history as history_plans
from .plans import ingest as ingest_plans
from .plans import keys as key_plans
from .plans import known as known_plans
from .plans import loading as loading_plans
from .plans import publish as publish_plans
from .plans import quality as quality_plans
from .plans import states as state_plans
from .plans import totals as totals_plans
from .plans import upkeep as upkeep_plans
from .plans import vaccination as vaccination_plans
from .schemas import DEFAULT_MAX_ROWS, DISTRIBUTED, DOSE_SUPPLY, FEEDS, FeedSpec, Field
from .session import apply_defaults, new_workspace
from .sources.landing import Request
from .sources.paged_source import fetch_page
from .sources.tables import read_table

# Moment the freshness reports are computed at when run as a fixed check.
REPORT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, tables_dir, name)


# Mortality reports.


def deaths_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.deaths_by_state(_t(spark, tables_dir, "death_counts"))


def deaths_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.deaths_by_age_group(_t(spark, tables_dir, "death_counts"))


def weekly_death_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.weekly_death_trend(_t(spark, tables_dir, "death_counts"))


def top_conditions_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.top_conditions_by_age(_t(spark, tables_dir, "death_counts"))


def deaths_by_condition_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.deaths_by_condition_group(_t(spark, tables_dir, "death_counts"))


def mentions_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.mentions_by_condition(_t(spark, tables_dir, "death_counts"))


def weekly_deaths_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.weekly_deaths_by_state(_t(spark, tables_dir, "death_counts"))


def weekly_deaths_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.weekly_deaths_by_age_group(_t(spark, tables_dir, "death_counts"))


def top_states_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.top_states_by_condition(_t(spark, tables_dir, "death_counts"))


def death_suppression_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.death_suppression_by_state(_t(spark, tables_dir, "death_counts"))


def death_reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.death_reporting_lag(_t(spark, tables_dir, "death_counts"))


def condition_group_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.condition_group_share_by_state(_t(spark, tables_dir, "death_counts"))


def _current_deaths(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return history_plans.current_rows(_t(spark, tables_dir, "death_counts"), "death_counts", columns)


def weekly_death_trend_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.weekly_death_trend(_current_deaths(spark, tables_dir, ["end_week", "covid_19_deaths"]))


def deaths_by_state_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.deaths_by_state(_current_deaths(spark, tables_dir, ["state", "covid_19_deaths"]))


def excess_deaths_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_plans.excess_deaths_by_week(_current_deaths(spark, tables_dir, ["state", "end_week", "covid_19_deaths"]))


# Chronic-disease reports.


def prevalence_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chronic_plans.prevalence_percentiles(_t(spark, tables_dir, "chronic_indicators"))


def question_prevalence_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chronic_plans.question_prevalence_quartiles(_t(spark, tables_dir, "chronic_indicators"))


def chronic_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chronic_plans.chronic_yoy_change(_t(spark, tables_dir, "chronic_indicators"))


def chronic_yoy_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chronic_plans.chronic_yoy_by_state(_t(spark, tables_dir, "chronic_indicators"))


def chronic_state_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chronic_plans.chronic_state_burden(_t(spark, tables_dir, "chronic_indicators"))


def topic_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chronic_plans.topic_top_states(_t(spark, tables_dir, "chronic_indicators"))


def indicator_value_distribution(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Summarise each load once, then answer from the stored summaries."""
    summaries = summaries or new_workspace(spark, "indicator-summaries")
    distribution_plans.summarise_loads(_t(spark, tables_dir, "chronic_indicators"), summaries)
    return distribution_plans.value_distribution(spark, summaries)


# Vaccination reports.


def vaccination_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_plans.vaccination_progress(_t(spark, tables_dir, "vaccination_counts"))


def vaccination_progress_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = history_plans.current_rows(
        _t(spark, tables_dir, "vaccination_counts"),
        "vaccination_counts",
        ["location", "series_complete", "administered_dose1", "additional_doses"],
    )
    return vaccination_plans.vaccination_progress(current)


def vaccination_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_plans.vaccination_rollout(_t(spark, tables_dir, "vaccination_counts"))


def booster_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_plans.booster_rollout(_t(spark, tables_dir, "vaccination_counts"))


def completion_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_plans.completion_rollout(_t(spark, tables_dir, "vaccination_counts"))


def location_dose_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_plans.location_dose_deltas(_t(spark, tables_dir, "vaccination_counts"))


def counter_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_plans.counter_corrections(_t(spark, tables_dir, "vaccination_counts"))


def latest_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_plans.latest_counters(_t(spark, tables_dir, "vaccination_counts"))


# States across the three subjects.


def _subjects(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [_t(spark, tables_dir, n) for n in ("death_counts", "chronic_indicators", "vaccination_counts")]


def state_health_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_plans.state_health_profile(*_subjects(spark, tables_dir))


def weekly_deaths_and_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_plans.weekly_deaths_and_coverage(*_subjects(spark, tables_dir))


def reports_as_known(spark: SparkSession, tables_dir: str, moments: Sequence[dt.datetime] = known_plans.MONTH_STARTS) -> DataFrame:
    return known_plans.reports_as_known(_t(spark, tables_dir, "death_counts"), _t(spark, tables_dir, "vaccination_counts"), moments)


# Load history.


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_plans.repeated_records(
        _t(spark, tables_dir, "death_counts"),
        _t(spark, tables_dir, "chronic_indicators"),
        _t(spark, tables_dir, "vaccination_counts"),
    )


def death_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_plans.death_count_revisions(_t(spark, tables_dir, "death_counts"))


# Audit and freshness.


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_plans.audit_summary(_t(spark, tables_dir, "load_audit"))


def data_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return audit_plans.data_freshness(
        _t(spark, tables_dir, "death_counts"),
        _t(spark, tables_dir, "chronic_indicators"),
        _t(spark, tables_dir, "vaccination_counts"),
        as_of,
    )


def load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_plans.load_latency(_t(spark, tables_dir, "feed_requests"), _t(spark, tables_dir, "load_audit"))


def missed_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_plans.missed_feed_records(_t(spark, tables_dir, "load_audit"), _t(spark, tables_dir, "feed_requests"))


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_plans.run_durations(_t(spark, tables_dir, "load_audit"))


def failed_run_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_plans.failed_run_errors(_t(spark, tables_dir, "load_audit"))


def unusual_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_plans.unusual_loads(_t(spark, tables_dir, "load_audit"))


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_plans.daily_load_volume(_t(spark, tables_dir, "load_audit"))


def audit_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_plans.audit_reconciliation(
        _t(spark, tables_dir, "load_audit"),
        _t(spark, tables_dir, "death_counts"),
        _t(spark, tables_dir, "chronic_indicators"),
        _t(spark, tables_dir, "vaccination_counts"),
    )


# Loading landed pages.


AUDIT_COLUMNS = [
    "run_id", "pipeline_name", "source_endpoint", "rows_fetched", "rows_inserted", "rows_failed",
    "status", "started_at", "completed_at", "error_message",
]


def _load(spark: SparkSession, tables_dir: str, options: ingest_plans.LoadOptions = ingest_plans.LoadOptions()):
    return ingest_plans.FeedLoad(_t(spark, tables_dir, "feed_pages"), options)


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_plans.page_records(_load(spark, tables_dir))


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).outcomes().select(
        "run_id", "feed", "pages", "rows_fetched", "rows_inserted", "rows_failed", "status"
    )


def _typed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    spec = FEEDS[feed]
    return _load(spark, tables_dir).typed(feed).select(
        "run_id", "record_pos", "batch_no", "row_error", "violation", *spec.columns
    )


def typed_death_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir, "covid_deaths")


def typed_chronic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir, "chronic_disease")


def typed_vaccination_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir, "vaccination")


def _load_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Accepted, stamped rows of one feed, appended to a fresh table of its shape."""
    spec = FEEDS[feed]
    now = loading_plans.ts_literal(loading_plans.utc_clock())
    rows = _load(spark, tables_dir).stamped(feed, now).checkpoint(eager=True)
    target = new_workspace(spark, spec.table)
    loading_plans.overwrite_partitions(
        rows.select(*loading_plans.TABLE_SCHEMAS[spec.table].fieldNames()), target, loading_plans.RUN_PARTITION
    )
    return rows


def load_death_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_feed(spark, tables_dir, "covid_deaths")


def load_chronic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_feed(spark, tables_dir, "chronic_disease")


def load_vaccination_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_feed(spark, tables_dir, "vaccination")


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _load(spark, tables_dir).rejected().checkpoint(eager=True)
    loading_plans.overwrite_partitions(rows, new_workspace(spark, "rejected_records"), loading_plans.QUARANTINE_PARTITIONS)
    return rows


def load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).batches()


def _ingest(spark: SparkSession, tables_dir: str, options: ingest_plans.LoadOptions, label: str) -> DataFrame:
    apply_defaults(spark)
    warehouse = new_workspace(spark, label)
    pages = read_table(spark, tables_dir, "feed_pages")
    return loading_plans.ingest_feeds(spark, pages, warehouse, options)


def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, ingest_plans.LoadOptions(), "warehouse")


def capped_ingest(spark: SparkSession, tables_dir: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    return _ingest(spark, tables_dir, ingest_plans.LoadOptions(max_rows=max_rows), "capped-warehouse")


def row_level_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, ingest_plans.LoadOptions(batch_size=1), "row-level-warehouse")


def fetch_feeds(spark: SparkSession, warehouse: str, run_id: int, request: Request = fetch_page) -> DataFrame:
    """Fetch the three feeds, land their responses and load them into ``warehouse``; return the audit rows.

    Called again with the same ``run_id``, it requests only the pages that failed.
    """
    apply_defaults(spark)
    fetches = spark.createDataFrame([(run_id, f.name, f.endpoint) for f in FEEDS.values()], "run_id bigint, feed string, endpoint string")
    return loading_plans.fetch_and_load(spark, fetches, warehouse, request)


def load_into_warehouse(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the landed runs one by one into a lasting warehouse, the newest twice;
    return the rows per table and run that it then holds.

    A new warehouse starts with the rows of all earlier loads.
    """
    warehouse = warehouse or new_workspace(spark, "lasting-warehouse")
    loading_plans.adopt_tables(spark, _history(spark, tables_dir), warehouse)
    pages = _t(spark, tables_dir, "feed_pages")
    runs = sorted(r[0] for r in pages.select("run_id").distinct().collect())
    loading_plans.load_runs(spark, pages, warehouse, runs + runs[-1:])
    return loading_plans.table_counts(spark, warehouse)


def load_declared_feed(spark: SparkSession, tables_dir: str, feed: FeedSpec = DOSE_SUPPLY, served_by: str = "vaccination") -> DataFrame:
    """Load a feed known only by its declaration from the pages that ``served_by`` landed."""
    warehouse = new_workspace(spark, "declared-feed")
    pages = ingest_plans.pages_of(_t(spark, tables_dir, "feed_pages"), served_by, feed)
    loading_plans.ingest_feeds(spark, pages, warehouse, feeds=[feed])
    rows = spark.read.schema(feed.schema).parquet(os.path.join(warehouse, feed.table))
    first = loading_plans.recorded_ranges(spark, warehouse, feed.table).select("run_id", "first_id")
    return rows.join(first, "run_id").select("run_id", (F.col("id") - F.col("first_id")).alias("record_pos"), *feed.columns)


def remove_failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed tables without the rows that failed loads left; report what went."""
    tables = _history(spark, tables_dir)
    return upkeep_plans.remove_failed_loads(spark, tables["load_audit"], tables, new_workspace(spark, "cleaned-tables"))


# Current versions, merged into current tables.


def _merge_into_current(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Upsert the whole history of ``table`` into a fresh current table and read it back."""
    target = new_workspace(spark, f"current_{table}")
    merged = history_plans.merge_current(None, _t(spark, tables_dir, table), table)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def current_death_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _merge_into_current(spark, tables_dir, "death_counts")
    return cur.select(*history_plans.DEATH_KEY, *history_plans.DEATH_VALUES)


def current_chronic_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _merge_into_current(spark, tables_dir, "chronic_indicators")
    return cur.select(*history_plans.CHRONIC_KEY, *history_plans.CHRONIC_VALUES)


def current_vaccination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _merge_into_current(spark, tables_dir, "vaccination_counts")
    return cur.select(*history_plans.VACCINATION_KEY, *history_plans.VACCINATION_VALUES)


def merge_current_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed pages' rows into the three stored current tables; count what changed."""
    load = _load(spark, tables_dir)
    load.materialise()
    now = loading_plans.ts_literal(loading_plans.utc_clock())
    merged, rows = new_workspace(spark, "merged-tables"), []
    for feed, spec in FEEDS.items():
        stored = _merge_into_current(spark, tables_dir, spec.table)
        top = stored.agg(F.max("id")).first()[0] or 0
        landed = load.stamped(feed, now, top)
        counts = upkeep_plans.merge_landed(stored, landed, spec.table, os.path.join(merged, spec.table))
        rows.append((spec.table, *(counts[c] for c in MERGE_COUNTS)))
    return spark.createDataFrame(rows, "table_name string, " + ", ".join(f"{c} bigint" for c in MERGE_COUNTS))


def refresh_death_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry the stored weekly deaths per state through the landed runs, one after another."""
    load = ingest_plans.FeedLoad(_t(spark, tables_dir, "feed_pages"), feeds=["covid_deaths"])
    load.materialise()
    landed = load.accepted("covid_deaths")
    runs = sorted(r[0] for r in landed.select("run_id").distinct().collect())
    stored = _merge_into_current(spark, tables_dir, "death_counts")
    return totals_plans.refresh_death_totals(spark, stored, landed, runs, new_workspace(spark, "death-totals"))


def reprocess_for_new_field(spark: SparkSession, tables_dir: str, added: Field = DISTRIBUTED) -> DataFrame:
    """Load the vaccination feed, then add a column to its table and fill it from the stored pages; rows per run before and after."""
    feed, warehouse = FEEDS["vaccination"], new_workspace(spark, "reprocessed")
    tables = _history(spark, tables_dir)
    loading_plans.adopt_tables(spark, {n: tables[n] for n in (feed.table, "load_audit")}, warehouse)
    pages = _t(spark, tables_dir, "feed_pages").filter(F.col("feed") == feed.name)
    loading_plans.ingest_feeds(spark, pages, warehouse, feeds=[feed])
    before = loading_plans.read_warehouse(spark, warehouse, feed.table).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_before"))
    before = before.checkpoint()  # the next load replaces rows that it counts
    after = upkeep_plans.refill(spark, pages, warehouse, feed.extended(added, LongType())).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_after"), F.count(added.column).alias("filled_rows"), F.sum(F.col(added.column).cast("decimal(28,0)")).alias("_total")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return before.join(after, "run_id", "full").select("run_id", *map(zero, ("rows_before", "rows_after", "filled_rows")), F.col("_total").cast("decimal(38,0)").alias(f"{added.column}_total"))


MERGE_COUNTS = ["stored_keys", "landed_rows", "added_keys", "replaced_keys", "revised_keys", "current_rows"]


# Landed-page quality.


def page_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _t(spark, tables_dir, "feed_pages")
    return quality_plans.page_fetch_health(pages, ingest_plans.FeedLoad(pages))


def record_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_plans.record_key_inventory(_load(spark, tables_dir))


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_plans.field_quality_profile(_load(spark, tables_dir))


def suggest_renamed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_plans.suggest_renamed_keys(_load(spark, tables_dir))


def rejected_reasons_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_plans.rejected_reasons_by_field(_load(spark, tables_dir))


# Publishing and refresh.


def _history(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: _t(spark, tables_dir, n) for n in ("death_counts", "chronic_indicators", "vaccination_counts", "load_audit")}


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_workspace(spark, "reports")
    return publish_plans.publish_reports(spark, _history(spark, tables_dir), target, REPORT_AS_OF)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed pages, then load health over the audit history plus the new rows."""
    warehouse = new_workspace(spark, "refresh-warehouse")
    loading_plans.ingest_feeds(spark, _t(spark, tables_dir, "feed_pages"), warehouse)
    audit = _t(spark, tables_dir, "load_audit").unionByName(loading_plans.read_warehouse(spark, warehouse, "load_audit"))
    return audit_plans.audit_summary(audit)


def freshness_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed pages, then freshness of the typed tables including the new rows."""
    warehouse = new_workspace(spark, "freshness-warehouse")
    loading_plans.ingest_feeds(spark, _t(spark, tables_dir, "feed_pages"), warehouse)
    tables = [
        _t(spark, tables_dir, n).unionByName(loading_plans.read_warehouse(spark, warehouse, n))
        for n in ("death_counts", "chronic_indicators", "vaccination_counts")
    ]
    return audit_plans.data_freshness(*tables, as_of=loading_plans.utc_clock())


class _Stop(Exception):
    """Raised by the restart check to stop a load partway."""


def ingest_restart(spark: SparkSession, tables_dir: str, stop_after: str = "death_counts") -> DataFrame:
    """Stop a load after one table's write, run it again on the same pages,
    and return the final row counts per table and run."""
    warehouse = new_workspace(spark, "restart-warehouse")
    pages = _t(spark, tables_dir, "feed_pages")

    def stop(step: str) -> None:
        if step == stop_after:
            raise _Stop(step)

    try:
        loading_plans.ingest_feeds(spark, pages, warehouse, on_progress=stop)
    except _Stop:
        pass
    loading_plans.ingest_feeds(spark, pages, warehouse)
    return loading_plans.table_counts(spark, warehouse)


def incremental_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed pages through the incremental loader until drained;
    return the audit rows it wrote, one per fetch."""
    from .streaming.incremental import drain, start_incremental_ingest

    apply_defaults(spark)
    workspace = new_workspace(spark, "stream")
    warehouse = os.path.join(workspace, "warehouse")
    query = start_incremental_ingest(
        spark,
        f"{tables_dir}/feed_pages.parque[t]",  # as a pattern it may name one file or a folder of files
        warehouse,
        os.path.join(workspace, "checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    drain(spark, warehouse)
    return loading_plans.read_warehouse(spark, warehouse, "load_audit").select(*AUDIT_COLUMNS)
