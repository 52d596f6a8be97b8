"""Report shapes shared by the reports, parameterised by column.

Each shape aggregates first and applies its windows to the aggregated rows,
so a window without a partition key only ever sees one row per group
(state, age group, week, date), never fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import as_int, pct, round_ratio


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def ranked_totals(
    df: DataFrame,
    key: str,
    measure: str,
    total: str,
    rank: str,
    share: str,
) -> DataFrame:
    """Sum ``measure`` per ``key``, rank totals descending (ties share, gaps follow)
    and give each group's share of the grand total to 2 decimals."""
    agg = df.groupBy(key).agg(F.sum(measure).cast("bigint").alias(total))
    everything = Window.partitionBy()
    ranked = agg.withColumn(rank, F.rank().over(Window.orderBy(F.col(total).desc())))
    grand = F.sum(total).over(everything)
    return ranked.select(
        key,
        total,
        F.col(rank).cast("int").alias(rank),
        pct(F.col(total), grand, 2).alias(share),
    )


def running_share(df: DataFrame, key: str, measure: str, total: str, running: str, share: str) -> DataFrame:
    """Sum ``measure`` per ``key``; running total from largest to smallest
    (ties by key ascending) and share of the grand total to 2 decimals."""
    agg = df.groupBy(key).agg(F.sum(measure).cast("bigint").alias(total))
    order = Window.orderBy(F.col(total).desc(), F.col(key).asc_nulls_last())
    frame = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.select(
        key,
        total,
        F.sum(total).over(frame).cast("bigint").alias(running),
        pct(F.col(total), F.sum(total).over(Window.partitionBy()), 2).alias(share),
    )


def moving_trend(
    df: DataFrame,
    partition: Sequence[str] | str,
    period: str,
    measure: str,
    total: str = "weekly_deaths",
    avg: str = "moving_avg_4wk",
    prev: str = "prev_week",
    change: str = "week_over_week_change",
    rows: int = 4,
) -> DataFrame:
    """Sum ``measure`` per (partition, period); over periods in ascending order,
    the mean of up to ``rows`` present periods rounded to a whole number, the
    previous period's total and the change from it."""
    keys = _cols(partition)
    agg = df.groupBy(*keys, period).agg(F.sum(measure).cast("bigint").alias(total))
    order = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_last())
    frame = order.rowsBetween(-(rows - 1), Window.currentRow)
    prev_total = F.lag(total, 1).over(order)
    return agg.select(
        *keys,
        period,
        total,
        round_ratio(F.sum(total).over(frame), F.count(total).over(frame), 0).alias(avg),
        prev_total.cast("bigint").alias(prev),
        (F.col(total) - prev_total).cast("bigint").alias(change),
    )


def top_k_per_group(
    df: DataFrame,
    group: str,
    item: str,
    measure: str,
    total: str,
    rank: str,
    k: int,
) -> DataFrame:
    """Sum ``measure`` per (group, item) and keep items ranked within ``k``
    per group, ties included (rank with gaps)."""
    agg = df.groupBy(group, item).agg(F.sum(measure).cast("bigint").alias(total))
    w = Window.partitionBy(group).orderBy(F.col(total).desc())
    return (
        agg.withColumn(rank, F.rank().over(w))
        .filter(F.col(rank) <= k)
        .select(group, item, total, F.col(rank).cast("int").alias(rank))
    )


def exact_mean_parts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: exact sum (decimal), count, and a high-precision mean for ordering."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias("_sum"),
        F.count(value).alias("_n"),
    ).withColumn("_mean", F.col("_sum") / F.col("_n"))


def mean_rounded(places: int, scale: int = 6) -> Column:
    """The exact mean ``_sum / _n`` rounded half away from zero."""
    return round_ratio(as_int(F.col("_sum") * F.lit(10**scale)), F.col("_n") * F.lit(10**scale), places)


def quantile_bands(
    df: DataFrame,
    group: str,
    item: str,
    value: str,
    avg: str = "avg_prevalence",
    quartile: str = "quartile",
    percentile: str = "percentile_rank",
) -> DataFrame:
    """Mean ``value`` per (group, item); its quartile (ties by item, NULL last)
    and percentile rank among the group's items, both ascending on the exact mean."""
    parts = exact_mean_parts(df, [group, item], value)
    by_mean = Window.partitionBy(group).orderBy(F.col("_mean").asc())
    by_mean_item = Window.partitionBy(group).orderBy(F.col("_mean").asc(), F.col(item).asc_nulls_last())
    n = F.count(F.lit(1)).over(Window.partitionBy(group))
    r = F.rank().over(by_mean)
    return parts.select(
        group,
        item,
        mean_rounded(2).alias(avg),
        F.ntile(4).over(by_mean_item).cast("int").alias(quartile),
        F.when(n == 1, F.lit(0.0)).otherwise(round_ratio((r - 1) * 100, n - 1, 1)).alias(percentile),
    )


def period_change(
    df: DataFrame,
    partition: Sequence[str],
    period: str,
    value: str,
    period_alias: str = "yr",
) -> DataFrame:
    """Mean ``value`` per (partition, period); change and percent change from
    the previous period present (ascending, NULL period last), all exact."""
    keys = list(partition)
    parts = df.groupBy(*keys, F.col(period).alias(period_alias)).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_n")
    )
    order = Window.partitionBy(*keys).orderBy(F.col(period_alias).asc_nulls_last())
    s1 = as_int(F.col("_sum") * F.lit(10**6))
    c1 = F.col("_n")
    with_prev = parts.select(
        *keys,
        period_alias,
        s1.alias("_s1"),
        c1.alias("_c1"),
        F.lag(s1).over(order).alias("_s2"),
        F.lag(c1).over(order).alias("_c2"),
    )
    s1, c1, s2, c2 = (F.col(c) for c in ("_s1", "_c1", "_s2", "_c2"))
    diff_num = s1 * as_int(c2) - s2 * as_int(c1)
    return with_prev.select(
        F.col(period_alias),
        *keys,
        round_ratio(s1, c1 * F.lit(10**6), 2).alias("avg_value"),
        round_ratio(s2, c2 * F.lit(10**6), 2).alias("prev_year_value"),
        round_ratio(diff_num, as_int(c1) * as_int(c2) * F.lit(10**6), 2).alias("yoy_change"),
        F.when(s2 == 0, F.lit(None).cast("double"))
        .otherwise(round_ratio(diff_num * F.lit(100), as_int(c1) * s2, 1))
        .alias("yoy_pct_change"),
    )


def positive_increments(
    df: DataFrame,
    partition: str,
    order: str,
    counter: str,
    out: str,
    rows: int = 4,
) -> DataFrame:
    """Per ``order`` value: the sum of positive increases of a cumulative
    ``counter`` from the previous row of the same ``partition`` (rows ordered
    by ``order`` ascending with NULL last, then by the counter), with an
    unrounded mean over up to ``rows`` present dates.

    No window runs over the fact rows.  Within one (partition, date) group
    rows are ordered by the counter, so their increases are all non-negative
    and sum to ``max - min``; only the group's first row is compared with the
    previous group, whose last row holds that group's maximum.  So a hash
    aggregate (combined map-side, safe for a location holding most rows)
    reduces the rows to one per (partition, date), and the lag runs over those.
    """
    kept = df.filter(F.col(counter).isNotNull())
    groups = kept.groupBy(partition, order).agg(F.min(counter).alias("_lo"), F.max(counter).alias("_hi"))
    w = Window.partitionBy(partition).orderBy(F.col(order).asc_nulls_last())
    prev_hi = F.lag("_hi").over(w)
    stepped = groups.select(order, "_lo", "_hi", prev_hi.alias("_prev"))
    first_up = F.col("_prev").isNotNull() & (F.col("_lo") > F.col("_prev"))
    within_up = F.col("_hi") > F.col("_lo")
    gain = F.when(first_up, F.col("_lo") - F.col("_prev")).otherwise(F.lit(0)) + (F.col("_hi") - F.col("_lo"))
    per_date = (
        stepped.filter(first_up | within_up)
        .groupBy(order)
        .agg(F.sum(gain).cast("bigint").alias(out))
    )
    frame = Window.orderBy(F.col(order).asc_nulls_last()).rowsBetween(-(rows - 1), Window.currentRow)
    return per_date.select(order, out, F.avg(out).over(frame).alias("rolling_4wk_avg"))


def counter_steps(df: DataFrame, partition: str, order: str, counter: str) -> DataFrame:
    """One row per distinct (partition, order, counter) value with its copies,
    the least ``id`` among them and the step from the previous distinct value.

    Rows ordered by (order asc NULL last, counter asc, id asc) within a
    partition change value only at the first row (least id) of each distinct
    (order, counter) group; every other row repeats its predecessor.  The
    groups come from a map-side-combined aggregate, so copies of one value,
    however many, never meet in one task.
    """
    kept = df.filter(F.col(counter).isNotNull())
    groups = kept.groupBy(partition, order, counter).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id")
    )
    w = Window.partitionBy(partition).orderBy(F.col(order).asc_nulls_last(), F.col(counter).asc())
    return groups.withColumn("step", F.col(counter) - F.lag(counter).over(w))


def in_bounded_parts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows dealt by key in parts of bounded size, for an aggregate that sorts its rows.

    Such an aggregate sorts all that a task reads at once, and a Parquet file can hold
    millions of repetitive rows in one indivisible piece.  Adaptive execution cuts these
    parts to size, also that of a key with very many copies.
    """
    # The aggregate's own exchange hashes otherwise, so it stays and these parts may be cut.
    return df.withColumn("_dealt_by", F.hash(*keys)).hint("rebalance", "_dealt_by")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (all order columns non-NULL).

    Done as an aggregate of ``max(struct(order..., payload...))`` over parts of
    bounded size, combined before they meet, so a key repeated across many loads
    never gathers its copies into one task.
    """
    picked = F.max(F.struct(*[F.col(c) for c in list(order) + [p for p in payload if p not in order]]))
    # The aggregate sorts by its keys; a leading hash of the key makes that a
    # sort on one long, with the (often long) text keys compared only on ties.
    # Equal keys hash equally, NULLs included, so the groups are unchanged.
    out = in_bounded_parts(df, keys).groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys).agg(picked.alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])
