"""Exact de-duplication by merging sorted digest runs up a tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.staging import staged, text_or_empty, without_rows

FAN_IN = 16
DIGEST = ["digest", "n_bytes", "text_key"]


def merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each stretch of equal digests in sorted rows to its first row, with the stretch's total ``group_size``.

    Only the last stretch of a batch is held back, since the next may go on with it.
    """
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not rows.num_rows:
            continue
        first = np.ones(rows.num_rows, dtype=bool)
        changes = [pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy(zero_copy_only=False) for c in DIGEST]
        first[1:] = np.logical_or.reduce(changes)
        at = np.flatnonzero(first)
        sizes = np.add.reduceat(rows["group_size"].to_numpy(), at)
        columns = [pa.array(sizes) if c == "group_size" else rows[c].take(pa.array(at)) for c in rows.schema.names]
        merged = pa.RecordBatch.from_arrays(columns, schema=rows.schema)
        held = merged.slice(len(at) - 1)
        yield merged.slice(0, len(at) - 1)
    if held is not None:
        yield held


def merged_run(rows: DataFrame, keep: str) -> DataFrame:
    """Sort each partition into a run by digest, then the id to keep, and merge its equal digests."""
    best = F.col("keep_id").desc_nulls_last() if keep == "largest" else F.col("keep_id").asc_nulls_last()
    return rows.sortWithinPartitions(*DIGEST, best).mapInArrow(merge_equal, rows.schema)


def merge_rounds(rows: DataFrame, keep: str, n_runs: int, fan_in: int = FAN_IN) -> Iterator[DataFrame]:
    """The runs of each partition, then those after each round of exchange; the last has every digest once.

    ``rows`` has ``run`` (the partition it lies in), ``keep_id``, ``group_size``
    and the digest.  Runs are numbered with as few digits as ``fan_in`` allows.
    In each round, the runs that differ in one digit only exchange their rows,
    so that the digit becomes that of the row's digest, and each merges what it
    receives.  A run thus stays as long as the others, however many rounds.
    """
    rounds = 1
    while fan_in**rounds < n_runs:
        rounds += 1
    base = 2
    while base**rounds < n_runs:
        base += 1
    runs = merged_run(rows.withColumn("run", F.col("run") % base**rounds), keep)
    yield runs
    for place in (base**k for k in range(rounds)):
        digit = lambda number: F.floor(number / place) % base
        moved = F.col("run") + (digit(F.pmod("text_key", F.lit(base**rounds))) - digit(F.col("run"))) * place
        runs = merged_run(runs.withColumn("run", moved.cast("int")).repartitionById(base**rounds, "run"), keep)
        yield runs


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """Group rows with identical texts; return one row per row of ``docs``.

    Columns: ``id``, ``keep_id`` (the group's ``smallest`` or ``largest`` id),
    ``group_size``, ``kept``, ``text_sha256`` and ``text_key`` (xxhash64).

    Every partition yields a sorted run of digests, which holds each text once,
    with the best id and the number of rows so far.  Runs exchange digests and
    merge, ``fan_in`` at a time, until every digest lies in a single run (see
    ``merge_rounds``), so a text copied a million times is one row per run from
    the start.  Two rows count as equal only if SHA-256, byte length and an
    independent 64-bit hash all agree.  Only digests move, so texts may be of
    any length.

    A null text equals the empty text.  Rows with the same id and text share
    one decision.  Rows without an id lose to rows with one; a group without
    any id keeps all its rows.  An empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("text_key"),
            F.spark_partition_id().alias("part"),
        ),
        "digests",
    )
    parts = (rows.agg(F.max("part")).first()[0] or 0) + 1
    n_runs = min(parts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    single = rows.select(F.spark_partition_id().alias("run"), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *DIGEST)
    *_, merged = merge_rounds(single, keep, n_runs, fan_in)
    return rows.join(merged, DIGEST).select(
        "id",
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row per distinct text (see ``exact_groups``).

    Rows that repeat the kept id and text are reduced to one as well; only such
    rows are shuffled with their text.
    """
    groups = staged(exact_groups(docs, id_col, text_col, keep), "exact-groups")
    dropped = staged(groups.where(~F.col("kept")).select("id", "text_key").distinct(), "exact-dropped")
    again = staged(
        groups.where("kept").groupBy("id", "text_key").count().where("count > 1").select("id", "text_key"), "exact-again"
    )
    rest = without_rows(docs, dropped, id_col, text_col)
    if again.isEmpty():
        return rest
    once = without_rows(rest, again, id_col, text_col)
    key = F.xxhash64(text_or_empty(text_col))
    repeats = rest.join(again, rest[id_col].eqNullSafe(again["id"]) & (key == again["text_key"]), "left_semi")
    return once.unionByName(repeats.withColumn("_key", key).dropDuplicates([id_col, "_key"]).drop("_key"))
