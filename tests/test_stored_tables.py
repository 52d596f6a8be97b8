"""How stored tables are read and written: in pieces that fit a task, by every core (all rows made up for the tests)."""

from __future__ import annotations

import tempfile

import pyarrow as pa

from vitalframe.operators.shapes import latest_per_key
from vitalframe.plans.loading import adopt_tables
from vitalframe.sinks.tables import overwrite_partitions


def test_large_files_are_read_in_small_pieces(spark):
    path = tempfile.mkdtemp(prefix="large-") + "/new"
    spark.range(0, 12_000_000, 1, 1).selectExpr("rand(1) AS x").write.parquet(path)
    assert spark.read.schema("x double").parquet(path).rdd.getNumPartitions() > 4


def test_python_gets_few_large_pages_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    pages = spark.range(0, 24, 1, 1).selectExpr("repeat('x', 1000000) AS body")
    found = [r.rows for r in pages.mapInArrow(sizes, "rows long").collect()]
    assert sum(found) == 24 and max(found) <= 6


def test_every_core_writes_small_partitions(spark):
    path = tempfile.mkdtemp(prefix="small-") + "/new"
    overwrite_partitions(spark.range(40).selectExpr("id", "id AS run_id"), path, ["run_id"], few_rows=True)
    files = [r[0].rsplit("/", 1)[1] for r in spark.read.parquet(path).selectExpr("input_file_name()").collect()]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1


def test_every_core_writes_the_audit_rows_of_earlier_loads(spark):
    warehouse = tempfile.mkdtemp(prefix="adopted-")
    rows = spark.range(40).selectExpr("id", "id AS run_id", "'vaccination' AS pipeline_name")
    adopt_tables(spark, {"load_audit": rows}, warehouse)
    files = [r[0].rsplit("/", 1)[1] for r in spark.read.parquet(f"{warehouse}/load_audit").selectExpr("input_file_name()").collect()]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1


def test_the_latest_version_is_sorted_for_in_small_parts(spark):
    """One file may hold very many rows: none of its readers may sort them all."""
    path = tempfile.mkdtemp(prefix="history-") + "/new"
    spark.range(0, 3000, 1, 1).selectExpr("id", "id % 7 AS key", "string(id) AS text").write.parquet(path)
    latest = latest_per_key(spark.read.schema("id long, key long, text string").parquet(path), ["key"], ["id"], ["text"])
    assert {(r.key, r.text) for r in latest.collect()} == {(n % 7, str(n)) for n in range(2993, 3000)}
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    lowest_sort_or_aggregate = plan.rindex("Aggregate")
    assert "REBALANCE" in plan[lowest_sort_or_aggregate:].upper()
