"""Streams into change tables: many batches, replays, late rows, and how much a small batch writes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from leadspark.sources.current import ChangeTable
from leadspark.sources.raw import CRM_RAW, read_raw

T0 = datetime(2025, 3, 3, 12)


def stored_rows(spark, path) -> int:
    return spark.read.parquet(f"{path}/changes/*").count()


def test_changes_are_folded_into_the_base(spark, scratch_dir):
    table = ChangeTable(spark, f"{scratch_dir}/t", lambda rows: rows.groupBy("id").agg(F.max("v").alias("v")))
    read = lambda: {r["id"]: r["v"] for r in table.read("id long, v int").collect()}
    assert read() == {}
    table.append(spark.range(10).withColumn("v", F.lit(1)))
    table.fold("id long, v int")
    table.append(spark.range(3).withColumn("v", F.lit(2)))
    table.fold("id long, v int")  # too few changes
    assert table.base.latest()[0] == 1 and read() == {i: 2 if i < 3 else 1 for i in range(10)}
