"""The published warehouse: one commit for a run, files that a filter skips, and rows that land later."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadspark import jobs
from leadspark.sources.current import VersionedTable
from leadspark.sources.raw import LANDING_TABLES, read_raw
from leadspark.warehouse import Warehouse


def rows(df):
    return sorted(map(str, df.collect()))


def test_queries_read_what_a_refresh_published_until_rows_land(spark, tiny, scratch_dir, monkeypatch):
    for name in (*LANDING_TABLES, "funnel_taxonomy"):
        read_raw(spark, tiny, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    reads_landed = lambda df: any("crm_raw.parquet" in f for f in df.inputFiles())
    wanted = {name: rows(getattr(Warehouse(spark, scratch_dir), name)) for name in ("speed_to_lead", "revenue_detail")}
    assert reads_landed(jobs.speed_to_lead(spark, scratch_dir))

    commit = VersionedTable.commit
    with monkeypatch.context() as m:  # a run that stops before its commit publishes nothing
        m.setattr(VersionedTable, "commit", lambda *_: 1 / 0)
        try:
            jobs.warehouse_refresh(spark, scratch_dir)
        except ZeroDivisionError:
            pass
    assert VersionedTable.commit is commit and reads_landed(jobs.speed_to_lead(spark, scratch_dir))

    counts = {r["table_name"]: r["row_count"] for r in jobs.warehouse_refresh(spark, scratch_dir).collect()}
    assert len(counts) == 19 and counts["speed_to_lead"] == len(wanted["speed_to_lead"])
    for name in wanted:
        table = getattr(jobs, name)(spark, scratch_dir)
        assert rows(table) == wanted[name] and not reads_landed(table)
    assert not reads_landed(jobs.golden_contact(spark, scratch_dir)) and not reads_landed(jobs.lead_magnet_detail(spark, scratch_dir))

    later = read_raw(spark, tiny, "crm_raw").limit(1).withColumn("ingested_at", F.lit("2031-01-01").cast("timestamp"))
    later.write.mode("append").parquet(f"{scratch_dir}/crm_raw.parquet")
    assert reads_landed(jobs.speed_to_lead(spark, scratch_dir))


def test_a_filter_on_the_cluster_key_skips_files(spark, scratch_dir):
    table = spark.range(20_000).selectExpr("concat('k', id % 50) entity_type", "id entity_id", "id % 7 v").repartition(9)
    jobs.clustered(table).write.parquet(f"{scratch_dir}/t")
    files = spark.read.parquet(f"{scratch_dir}/t").groupBy(F.input_file_name().alias("f")).agg(F.min("entity_type").alias("a"), F.max("entity_type").alias("b")).orderBy("a").collect()
    assert all(x["b"] <= y["a"] for x, y in zip(files, files[1:]))
