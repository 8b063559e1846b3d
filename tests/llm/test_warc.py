"""WARC archives: what is read back against the pages, and the order of the index."""

from __future__ import annotations

import base64
import hashlib
import random

from pyspark.sql import functions as F

from leadspark.llm import warc
from leadspark.session import checkpoint_dir


def test_loser_tree_merges():
    rng = random.Random(1)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((rng.randint(0, 50), r, i) for i in range(rng.choice([0, 1, 40]))) for r in range(k)]
        assert list(warc.merged(runs)) == sorted(x for run in runs for x in run)


def test_pages_come_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 100_000)
    pages = [(i, f"http://h{i % 7}.example.com/{i % 3}", ["<p>é</p>", f"page {i}\r\n\r\nWARC/1.1\r\n", None, "", "漢" * 9000][i % 5 if i < 60 else 1], 9) for i in range(300)]
    pages += [(1000, None, "x\n", 9), (1001, "not a url [", "x\n", 9), (1002, "http://[bad/\n", "lone", 9)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, size int").withColumn("captured", F.timestamp_seconds(1_700_000_000 - F.col("page_id")))
    for least in (0, 5):
        got = {r.page_id: r for r in warc.archive(df, least).collect()}
        latest: dict = {}
        for i, _, html, _ in pages:
            latest[html or ""] = max(i, latest.get(html or "", i))
        assert len(got) == len(pages)
        for i, _, html, _ in pages:
            payload = (html or "").encode()
            again = latest[html or ""] != i and len(payload) >= least
            r = got[i]
            assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert (r.record_type, r.refers_to) == (("revisit", latest[html or ""]) if again else ("response", None))
    index = warc.archive(df).select("url_key", "captured", "page_id", F.spark_partition_id().alias("p")).collect()
    keys = [tuple(r)[:3] for r in sorted(index, key=lambda r: r.p)]
    assert keys == sorted(keys) and keys[-1][0] != keys[0][0]
    assert "com,example,h1)/1" in {k[0] for k in keys}


def test_null_and_repeated_ids(spark):
    big = 2**60 + 1
    pages = [(big, "http://a.com/", "same"), (big, "http://a.com/", "same"), (big, "http://a.com/", "other"), (7, "http://a.com/", "same"), (None, "http://a.com/", "same"), (None, None, "lone")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured", F.timestamp_seconds(F.lit(0)))
    got = [(r.page_id, r.url, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive(df).collect()]
    a = "http://a.com/"
    want = [(big, a, 4, "response", None)] * 2 + [(big, a, 5, "response", None), (7, a, 4, "revisit", big), (None, a, 4, "response", None), (None, "", 4, "response", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_times_are_utc_in_any_session(spark):
    df = spark.createDataFrame([(1, "http://a.com/", "x")], "page_id long, url string, html string").withColumn("captured", F.timestamp_seconds(F.lit(1_700_000_000)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            path = f"{checkpoint_dir(spark)}/warc-{name[:3]}"
            warc.write_archives(df, path)
            assert "WARC-Date: 2023-11-14T22:13:20Z" in "\n".join(r[0] for r in spark.read.text(path).collect())
            assert warc.archive(df).first()["captured"] == "2023-11-14T22:13:20Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_table(spark):
    assert warc.archive(spark.createDataFrame([], "page_id long, url string, html string, captured timestamp")).collect() == []
