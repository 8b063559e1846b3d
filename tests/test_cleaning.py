"""Column cleaning functions on edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.functions.times import parse_event_time


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_email_keys(spark):
    assert _one(spark, C.email_norm, "  Ana.Lee+promo@GMail.com \t") == "ana.lee+promo@gmail.com"
    assert _one(spark, lambda c: C.email_canon(C.email_norm(c)), " Ana.Lee+promo@GoogleMail.com") == "analee@gmail.com"
    assert _one(spark, lambda c: C.email_canon(C.email_norm(c)), "ana.lee+x@example.com") == "ana.lee+x@example.com"
    assert _one(spark, C.email_norm, "   ") is None


def test_phone_last10(spark):
    assert _one(spark, C.phone_last10, "+1 (364) 901-2965") == "3649012965"
    assert _one(spark, C.phone_last10, "5760") is None


def test_name_norm(spark):
    df = spark.createDataFrame([("  Łukasz ", "O'Neil  Smith")], "f string, l string")
    assert df.select(C.name_norm("f", "l").alias("n")).first()["n"] == "ukasz oneil smith"


def test_clean_utm(spark):
    keep = ["facebook", "brand_search", "spring sale 2025"]
    drop = ["", "12345", "+1555", "a?b", "one two three four", "this is fine", "x" * 51]
    for v in keep:
        assert _one(spark, C.clean_utm, v) == v
    for v in drop:
        assert _one(spark, C.clean_utm, v) is None


def test_url_params_and_tracking(spark):
    url = "https://x.example/p?UTM_Source=fb+ads&gclid=abc&utm_campaign=&fbclid=1&keep=2#top"
    assert _one(spark, lambda c: C.url_param(c, "utm_source"), url) == "fb ads"
    assert _one(spark, lambda c: C.url_param(c, "utm_campaign"), url) is None
    cleaned = _one(spark, C.strip_tracking, url)
    assert "gclid" not in cleaned and "fbclid" not in cleaned
    assert cleaned == "https://x.example/p?UTM_Source=fb+ads&utm_campaign=&keep=2#top"
    assert _one(spark, C.strip_tracking, "https://x.example/?gclid=1") == "https://x.example/"


def test_parse_event_time(spark):
    cases = {
        "2025-09-24 22:00:57": dt.datetime(2025, 9, 24, 22, 0, 57),
        "2026-05-04T23:36:25+00:00": dt.datetime(2026, 5, 4, 23, 36, 25),
        "1771643330817": dt.datetime(2026, 2, 21, 3, 8, 50, 817000),
        "1761521801": dt.datetime(2025, 10, 26, 23, 36, 41),
        "soon": None,
    }
    for text, expected in cases.items():
        assert _one(spark, parse_event_time, text) == expected


def test_flags(spark):
    for v, expected in [("1", True), ("TRUE", True), ("0", False), ("false", False), ("maybe", None)]:
        assert _one(spark, C.to_bool_flag, v) == expected
