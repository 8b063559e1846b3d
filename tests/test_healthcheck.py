"""Health check results on small hand-built inputs."""

from __future__ import annotations

from datetime import timedelta

from leadspark import jobs
from leadspark.plans import quality
from leadspark.warehouse import Warehouse


def test_healthcheck_grades_each_check(spark):
    fresh = spark.createDataFrame(
        [("crm_raw", 360), ("booking_raw", 361), ("card_raw", None)], "table_name string, age_minutes long"
    )
    parity = spark.createDataFrame(
        [("contact", "PASS"), ("call", "FAIL"), ("message", "FAIL"), ("note", "NO_RAW_DATA")], "entity string, status string"
    )
    marts = {"full": spark.range(3), "empty": spark.range(0)}
    got = {r["check"]: (r["ok"], r["status"], r["detail"]) for r in quality.healthcheck(fresh, parity, marts).collect()}
    assert got == {
        "fresh:crm_raw": (True, "PASS", "age_minutes=360"),
        "fresh:booking_raw": (False, "FAIL", "age_minutes=361"),
        "fresh:card_raw": (False, "FAIL", "age_minutes=none"),
        "parity:no_failures": (False, "FAIL", "failing=call,message"),
        "non_empty:full": (True, "PASS", "rows"),
        "non_empty:empty": (False, "FAIL", "empty"),
    }


def test_a_full_stop_of_loading_fails(spark, tiny):
    """The landed rows are old, and nothing came after them."""
    newest = Warehouse(spark, tiny).newest_ingest
    failing = lambda **when: {r["check"] for r in jobs.healthcheck(spark, tiny, **when).where("not ok").collect() if r["check"].startswith("fresh:")}
    stopped = failing(as_of=newest + timedelta(days=3))
    assert stopped == failing() == {f"fresh:{name}" for name in quality.FRESHNESS_LIMITS}
