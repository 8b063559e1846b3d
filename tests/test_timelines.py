"""Timelines of contacts and deals, rescued no-shows and payload profiles, on rows made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from leadspark.plans import profiles
from leadspark.sources.raw import CRM_RAW

T0 = datetime(2025, 3, 3, 12)
HOUR = timedelta(hours=1)


def test_payload_paths(spark):
    rows = [("a", '{"x": [{"y": 1}, {"y": " "}], "z": null}', T0), ("a", '{"z": {"w": true}, "x": []}', T0 + HOUR), ("a", "[1]", T0), ("b", "{oops", T0)]
    table = spark.createDataFrame(rows, "entity_type string, payload_json string, ingested_at timestamp").repartition(3)
    got = {(r["entity_type"], r["path"]): tuple(r)[3:] for r in profiles.payload_profile({"crm_raw": table}).collect()}
    assert got == {
        ("a", "x"): (["array"], 2, 1, 1 / 3, T0, T0 + HOUR), ("a", "x[]"): (["object"], 1, 1, 1 / 3, T0, T0), ("a", "x[].y"): (["number", "string"], 1, 1, 1 / 3, T0, T0),
        ("a", "z"): (["null", "object"], 2, 1, 1 / 3, T0, T0 + HOUR), ("a", "z.w"): (["boolean"], 1, 1, 1 / 3, T0 + HOUR, T0 + HOUR),
        ("a", "(invalid)"): ([], 1, 0, 0.0, T0, T0), ("b", "(invalid)"): ([], 1, 0, 0.0, T0, T0),
    }
