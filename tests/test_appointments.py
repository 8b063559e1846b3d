"""Outreach before appointments and response times by range, on rows made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from leadspark.plans import appointments, response_ranges

T0 = datetime(2025, 3, 3, 12)
HOUR = timedelta(hours=1)
CALLS = "location_id string, contact_id string, called_at timestamp, connected boolean"
TEXTS = "location_id string, contact_id string, sent_at timestamp, direction string, message_type string"


def outreach(spark):
    calls = [("l", "c1", T0, True), ("l", "c1", T0 + HOUR, False), ("l", "c1", T0 + 5 * HOUR, True), ("other", "c1", T0, True), ("l", "c2", T0, False)]
    texts = [("l", "c1", T0 + HOUR, "outbound", "sms"), ("l", "c1", T0 + HOUR, "inbound", "sms"), ("l", "c1", T0 + HOUR, "outbound", "email")]
    return spark.createDataFrame(calls, CALLS), spark.createDataFrame(texts, TEXTS)


def test_touches_count_in_every_appointment_that_spans_them(spark):
    invitees = [("i1", T0, T0 + 5 * HOUR, "active", "active"), ("i2", T0 + HOUR, T0 + 9 * HOUR, "active", None), ("i3", T0, T0 + HOUR, "active", "Cancelled"),
                ("i4", T0, T0, "active", "active"), ("i5", T0, T0 + HOUR, "active", "active"), ("i6", None, T0, "active", "active"), ("i7", T0, T0 + HOUR, "active", "active")]
    who = {"i5": "c2", "i7": None}
    matches = [(i, "e", "l", who.get(i, "c1")) for i, *_ in invitees]
    i = spark.createDataFrame(invitees, "invitee_id string, created_at timestamp, start_time timestamp, invitee_status string, event_status string")
    m = spark.createDataFrame(matches, "invitee_id string, event_id string, location_id string, contact_id string")
    got = {r["invitee_id"]: (r["calls"], r["texts"], r["connected_touches"], r["reached"]) for r in appointments.appointment_touches(m, i, *outreach(spark)).collect()}
    assert got == {"i1": (2, 1, 2, True), "i2": (2, 1, 2, True), "i4": (0, 0, 0, False), "i5": (1, 0, 0, False)}


def test_an_unanswered_call_does_not_reach_anyone(spark):
    day = 24 * HOUR
    rows = [
        ("l", "c1", "i1", T0, T0 + day, "active", False, "h1"),  # texted and answered, showed
        ("l", "c2", "i2", T0, T0 + day, "active", False, "h1"),  # called in vain, showed
        ("l", "c3", "i3", T0, T0 + day, "active", True, "h1"),  # no touch, rescheduled
        ("l", "c1", "i4", T0, T0 + day, "canceled", False, "h1"),
        ("l", "c1", "i5", T0, T0 + 20 * day, "active", False, "h1"),  # in the future
    ]
    booked = spark.createDataFrame(rows, "location_id string, contact_id string, invitee_id string, created_at timestamp, start_time timestamp, invitee_status string, rescheduled boolean, host_user_uri string")
    (r,) = appointments.pre_appointment_outreach(booked, *outreach(spark), F.lit(T0 + 10 * day)).collect()
    assert (r["appointments"], r["reached_before"], r["show_rate_reached"], r["show_rate_not_reached"], r["calls"], r["texts"]) == (3, 1, 1.0, 0.5, 4, 1)


def test_ranges_agree_with_all_triggers(spark):
    rng = random.Random(6)
    now = datetime(2026, 6, 1)  # still 31 May in New York
    rows = [("booking", f"t{i}", now - timedelta(hours=rng.expovariate(1 / 900) - 3), rng.choice([None, rng.randrange(10**6)])) for i in range(20_000)]
    speed = spark.createDataFrame(rows, "trigger_type string, trigger_id string, trigger_at timestamp, seconds_to_touch long")
    speed = speed.withColumns({"touch_id": F.when(F.col("seconds_to_touch").isNotNull(), "x"), "within_sla": F.coalesce(F.col("seconds_to_touch") <= 2700, F.lit(False))})
    as_of = F.lit(now).cast("timestamp")
    got = {(r["time_range"], r["trigger_type"]): r for r in response_ranges.response_time_ranges(response_ranges.daily_responses(speed, as_of), as_of).collect()}
    assert len(got) == 12 and got["7d", "form_fill"]["triggers"] == 0 and got["all", "form_fill"]["median_minutes"] is None
    for name, days in {"today": 1, "7d": 7, "30d": 30, "90d": 90, "180d": 180, "all": 10**4}.items():
        first = datetime(2026, 5, 31, 4) - timedelta(days=days - 1)  # midnight in New York's summer
        if days > 80:  # winter time
            first += timedelta(hours=days == 180)
        inside = [s for _, _, at, s in rows if at <= now and at >= first]
        times = sorted(s / 60 for s in inside if s is not None)
        r = got[name, "booking"]
        assert (r["triggers"], r["touched"]) == (len(inside), len(times))
        for share, value in ((0.5, r["median_minutes"]), (0.9, r["p90_minutes"])):
            assert sum(t <= value for t in times) >= (share - 0.02) * len(times) and sum(t >= value for t in times) >= (0.98 - share) * len(times)
