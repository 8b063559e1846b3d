"""Small hand-made rows for rules that are easy to get wrong."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from leadspark.functions.times import parse_event_time
from leadspark.operators.ranking import global_rank
from leadspark.plans.attribution import deal_attribution, offer_resolution
from leadspark.plans.identity import meeting_participant_match
from leadspark.plans.marts import lead_magnet_detail, rep_directory


def test_global_rank_keeps_every_row_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000).withColumn("pad", F.sha2(F.col("id").cast("string"), 256))
        ranked = global_rank(rows, [F.col("pad").asc()])
        assert ranked.agg(F.count("*"), F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (200_000, 1, 200_000, 200_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_offer_ties_urls_and_large_rule_tables(spark):
    bookings = spark.createDataFrame(
        [("e1", "Call", None, None), ("e2", "Call", "camp", None), ("e3", None, None, None), ("e4", None, None, "src77")],
        "event_id string, event_type_name string, utm_campaign string, utm_source string")
    urls = spark.createDataFrame([("e1", "https://x/a"), ("e2", "https://x/b")], "event_id string, scheduling_url string")
    rules = [("campaign", "camp", "A", 1, False), ("campaign", "^cam", "A", 1, True), ("campaign", "amp$", "B", 1, True), ("url", "/a$", "C", 2, True), ("pipeline_name", "Call", "D", 0, False)]
    rules += [("source", f"src{i}", f"S{i}", 3, False) for i in range(11_000)]
    rules = spark.createDataFrame(rules, "rule_type string, rule_value string, canonical_offer string, mapping_priority long, is_regex boolean")
    got = {r.event_id: (r.canonical_offer, r.matched_rule_count) for r in offer_resolution(bookings, urls, rules).collect()}
    assert got == {"e1": ("C", 1), "e2": ("unknown_hard_conflict", 3), "e3": ("unknown", 0), "e4": ("S77", 1)}


def test_deal_windows_end_to_the_second(spark):
    calls = spark.createDataFrame([("m", "l", "c", datetime(2025, 1, 1), "x@y.z", "o", True)],
                                  "meeting_id string, location_id string, contact_id string, started_at timestamp, closer_email string, offer string, booking_confirmed boolean")
    pay = lambda rows: spark.createDataFrame([("l", "c", i, t, 5.0, True) for i, t in rows],
                                             "location_id string, contact_id string, payment_id string, paid_at timestamp, net_amount double, is_paid boolean")
    late = pay([("p1", datetime(2025, 3, 2, 12))])  # 60.5 days after the call
    assert deal_attribution(calls, late).collect() == []
    both = pay([("p0", datetime(2025, 3, 2)), ("p1", datetime(2025, 6, 30)), ("p2", datetime(2025, 6, 30, 12))])
    assert {r.payment_id for r in deal_attribution(calls, both).collect()} == {"p0", "p1"}


def test_a_clock_time_is_no_event_time(spark):
    values = spark.createDataFrame([("12:30",), ("T12:30:00",), ("2025-02-03 04:05:06",), ("2025-02-03",)], "t string")
    assert [r[0] for r in values.select(parse_event_time("t")).collect()] == [None, None, datetime(2025, 2, 3, 4, 5, 6), datetime(2025, 2, 3)]


def test_guest_with_a_blank_name(spark):
    guests = spark.createDataFrame([("m", "a@corp.com", " ", "corp.com", True)], "meeting_id string, participant_email string, participant_name string, participant_domain string, is_external boolean")
    contacts = spark.createDataFrame([("l", "c", "b@corp.com", "b@corp.com", None, "Bo", "Li")],
                                     "location_id string, contact_id string, email_norm string, email_canon string, last_seen_at timestamp, first_name string, last_name string")
    assert [r.match_method for r in meeting_participant_match(guests, contacts).collect()] == ["unmatched"]


def test_roster_role_and_presence(spark):
    roster = spark.createDataFrame([("u1", "A", "B", "a@x.y", "SDR"), ("u2", "C", "D", "c@x.y", None)], "user_id string, first_name string, last_name string, email string, role string")
    users = spark.createDataFrame([("u3", "E", "e@x.y")], "user_id string, name string, email string")
    keys = spark.createDataFrame([("u3",)], "rep_key string")
    meetings = spark.createDataFrame([], "recorder_email string, recorder_name string")
    got = {r.rep_key: (r.role, r.in_roster) for r in rep_directory(users, roster, keys, meetings).collect()}
    assert got == {"u1": ("SDR", True), "u2": ("unknown", True), "u3": ("unknown", False)}


def test_opportunities_without_a_contact_or_a_time_keep_their_row(spark):
    at = lambda n: datetime(2025, 1, n)
    opportunities = spark.createDataFrame(
        [("l", "c", "o1", "p", at(1)), ("l", "c", "o2", "p", at(5)), ("l", "c", "o3", "p", None), ("l", None, "o4", "p", at(2)), ("l", None, "o5", "q", at(3))],
        "location_id string, contact_id string, opportunity_id string, pipeline_id string, created_at timestamp")
    touches = spark.createDataFrame([("l", "c", at(2)), ("l", "c", at(6)), ("l", "c", at(7)), ("l", None, at(4))], "location_id string, contact_id string, touch_at timestamp")
    bookings = spark.createDataFrame([("l", "c", at(3))], "location_id string, contact_id string, created_at timestamp")
    payments = spark.createDataFrame([("l", "c", at(8), 5.0, True), ("l", None, at(8), 7.0, True)],
                                     "location_id string, contact_id string, paid_at timestamp, net_amount double, is_paid boolean")
    taxonomy = spark.createDataFrame([("p", "guide", "free")], "pipeline_id string, lead_magnet_category string, lead_magnet_offer_type string")
    rows = lead_magnet_detail(opportunities, touches, bookings, payments, taxonomy).collect()
    got = sorted((r.opportunity_id, r.window_start, r.window_end, r.seq, r.touches, r.bookings, float(r.net_revenue), r.lead_magnet_category) for r in rows)
    assert got == [
        ("o1", at(1), at(5), 1, 1, 1, 0.0, "guide"), ("o2", at(5), None, 2, 2, 0, 5.0, "guide"), ("o3", None, None, None, 0, 0, 0.0, "guide"),
        ("o4", at(2), None, None, 0, 0, 0.0, "guide"), ("o5", at(3), None, None, 0, 0, 0.0, None),
    ]
