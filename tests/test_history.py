"""User history merged snapshot by snapshot, and checks of published marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from leadspark import jobs
from leadspark.plans.history import merge_user_history, user_history, user_snapshots
from leadspark.plans.integrity import expected_totals_check, mart_totals
from leadspark.plans.quality import operations_panel, release_gate
from leadspark.plans.wide import follow_up_quality, follow_up_steps

SNAPSHOT = "user_id string, snapshot_at timestamp, name string, email string, role string, is_active boolean"


def day(n: int, hour: int = 0) -> datetime:
    return datetime(2025, 5, n, hour)


def test_merging_snapshots_one_by_one_equals_applying_all_at_once(spark):
    snapshots = [
        ("a", day(1), "Ann", "a@x.com", "setter", True), ("b", day(1), "Bo", None, None, True),
        ("a", day(2), "Ann", "a@x.com", "setter", True),
        ("a", day(3), "Ann", "a@x.com", "closer", True), ("c", day(3), "Cy", "c@x.com", None, False),
        ("a", day(4), "Ann", "a@x.com", "setter", True), ("b", day(4), "Bo", None, None, True),
    ]
    rows = spark.createDataFrame(snapshots, SNAPSHOT)
    merged = user_history(rows.where("snapshot_at = '2025-05-01'"))
    for n in (2, 3, 4):
        merged = merge_user_history(merged, rows.where(F.col("snapshot_at") == F.lit(day(n))))
    got = sorted(((r.user_id, r.role, r.valid_from, r.valid_to, r.is_current, r.last_seen_at) for r in merged.collect()), key=str)
    assert got == [
        ("a", "closer", day(3), day(4), False, day(3)),
        ("a", "setter", day(1), day(3), False, day(2)),
        ("a", "setter", day(4), None, True, day(4)),
        ("b", None, day(1), None, True, day(4)),
        ("c", None, day(3), None, True, day(3)),
    ]
    assert sorted(map(str, merged.collect())) == sorted(map(str, user_history(rows).select(*merged.columns).collect()))


def test_snapshots_that_land_late_are_applied(spark, tiny, scratch_dir):
    users = spark.read.parquet(f"{tiny}/crm_raw.parquet").where("entity_type = 'user'")
    late = F.pmod(F.xxhash64("entity_id", "ingested_at"), F.lit(3)) == 0
    rows = lambda df: sorted(str(r.asDict()) for r in df.collect())
    seen = []
    for part in (~late, late, F.lit(False)):
        users.where(part).write.mode("append").parquet(f"{scratch_dir}/crm_raw.parquet")
        seen.append(rows(jobs.user_history_scd2(spark, scratch_dir)))
        landed = spark.read.parquet(f"{scratch_dir}/crm_raw.parquet")
        assert seen[-1] == rows(user_history(user_snapshots(landed)))
    assert seen[0] != seen[1] == seen[2]


def test_totals_beyond_their_limits_fail(spark):
    contacts = spark.createDataFrame([("l", f"c{i}") for i in range(20)], "location_id string, contact_id string")
    applied = spark.createDataFrame([("l", "c1"), ("l", "c1"), ("l", "c2"), (None, None)], "location_id string, contact_id string")
    revenue = spark.createDataFrame([("c1", 90.0), (None, 10.0)], "contact_id string, net_amount double")
    expected = spark.createDataFrame([("leads", 21.0), ("applicants", 3.0)], "metric string, expected double")
    got = {r.metric: (r.actual, r.status) for r in expected_totals_check(mart_totals(contacts, applied, revenue), expected).collect()}
    assert got == {"leads": (20.0, "PASS"), "applicants": (2.0, "FAIL"), "revenue": (100.0, "NO_EXPECTED"), "unmatched_revenue_share": (0.1, "PASS")}


def test_lag_is_measured_at_publishing(spark):
    landed = {"t": spark.createDataFrame([(day(1),), (day(2),)], "ingested_at timestamp")}
    lag = lambda published: operations_panel(landed, published, F.lit(day(9))).where("section = 'lag'").first()["value"]
    assert lag(F.lit(day(2, 3))) == 180
    assert lag(F.lit(None).cast("timestamp")) is None


def test_follow_up_steps_and_their_rates(spark):
    triggers = spark.createDataFrame([("booking", f"t{i}", "l", f"c{i}", day(1, 8)) for i in (1, 2)],
                                     "trigger_type string, trigger_id string, location_id string, contact_id string, trigger_at timestamp")
    touches = spark.createDataFrame(
        [("l", "c1", day(1, 9), "m1", "sms", "workflow", "delivered", None, False, 2),
         ("l", "c1", day(1, 10), "k1", "call", None, "completed", "u1", True, 1),
         ("l", "c2", day(1, 7), "k2", "call", None, "completed", "u1", True, 1)],
        "location_id string, contact_id string, touch_at timestamp, touch_id string, channel string, source string, status string, user_id string, connected boolean, channel_rank int")
    rows = {r.trigger_id: r for r in follow_up_quality(follow_up_steps(triggers, touches)).collect()}
    first = rows["t1"]
    assert (first.minutes_to_attempt, first.first_attempt_channel, first.minutes_to_connection, first.minutes_to_human_response) == (60, "sms", 120, 120)
    assert first.automated and not rows["t2"].attempted
    assert {(r.type_triggers, r.type_attempted, r.type_connected_rate) for r in rows.values()} == {(2, 1, 0.5)}


def test_an_old_mart_blocks_a_release(spark):
    paid = spark.createDataFrame([("card", "p1", True, day(8), 5.0, "matched", "exact_email")],
                                 "platform string, payment_id string, is_paid boolean, paid_at timestamp, net_amount double, match_status string, match_method string")
    invitees = spark.createDataFrame([("c1",)], "contact_id string")
    speed = spark.createDataFrame([(day(8), "t1")], "trigger_at timestamp, touch_id string")
    fresh = spark.createDataFrame([(5,)], "age_minutes long")

    def blocking(published):
        gates = release_gate(paid.drop("match_method"), paid, paid, invitees, speed, fresh, F.lit(day(9, 12)), F.lit(published).cast("timestamp"))
        return [r.gate for r in gates.where("blocking").collect()]

    assert blocking(day(9, 11)) == [] and blocking(None) == []
    assert blocking(day(9, 9)) == ["mart_age_minutes"]
