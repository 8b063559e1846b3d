"""Scorecards and summaries against brute-force answers on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from leadspark.plans import scorecards as S

T0 = dt.datetime(2025, 3, 3, 9, 0, 0)  # a Monday


def _week(t: dt.datetime) -> dt.date:
    return (t - dt.timedelta(days=t.weekday())).date()


def test_closer_close_rate_credits_last_call_before_win(spark):
    rnd = random.Random(3)
    calls, opps = [], []
    for i in range(80):
        calls.append((f"m{i}", "loc", rnd.choice(["c1", "c2", "c3"]), T0 + dt.timedelta(hours=rnd.randint(0, 900)), rnd.choice(["a@x.com", "b@x.com", None])))
    for j in range(40):
        status = rnd.choice(["won", "won", "lost", "open"])
        won_at = T0 + dt.timedelta(hours=rnd.randint(-100, 1000))
        opps.append(("loc", f"o{j}", rnd.choice(["c1", "c2", "c3", "c4", None]), status, won_at if j % 5 else None, won_at))
    # two calls at the same instant: the greater meeting id wins the credit
    calls += [("m900", "loc", "c1", T0 + dt.timedelta(hours=2000), "a@x.com"), ("m901", "loc", "c1", T0 + dt.timedelta(hours=2000), "b@x.com")]
    opps.append(("loc", "o900", "c1", "won", T0 + dt.timedelta(hours=2000), None))
    cdf = spark.createDataFrame(calls, "meeting_id string, location_id string, contact_id string, started_at timestamp, closer_email string")
    odf = spark.createDataFrame(
        opps, "location_id string, opportunity_id string, contact_id string, status string, last_status_change_at timestamp, updated_at timestamp"
    )
    got = {(r["week"], r["closer_email"]): (r["sales_calls"], r["wins"]) for r in S.closer_close_rate(cdf, odf).collect()}

    want = defaultdict(lambda: [0, 0])
    for m, _, _, at, closer in calls:
        want[(_week(at), closer or "unknown")][0] += 1
    for _, _, c, status, changed, updated in opps:
        won_at = changed or updated
        if status != "won" or c is None or won_at is None:
            continue
        before = [(at, m, closer) for m, _, cc, at, closer in calls if cc == c and at <= won_at]
        if before:
            closer = max(before)[2] or "unknown"
        else:
            closer = "no_recorded_call"
        want[(_week(won_at), closer)][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_calendar_days_spans_range(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (None,), (dt.date(2025, 1, 5),), (dt.date(2025, 1, 1),)], "day date")
    rows = S.calendar_days(df).orderBy("day").collect()
    assert [r["day"] for r in rows] == [dt.date(2024, 12, 30) + dt.timedelta(days=i) for i in range(7)]
    assert all(r["week_start"] == dt.date(2024, 12, 30) for r in rows)
    assert [r["is_weekday"] for r in rows] == [True] * 5 + [False] * 2
    assert rows[2]["year_start"] == dt.date(2025, 1, 1) and rows[2]["quarter"] == 1


def test_calendar_days_empty_input(spark):
    assert S.calendar_days(spark.createDataFrame([(None,)], "day date")).count() == 0


def test_rep_identity_coverage_adds_all_scope(spark):
    speed = [
        ("booking", "t1", T0, "x1"), ("booking", "t2", T0, "x2"), ("form_fill", "t3", T0, "x3"),
        ("form_fill", "t4", T0, None), ("booking", "t5", T0 + dt.timedelta(days=1), "x5"),
    ]
    setters = [("booking", "t1", "u1", "touch"), ("booking", "t2", "gone", "touch"), ("form_fill", "t3", "automation", "automation")]
    users = spark.createDataFrame([("u1", "u1@x.com"), ("u2", None)], "user_id string, email string")
    sdf = spark.createDataFrame(speed, "trigger_type string, trigger_id string, trigger_at timestamp, touch_id string")
    adf = spark.createDataFrame(setters, "trigger_type string, trigger_id string, setter_key string, setter_source string")
    got = {(str(r["day"]), r["scope"]): (r["touched"], r["resolved"], r["resolved_share"]) for r in S.rep_identity_coverage(sdf, adf, users).collect()}
    assert got == {
        ("2025-03-03", "booking"): (2, 1, 0.5),
        ("2025-03-03", "form_fill"): (1, 0, 0.0),
        ("2025-03-03", "all"): (3, 1, 1 / 3),
        ("2025-03-04", "booking"): (1, 0, 0.0),
        ("2025-03-04", "all"): (1, 0, 0.0),
    }


def test_weekly_trend_leaves_out_current_week(spark):
    rows = []
    for w in range(15):
        for i in range(w + 1):
            rows.append(("booking", T0 - dt.timedelta(weeks=w) + dt.timedelta(hours=i), 60 * i if i % 2 else None))
    df = spark.createDataFrame(rows, "trigger_type string, trigger_at timestamp, seconds_to_touch long")
    out = S.weekly_trend(df, F.lit(T0 + dt.timedelta(days=2)), weeks=12).orderBy("week").collect()
    assert [r["week"] for r in out] == [_week(T0 - dt.timedelta(weeks=w)) for w in range(12, 0, -1)]
    counts = Counter(_week(t) for _, t, _ in rows)
    assert [r["triggers"] for r in out] == [counts[r["week"]] for r in out]
    assert out[0]["triggers_change"] is None
    assert all(out[i]["triggers_change"] == out[i]["triggers"] - out[i - 1]["triggers"] for i in range(1, len(out)))


def test_meeting_outcomes_and_closer_effectiveness(spark):
    res = spark.createDataFrame(
        [("m1", "sales", "booking_anchor"), ("m2", "sales", "model"), ("m3", "not_sales", "internal"), ("m4", "sales", "review")],
        "meeting_id string, final_label string, decided_by string",
    )
    feats = spark.createDataFrame(
        [
            ("m1", T0, "A@x.com", 4, 10, 1),
            ("m2", T0 + dt.timedelta(days=1), "a@x.com", 2, 0, 0),
            ("m3", T0, "b@x.com", 0, 1, 0),
            ("m4", T0 + dt.timedelta(days=8), None, 1, 3, 0),
        ],
        "meeting_id string, started_at timestamp, recorder_email string, action_item_count int, question_count int, stage_moved_48h int",
    )
    # m1 matches two contacts: the higher score (c1) is used
    links = spark.createDataFrame(
        [("m1", "loc", "c1", 1.0), ("m1", "loc", "c2", 0.6), ("m2", "loc", "c2", 0.9)],
        "meeting_id string, location_id string, contact_id string, match_score double",
    ).withColumn("match_score", F.col("match_score").cast("decimal(3,2)"))
    opps = spark.createDataFrame(
        [
            ("loc", "o1", "c1", "Closed", "won", T0, T0),
            ("loc", "o2", "c2", "Call", "open", T0, T0),
            ("loc", "o3", "c2", "Lost", "lost", T0 - dt.timedelta(days=3), T0 - dt.timedelta(days=3)),
        ],
        "location_id string, opportunity_id string, contact_id string, stage_name string, status string, updated_at timestamp, created_at timestamp",
    )
    eff = {(str(r["week"]), r["closer_email"]): r for r in S.closer_effectiveness(res, feats, links, opps).collect()}
    a = eff[("2025-03-03", "a@x.com")]
    assert (a["sales_calls"], a["questions_per_call"], a["actions_per_call"], a["linked_share"], a["linked_win_rate"], a["progression_rate"]) == (
        2, 5.0, 3.0, 1.0, 0.5, 0.5
    )
    u = eff[("2025-03-10", "unknown")]
    assert (u["sales_calls"], u["linked_share"], u["linked_win_rate"]) == (1, 0.0, None)
    assert len(eff) == 2

    out = {(r["final_label"], r["stage_name"], r["status"]): r for r in S.meeting_outcomes(res, feats, links, opps).collect()}
    assert out[("sales", "Closed", "won")]["decided_by_booking_anchor"] == 1
    assert out[("sales", "Closed", "won")]["win_rate"] == 1.0
    assert out[("sales", "Call", "open")]["decided_by_model"] == 1
    assert out[("not_sales", "no_opportunity", "no_opportunity")]["meetings"] == 1
    assert sum(r["meetings"] for r in out.values()) == 4


def test_buyer_breakdown_measures_days_from_the_latest_magnet(spark):
    """Made-up buyers: a has two magnets before the purchase, b one, c only one after it."""
    day = lambda d: dt.datetime(2024, 5, d, 12)
    buyers = spark.createDataFrame(
        [("l", c, day(20), 100.0, "m", "m", 1, c != "c") for c in "abc"],
        "location_id string, contact_id string, first_purchase_at timestamp, net_total double, first_magnet string, latest_magnet_before string, "
        "bookings_before long, is_attributed boolean")
    opportunities = spark.createDataFrame(
        [("l", "a", "o1", "p1", day(1)), ("l", "a", "o2", "p2", day(18)), ("l", "b", "o3", "p2", day(10)), ("l", "c", "o4", "p1", day(21)), ("l", "b", "o5", "sales", day(19))],
        "location_id string, contact_id string, opportunity_id string, pipeline_id string, created_at timestamp")
    taxonomy = spark.createDataFrame([("p1", True, "quiz"), ("p2", True, "webinar"), ("sales", False, None)], "pipeline_id string, is_lead_magnet boolean, lead_magnet_offer_type string")
    out = S.buyer_breakdown(S.magnets_before_purchase(buyers, opportunities, taxonomy))
    got = {r["value"]: (r["buyers"], r["median_days_to_purchase"]) for r in out.where("cut = 'offer_type'").collect()}
    assert got == {"webinar": (2, 6.0), "unknown": (1, None)}


def test_magnet_activity_cuts_by_pipeline(spark):
    magnets = spark.createDataFrame([("l", "o1", 2, 1, 5.0, None, "quiz"), ("l", "o2", 3, 0, 7.0, "free", "quiz"), ("l", "o3", 1, 0, 0.0, None, None)],
        "location_id string, opportunity_id string, touches long, bookings long, net_revenue double, lead_magnet_category string, lead_magnet_offer_type string")
    opportunities = spark.createDataFrame([("l", "o1", "A"), ("l", "o2", "A"), ("k", "o3", "B")], "location_id string, opportunity_id string, pipeline_name string")
    out = S.magnet_activity(magnets, opportunities).where("cut = 'pipeline'").collect()
    assert {r["value"]: (r["opportunities"], r["touches"], r["net_revenue"]) for r in out} == {"A": (2, 5, 12.0), "unknown": (1, 1, 0.0)}
