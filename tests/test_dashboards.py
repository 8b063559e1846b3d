"""Dashboard cuts against brute-force answers on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from leadspark.plans import dashboards as D

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)  # a Monday, 07:00 in New York

SPEED_SCHEMA = "trigger_type string, trigger_id string, location_id string, contact_id string, trigger_at timestamp, seconds_to_touch long"


def _speed_rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        kind = rnd.choice(["booking", "booking", "form_fill"])
        secs = rnd.choice([None, None, 0, 59, 60, 61, 299, 300, 301, 2700, 2701, 3600, 14400, 86400, 86401, 500000])
        rows.append((kind, f"t{i}", "loc", rnd.choice(["c1", "c2", "c3", None]), T0 + dt.timedelta(minutes=rnd.randint(0, 20000)), secs))
    return rows


def test_response_cdf_matches_brute_force(spark):
    rows = _speed_rows()
    df = spark.createDataFrame(rows, SPEED_SCHEMA)
    got = {(r["trigger_type"], r["threshold_minutes"]): (r["triggers"], r["touched_within"], r["share"]) for r in D.response_cdf(df).collect()}
    want = {}
    for kind in ["booking", "form_fill", "all"]:
        sub = [r for r in rows if kind == "all" or r[0] == kind]
        for m in D.CDF_MINUTES:
            hit = sum(1 for r in sub if r[5] is not None and r[5] <= m * 60)
            want[(kind, m)] = (len(sub), hit, hit / len(sub))
    assert got == want


def test_speed_overall_matches_brute_force(spark):
    rows = _speed_rows(3)
    df = spark.createDataFrame(rows, SPEED_SCHEMA)
    got = D.speed_overall(df).collect()[0]
    bookings = [r for r in rows if r[0] == "booking"]
    assert got["bookings"] == len(bookings)
    assert got["bookings_touched"] == sum(1 for r in bookings if r[5] is not None)
    assert got["within_sla_share"] == pytest.approx(sum(1 for r in bookings if r[5] is not None and r[5] <= 2700) / len(bookings))
    assert got["touch_rate"] == pytest.approx(sum(1 for r in rows if r[5] is not None) / len(rows))
    touched = [r[5] / 60.0 for r in bookings if r[5] is not None]
    assert got["avg_minutes"] == pytest.approx(sum(touched) / len(touched))


def test_speed_breakdown_source_cut_is_top_k_with_floor(spark):
    rows = _speed_rows(11)
    df = spark.createDataFrame(rows, SPEED_SCHEMA)
    # Lead sources with blanks and a missing contact: made up for the test.
    contacts = spark.createDataFrame(
        [("loc", "c1", "ads"), ("loc", "c2", "  "), ("loc", "c3", None)], "location_id string, contact_id string, lead_source string"
    )
    out = D.speed_breakdown(df, contacts, min_triggers=5, k=3).collect()
    src = {"c1": "ads", "c2": "Unknown", "c3": "Unknown", None: "Unknown"}
    counts = Counter((src[r[3]], r[0]) for r in rows)
    ranked = sorted(((n, s, t) for (s, t), n in counts.items() if n >= 5), key=lambda x: (-x[0], x[1], x[2]))[:3]
    got = [(r["triggers"], r["source_label"], r["trigger_type"]) for r in out if r["cut"] == "source"]
    assert sorted(got, key=lambda x: (-x[0], x[1], x[2])) == ranked
    by_type = {r["trigger_type"]: r["triggers"] for r in out if r["cut"] == "trigger_type"}
    assert by_type == dict(Counter(r[0] for r in rows))


def test_business_hours_label(spark):
    # 2025-03-03 is a Monday; New York is UTC-5 on that date.
    cases = [
        (dt.datetime(2025, 3, 3, 13, 59), False),  # 08:59 local
        (dt.datetime(2025, 3, 3, 14, 0), True),  # 09:00 local
        (dt.datetime(2025, 3, 3, 22, 59), True),  # 17:59 local
        (dt.datetime(2025, 3, 3, 23, 0), False),  # 18:00 local
        (dt.datetime(2025, 3, 8, 15, 0), False),  # Saturday
        (dt.datetime(2025, 3, 7, 15, 0), True),  # Friday
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "ts timestamp")
    got = [r[0] for r in df.select(D.in_business_hours("ts")).collect()]
    assert got == [want for _, want in cases]


def test_call_to_booking_matches_brute_force(spark):
    rnd = random.Random(5)
    calls, bookings = [], []
    for i in range(120):
        calls.append(("loc", rnd.choice(["c1", "c2", "c3", "c4", None]), rnd.choice(["u1", "u2", None]), T0 + dt.timedelta(days=rnd.randint(0, 40), minutes=rnd.randint(0, 600))))
    for j in range(25):
        bookings.append(("loc", rnd.choice(["c1", "c2", "c3", None]), f"i{j}", T0 + dt.timedelta(days=rnd.randint(-5, 60))))
    bookings.append(("loc", "c1", "i_dup", bookings[0][3] if bookings[0][1] == "c1" else T0))
    cdf = spark.createDataFrame(calls, "location_id string, contact_id string, user_id string, called_at timestamp")
    bdf = spark.createDataFrame(bookings, "location_id string, contact_id string, invitee_id string, created_at timestamp")
    got = {(r["setter_key"], r["week"]): (r["called_contacts"], r["ever_booked"], r["booked_within_14d"]) for r in D.call_to_booking(cdf, bdf).collect()}

    first = {}
    for loc, c, u, at in calls:
        if c is None:
            continue
        wk = (at - dt.timedelta(days=at.weekday())).replace(hour=0, minute=0)
        key = (u or "unknown", wk, c)
        first[key] = min(first.get(key, at), at)
    booked = defaultdict(list)
    for loc, c, _, at in bookings:
        if c is not None:
            booked[c].append(at)
    want = defaultdict(lambda: [0, 0, 0])
    for (u, wk, c), at in first.items():
        w = want[(u, wk.date())]
        w[0] += 1
        w[1] += 1 if booked[c] else 0
        later = [b for b in booked[c] if b >= at]
        w[2] += 1 if later and min(later) <= at + dt.timedelta(days=14) else 0
    assert {(u, wk): tuple(v) for (u, wk), v in want.items()} == {(u, wk.date() if isinstance(wk, dt.datetime) else wk): v for (u, wk), v in got.items()}


def test_identity_quality_share_of_day(spark):
    rows = [
        ("card", "p1", T0, Decimal("10.00"), "matched"),
        ("card", "p2", T0, Decimal("30.00"), "unmatched"),
        ("card", "p3", T0, None, "unmatched"),
        ("checkout", "p4", T0, Decimal("5.00"), "matched"),
        ("checkout", "p5", T0 + dt.timedelta(days=1), Decimal("0.00"), "matched"),
    ]
    df = spark.createDataFrame(rows, "platform string, payment_id string, paid_at timestamp, net_amount decimal(18,2), match_status string")
    got = {(r["platform"], str(r["day"]), r["match_status"]): (r["lines"], r["share_of_day"]) for r in D.identity_quality(df).collect()}
    assert got == {
        ("card", "2025-03-03", "matched"): (1, 0.25),
        ("card", "2025-03-03", "unmatched"): (2, 0.75),
        ("checkout", "2025-03-03", "matched"): (1, 1.0),
        ("checkout", "2025-03-04", "matched"): (1, None),
    }


def test_unworked_aging_buckets(spark):
    as_of = T0 + dt.timedelta(hours=30)
    rows = [(T0 + dt.timedelta(hours=h), None if h != 29 else T0) for h in (29.5, 29.1, 29, 10, 6.5, 0)]
    df = spark.createDataFrame(rows, "trigger_at timestamp, first_attempt_at timestamp")
    got = {r["age_bucket"]: (r["triggers"], r["youngest_hours"], r["oldest_hours"]) for r in D.unworked_aging(df, F.lit(as_of)).collect()}
    assert got == {"under_1h": (2, 0, 0), "1h_to_24h": (2, 20, 23), "over_24h": (1, 30, 30)}


def test_top_sources_daily_folds_the_rest(spark):
    rows, contacts = [], []
    for i, (src, n) in enumerate([("ads", 5), ("seo", 3), ("ref", 2), (None, 1), ("  ", 1)]):
        contacts.append(("loc", f"c{i}", src))
        for j in range(n):
            rows.append(("booking", f"t{i}-{j}", "loc", f"c{i}", T0 + dt.timedelta(days=j % 2), 10))
    rows.append(("booking", "old", "loc", "c0", T0 - dt.timedelta(days=200), 10))  # outside the 90 days
    rows.append(("form_fill", "f1", "loc", "c0", T0, 10))  # not a booking
    df = spark.createDataFrame(rows, SPEED_SCHEMA)
    cdf = spark.createDataFrame(contacts, "location_id string, contact_id string, lead_source string")
    out = D.top_sources_daily(df, cdf, F.lit(T0 + dt.timedelta(days=2)), k=2)
    got = Counter()
    for r in out.collect():
        got[r["source"]] += r["bookings"]
    assert dict(got) == {"ads": 5, "seo": 3, "other": 4}


def test_trailing_days_uses_local_calendar_days(spark):
    from leadspark.functions.times import trailing_days

    # as_of is 2025-03-10 03:00 UTC = 2025-03-09 23:00 New York (the DST switch day).
    as_of = F.lit(dt.datetime(2025, 3, 10, 3, 0)).cast("timestamp")
    stamps = [
        dt.datetime(2025, 3, 9, 5, 0),  # 00:00 local on the 9th (EST): today
        dt.datetime(2025, 3, 9, 4, 59),  # 23:59 local on the 8th: yesterday
        dt.datetime(2025, 3, 10, 3, 59),  # 23:59 local on the 9th (EDT): today
        dt.datetime(2025, 3, 10, 4, 0),  # 00:00 local on the 10th: tomorrow
        dt.datetime(2025, 3, 3, 5, 0),  # 00:00 local on the 3rd: first day of 7d
        dt.datetime(2025, 3, 3, 4, 59),  # before 7d
        None,
    ]
    df = spark.createDataFrame([(t,) for t in stamps], "ts timestamp")
    def pick(period):
        return [r[0] for r in df.select(trailing_days("ts", period, as_of)).collect()]

    assert pick("today") == [True, False, True, False, False, False, None]
    assert pick("7d") == [True, True, True, False, True, False, None]
    assert pick("all") == [True] * 6 + [False]


def test_identity_gaps_causes_and_shares(spark):
    # Payer emails and phones are made up for the test.
    rows = [
        ("card", "p1", T0, True, Decimal("10.00"), "a@x.com", None, "matched", "exact_email"),
        ("card", "p2", T0, True, Decimal("20.00"), "b@x.com", None, "matched", "email_only"),
        ("card", "p3", T0, True, Decimal("5.00"), " ", "(555) 010-0000", "unmatched", "unmatched"),
        ("card", "p4", T0, True, Decimal("5.00"), None, "--", "unmatched", "unmatched"),
        ("card", "p5", T0, False, Decimal("99.00"), None, None, "unmatched", "unmatched"),
        ("card", "p6", T0, True, Decimal("1.00"), "c@x.com", None, "ambiguous", "exact_email"),
    ]
    df = spark.createDataFrame(
        rows,
        "platform string, payment_id string, paid_at timestamp, is_paid boolean, net_amount decimal(18,2), payer_email string, payer_phone string, match_status string, match_method string",
    )
    got = {r["cause"]: (r["payments"], r["share_of_week"], float(r["net_revenue"])) for r in D.identity_gaps(df).collect()}
    assert got == {
        "matched": (1, 0.2, 10.0),
        "email_not_in_crm": (1, 0.2, 20.0),
        "phone_not_in_crm": (1, 0.2, 5.0),
        "no_keys": (1, 0.2, 5.0),
        "ambiguous": (1, 0.2, 1.0),
    }


def test_first_attempt_outcomes_agree_with_follow_up_rollup(spark, tiny):
    from leadspark.warehouse import Warehouse

    wh = Warehouse(spark, tiny)
    out = D.first_attempt_outcomes(wh.lead_triggers, wh.touches, k=100000).collect()
    by_channel = Counter()
    for r in out:
        by_channel[r["channel"]] += r["attempts"]
    rollup = wh.follow_up.where(F.col("attempted")).groupBy("first_attempt_channel").count().collect()
    assert dict(by_channel) == {r[0] if r[0] is not None else "unknown": r[1] for r in rollup}
