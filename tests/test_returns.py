"""Returns of pages, sources, products and customers, on rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadspark.plans import links, returns

T0 = datetime(2025, 3, 3, 12)
DAY = timedelta(days=1)
FORMS = "location_id string, contact_id string, submission_id string, submitted_at timestamp, landing_url string, referrer string, utm_source string, utm_campaign string"
REVENUE = "platform string, payment_id string, contact_id string, paid_at timestamp, refunds decimal(18,2), net_after_refunds decimal(18,2), closer_user_id string"


def D(n) -> Decimal:
    return Decimal(n).quantize(Decimal("0.01"))


@pytest.fixture()
def sales(spark):
    rows = [("card", "p1", "a", T0 + DAY, D(0), D(90), "u1"), ("checkout", "p2", "a", T0 + 3 * DAY, D(10), D(30), "u1"), ("card", "p3", None, None, D(0), None, None), ("card", "p4", "b", T0, D(0), D(5), "u2")]
    revenue = spark.createDataFrame(rows, REVENUE)
    fact = revenue.select("platform", "payment_id", F.when(F.col("contact_id").isNotNull(), "l").alias("location_id"), F.lit(100).cast("decimal(18,2)").alias("gross_amount"),
                          F.when(F.col("payment_id") == "p4", " ").otherwise(" Course ").alias("product_name"))
    return revenue, fact


@pytest.fixture()
def forms(spark):
    rows = [("l", "a", "f1", T0, "x.y/1", " ", "Google", None), ("l", "a", "f2", T0 + 2 * DAY, "x.y/1", "r", "google", "c"), ("l", "a", "f3", T0 + 3 * DAY, None, "r", "google", None),
            ("l", "b", "f4", T0 + DAY, "x.y/1", None, "meta", None), ("l", None, "f5", T0, "x.y/2", None, "meta", None)]
    return spark.createDataFrame(rows, FORMS)


def test_pages(spark, forms, sales):
    invitees = spark.createDataFrame([("i1", T0 - DAY), ("i2", T0 + DAY)], "invitee_id string, created_at timestamp")
    matches = spark.createDataFrame([("i1", "l", "a"), ("i2", "l", "b")], "invitee_id string, location_id string, contact_id string")
    got = {tuple(r) for r in returns.landing_page_results(forms, matches, invitees, *sales).collect()}
    assert got == {("landing_page", "x.y/1", 3, 2, 1, 1, D(120)), ("landing_page", "x.y/2", 1, 0, 0, 0, D(0)), ("referrer", "r", 2, 1, 0, 1, D(30))}


def test_sources_share_each_payment(forms, sales):
    got = {tuple(r) for r in returns.multi_touch_revenue(forms, *sales).collect()}
    march = date(2025, 3, 1)
    assert got == {(march, "google", "(none)", 2, 90.0 + 30 * 2 / 3, D(120), D(120)), (march, "google", "c", 1, 10.0, D(0), D(0)),
                   (march, "(none)", "(none)", 1, 5.0, D(5), D(5)), (None, "(none)", "(none)", 1, 0.0, D(0), D(0))}


def test_refunds_and_disputes(spark, sales):
    card = spark.createDataFrame([("p1", D(25)), ("p4", None)], "charge_id string, amount_refunded decimal(18,2)")
    disputes = spark.createDataFrame([("p1", D(50)), ("p1", D(25)), ("other", D(9))], "charge_id string, amount decimal(18,2)")
    got = {tuple(r) for r in returns.refund_risk(*sales, card, disputes).collect()}
    march = date(2025, 3, 1)
    assert got == {("card", march, "course", "u1", 1, D(100), 1, D(25), 1, D(75), 1.0), ("checkout", march, "course", "u1", 1, D(100), 1, D(10), 0, D(0), 0.1),
                   ("card", None, "course", None, 1, D(100), 0, D(0), 0, D(0), 0.0), ("card", march, "(none)", "u2", 1, D(100), 0, D(0), 0, D(0), 0.0)}


def test_customers_by_month(spark):
    rows = [("t1", "a", datetime(2025, 1, 31), "full", D(10)), ("t2", "a", datetime(2025, 2, 1), "plan", D(20)), ("t3", "a", datetime(2025, 2, 2), "plan", None), ("t4", "a", datetime(2025, 4, 9), None, D(5)),
            ("t5", " ", datetime(2025, 1, 1), "full", D(1)), ("t6", "b", datetime(2025, 6, 1), "full", D(1))]
    checkout = spark.createDataFrame(rows, "transaction_id string, fan_id string, transaction_at timestamp, payment_type string, net_amount decimal(18,2)")
    refunds = spark.createDataFrame([("t1", D(4)), ("t1", D(1))], "transaction_id string, refund_amount_net decimal(18,2)")
    bridge = spark.createDataFrame([("checkout", "t1", "l", "c"), ("card", "t1", "l", "z")], "platform string, payment_id string, location_id string, contact_id string")
    first = spark.createDataFrame([("l", "c", "google"), ("l", "z", "no")], "location_id string, contact_id string, first_source string")
    got = sorted(tuple(r) for r in returns.customer_retention(checkout, refunds, bridge, first, F.lit(datetime(2025, 4, 30))).collect())
    jan = date(2025, 1, 1)
    assert got == [("a", jan, jan, 0, 1, D(5), "new", 0, "google"), ("a", date(2025, 2, 1), jan, 1, 2, D(20), "retained", 1, "google"),
                   ("a", date(2025, 3, 1), jan, 2, 0, D(0), "lapsed", 0, "google"), ("a", date(2025, 4, 1), jan, 3, 1, D(5), "reactivated", 1, "google")]


def test_products(spark):
    card = spark.createDataFrame([("product", "p", '{"name": " Course ", "active": false, "default_price": {"unit_amount": 9700, "currency": "USD"}}'), ("charge", "c", "{}")],
                                 "object_type string, object_id string, payload_json string")
    rows = [("t1", "p", "Old", T0, D(1)), ("t2", "p", " New ", T0 + DAY, None), ("t3", " ", "x", T0, D(1)), ("t4", "q", " ", None, D(2))]
    checkout = spark.createDataFrame(rows, "transaction_id string, product_id string, product_title string, transaction_at timestamp, net_amount decimal(18,2)")
    got = {tuple(r) for r in returns.product_catalog(card, checkout).collect()}
    assert got == {("card", "p", "Course", D(97), "usd", False, None, None, None, None), ("checkout", "p", "New", None, "usd", None, T0, T0 + DAY, 2, D(1)),
                   ("checkout", "q", None, None, "usd", None, None, None, 1, D(2))}


def test_meeting_contacts_and_their_last_deal(spark):
    people = spark.createDataFrame([("w", "m1", "a@x.y"), ("w", "m1", "a@x.y"), ("w", "m1", None), ("w", "m2", "b@x.y"), ("w", "m3", "z@x.y")], "workspace_id string, meeting_id string, participant_email string")
    contacts = spark.createDataFrame([("l", "old", "a@x.y", T0, T0), ("l", "a2", "a@x.y", T0 + DAY, T0), ("l", "a1", "a@x.y", T0 + DAY, T0), ("l", "b", "b@x.y", None, None)],
                                     "location_id string, contact_id string, email_norm string, last_seen_at timestamp, first_seen_at timestamp")
    deals = spark.createDataFrame([("l", "a1", "o1", None, T0 + DAY, "New", "open", 1.0), ("l", "a1", "o2", T0, T0 + 9 * DAY, "Won", "won", 2.0), ("l", "a2", "o3", T0, T0, "Won", "won", 2.0)],
                                  "location_id string, contact_id string, opportunity_id string, updated_at timestamp, created_at timestamp, stage_name string, status string, amount double")
    got = {tuple(r) for r in links.meeting_contact_links(people, contacts, deals).collect()}
    assert got == {("w", "m1", "l", "a1", "o1", "New", "open", 1.0), ("w", "m2", "l", "b", None, None, None, None)}
