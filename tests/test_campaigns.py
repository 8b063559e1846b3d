"""Campaign classes, lead sources, routing forms and refunds, on small hand-made rows."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from leadspark.plans import campaigns, integrity, routing
from leadspark.plans.surveys import survey_goal_classes

T0 = datetime(2025, 3, 3, 12)
DAY = timedelta(days=1)
RULES = "rule_order long, campaign_class string, match_on string, pattern string, is_regex boolean, source_description string, is_paid boolean"


def test_campaign_classes(spark):
    rules = spark.createDataFrame(
        [(1, "Guide", "any", "free.?guide", True, None, None), (2, "B", "utm_source", "ig", False, None, None), (2, "A", "utm_source", "^ig$", True, None, None),
         (3, "Form", "source", "facebook form", False, "A form", True), (0, "Never", "campaign", "QUIZ", True, None, None)], RULES)
    contacts = spark.createDataFrame(
        [("l", "c1", "a@x.y", " Free Guide ", None, None), ("l", "c2", "a@x.y", "quiz", "IG", None), ("l", "c3", None, None, None, "Facebook Form"),
         ("l", "c4", "a@x.y", " ", None, None), ("l", "c5", "a@x.y", "quiz", None, None)],
        "location_id string, contact_id string, email_norm string, utm_campaign string, utm_source string, lead_source string")
    version = lambda c, added, campaign, at: ("contact", c, "l", None, None, at, json.dumps({"dateAdded": added, "utmCampaign": campaign}))
    raw = spark.createDataFrame([version("c1", "2025-01-02", "freeguide", T0), version("c1", "2025-01-01", None, T0 + DAY)] + [version(c, None, "quiz", T0) for c in ("c2", "c3", "c4", "c5")],
                                "entity_type string, entity_id string, location_id string, event_ts timestamp, updated_at_ts timestamp, ingested_at timestamp, payload_json string")
    got = {r.contact_id: r[2:] for r in campaigns.campaign_classes(contacts, raw, rules).collect()}
    assert got == {"c1": ("Guide", "Unknown", "attribution_present"), "c2": ("A", "Other", "attribution_present"), "c3": ("Form", "Other", "no_email_on_contact"),
                   "c4": ("Unknown", "Other", "no_campaign_or_source"), "c5": ("Other", "Other", "attribution_present")}
    sources = {r.lead_source: r[1:] for r in campaigns.lead_source_catalog(contacts, rules).collect()}
    assert sources == {"Facebook Form": ("A form", True, False), "__unknown__": ("No lead-source attribution captured", None, None)}


def test_unbooked_leads_by_setter(spark):
    forms = spark.createDataFrame([("l", "a", T0), ("l", "b", T0), ("l", "c", T0)], "location_id string, contact_id string, submitted_at timestamp")
    booked = spark.createDataFrame([("l", "a", T0 + 8 * DAY), ("l", "b", T0)], "location_id string, contact_id string, created_at timestamp")
    calls = spark.createDataFrame([("l", "a", "u", T0 + DAY), ("l", "a", "u", T0 - DAY), ("l", "b", "u", T0 + DAY), ("l", "c", " ", T0)], "location_id string, contact_id string, user_id string, called_at timestamp")
    texts = spark.createDataFrame([("l", "c", "u", T0 + DAY, "outbound", "sms"), ("l", "c", "u", T0 + DAY, "inbound", "sms")],
                                  "location_id string, contact_id string, user_id string, sent_at timestamp, direction string, message_type string")
    classes = spark.createDataFrame([("l", c, "Quiz") for c in "abc"], "location_id string, contact_id string, campaign_class string")
    got = {r.setter_id: r[3:] for r in campaigns.unbooked_conversion(forms, booked, calls, texts, classes).collect()}
    assert got == {"u": (2, 1, 1, 1, 1, 1, 1, 1, 0.5, 0.5), "unknown": (1, 1, 0, 1, 0, 0, 0, 0, 0.0, 0.0)}


def test_routing_forms(spark):
    row = lambda kind, name, parent, payload: (kind, name, parent, None, None, T0, json.dumps(payload))
    current = spark.createDataFrame(
        [row("routing_form", "f1", None, {"name": " Apply ", "status": "on"}), row("routing_form", "f2", None, {"name": "Apply", "status": "on"}),
         row("routing_form_submission", "s1", "f1", {"created_at": "2025-03-12T00:00:00Z", "submitter": "https://x/i/inv1", "submitter_type": "Invitee", "result": {"type": "event"}}),
         row("routing_form_submission", "s2", "f2", {"created_at": "2025-03-10T00:00:00Z", "submitter": "https://x/u/u1", "submitter_type": "User"}),
         row("routing_form_submission", "s3", None, {"created_at": "soon"})],
        "entity_type string, entity_id string, parent_id string, event_ts timestamp, updated_at_ts timestamp, ingested_at timestamp, payload_json string")
    sent = routing.routing_submissions(current)
    assert {r.submission_id: (r.form_name, r.result_type, r.invitee_id) for r in sent.collect()} == {"s1": (" Apply ", "event", "inv1"), "s2": ("Apply", None, None), "s3": (None, None, None)}
    assert {r[:] for r in routing.routing_weekly(sent).collect()} == {(date(2025, 3, 10), "Apply", "on", 2, 2, 1), (date(2025, 3, 3), "unknown", "unknown", 1, 0, 0)}


def test_refunds_on_either_side(spark):
    checkout = spark.createDataFrame([("t1", 1), ("t2", 0)], "transaction_id string, refund_count int")
    records = spark.createDataFrame([("t1", 5.0), ("t1", 2.0)], "transaction_id string, refund_amount_net double")
    card = spark.createDataFrame([("c1", 3.0), ("c2", 0.0)], "charge_id string, amount_refunded double")
    refunds = spark.createDataFrame([("c2", 4.0), (None, 1.0)], "charge_id string, amount double")
    got = {r.payment_id: r[2:] for r in integrity.refund_parity(checkout, records, card, refunds).collect()}
    assert got == {"t1": ("both", 2, Decimal("7.00")), "c1": ("parent_marked_refunded_no_event", 0, Decimal("0.00")), "c2": ("orphan_refund_no_parent", 1, Decimal("4.00"))}


def test_struggles(spark):
    rows = spark.createDataFrame([("1", "No TIME to follow up"), ("2", None), ("3", "hiring"), ("4", "My brand")], "response_id string, struggle string")
    assert {r.response_id: r[2:] for r in survey_goal_classes(rows).collect()} == {
        "1": ("Build Systems & Scale Capacity", "Sales Conversion"), "2": (None, None), "3": ("Other / Unclassified",) * 2, "4": ("Clarify Offer & Positioning", "Other / Unclassified")}
