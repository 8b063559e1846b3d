"""Records tied to contacts, opportunities and owners, on small hand-made rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from leadspark.plans import links

T0 = datetime(2025, 3, 3, 12)
HOUR = timedelta(hours=1)
CONTACTS = ("location_id string, contact_id string, email_norm string, email_canon string, phone_last10 string, last_seen_at timestamp, "
            "utm_source string, utm_medium string, utm_campaign string")
DEALS = ("location_id string, opportunity_id string, contact_id string, created_at timestamp, owner_id string, pipeline_id string, stage_id string, "
         "pipeline_name string, stage_name string, status string, amount double")
CURRENT = "entity_type string, entity_id string, location_id string, updated_at_ts timestamp, event_ts timestamp, ingested_at timestamp"


def contact(name, email=None, phone=None, seen=T0, source=None, place="l"):
    return (place, name, email, email, phone, seen, source, None, None)


def deal(name, who, created, owner=None):
    return ("l", name, who, created, owner, "p", "s", "Sales", "New", "open", 5.0)


def test_bookings_take_the_latest_opportunity_made_before_them(spark):
    bookings = spark.createDataFrame(
        [("e1", "Call", "active", "a@x.y", T0, T0, T0), ("e2", "Call", "canceled", "nobody@x.y", T0, T0, T0), ("e3", "Call", "active", None, T0, T0, T0)],
        "event_id string, event_type_name string, event_status string, invitee_email string, created_at timestamp, start_time timestamp, end_time timestamp")
    contacts = spark.createDataFrame([contact("old", "a@x.y", seen=T0 - HOUR), contact("c2", "a@x.y"), contact("c1", "a@x.y"), contact("blank")], CONTACTS)
    deals = spark.createDataFrame([deal("o1", "c1", T0 - HOUR, "u1"), deal("o2", "c1", T0, "gone"), deal("o0", "c1", T0, "u1"), deal("o9", "c1", T0 + HOUR, "u1")], DEALS)
    users = spark.createDataFrame([("u1",)], "user_id string")
    gone = spark.createDataFrame([("e2", T0)], "event_id string, canceled_at timestamp")
    got = {r.event_id: (r.contact_id, r.opportunity_id, r.assigned_user_id, r.canceled_at) for r in links.bookings_fact(bookings, gone, contacts, deals, users).collect()}
    assert got == {"e1": ("c1", "o2", None, None), "e2": (None, None, None, T0), "e3": (None, None, None, None)}


def test_forms_go_to_the_nearest_opportunity(spark):
    forms = spark.createDataFrame([("l", "f1", "form", "c1", T0, " ", None, "camp"), ("l", "f2", "form", None, T0, None, None, None)],
                                  "location_id string, submission_id string, form_id string, contact_id string, submitted_at timestamp, utm_source string, utm_medium string, utm_campaign string")
    contacts = spark.createDataFrame([contact("c1", source="ig")], CONTACTS)
    deals = spark.createDataFrame([deal(o, "c1", T0) for o in ("o1", "o2", "o3")], DEALS)
    times = {"o1": T0 - HOUR, "o2": T0 + HOUR, "o3": T0 + 2 * HOUR}
    current = spark.createDataFrame([("opportunity", o, "l", t, None, T0) for o, t in times.items()]
                                    + [("form_submission", "f1", "l", None, T0, T0), ("form_submission", "f2", "l", None, None, T0)], CURRENT)
    got = {r.submission_id: (r.opportunity_id, r.gap_seconds, r.utm_source, r.utm_campaign) for r in links.form_attribution(forms, contacts, deals, current).collect()}
    assert got == {"f1": ("o2", 3600, "ig", "camp"), "f2": (None, None, None, None)}


def test_owners_as_they_were(spark):
    deals = spark.createDataFrame([deal("o1", "c", T0, " U1"), deal("o2", "c", T0, "u2"), deal("o3", "c", T0, None), deal("o4", "c", T0, "u9")], DEALS)
    current = spark.createDataFrame([("opportunity", f"o{i}", "l", T0, None, T0) for i in range(1, 5)], CURRENT)
    history = spark.createDataFrame(
        [("u1", "Ann", "setter", " ", T0 - 3 * HOUR, None, T0), ("u1", "Ann B", "closer", None, T0 - HOUR, T0 + HOUR, T0), ("u1", "Ann C", "admin", "North", T0 + HOUR, None, T0),
         ("u2", "Bo", "setter", "South", T0 - HOUR, T0, T0)],
        "user_id string, name string, role string, team string, valid_from timestamp, valid_to timestamp, updated_at timestamp")
    got = {r.opportunity_id: (r.rep_name, r.team_name, r.rep_role, r.attribution_source) for r in links.opportunity_historical_owner(deals, current, history).collect()}
    assert got == {"o1": ("Ann B", "North", "closer", "scd2_point_in_time"), "o2": ("Bo", "South", "setter", "current_bridge_fallback"),
                   "o3": (None, None, None, "unresolved"), "o4": (None, None, None, "unresolved")}


def test_chains_of_shared_keys_are_one_person(spark):
    people = [contact("a", "1@x.y"), contact("b", "1@x.y", "5550100001", T0 + HOUR), contact("c", None, "5550100001"), contact("d", "2@x.y"), contact("e")]
    chain = [contact(f"k{i:02}", f"m{i // 2}@x.y", f"55502{(i + 1) // 2:05}", place="m") for i in range(40)]
    got = {r.contact_id: (r.group_contact_id, r.group_size, r.keep) for r in links.duplicate_contacts(spark.createDataFrame(people + chain, CONTACTS)).collect()}
    want = {"a": ("a", 3, False), "b": ("a", 3, True), "c": ("a", 3, False)} | {f"k{i:02}": ("k00", 40, i == 0) for i in range(40)}
    assert got == want


def test_payers_by_method(spark):
    card = spark.createDataFrame(
        [("p1", True, "x", T0, 10.0, 8.0, 3.0, "a@x.y", None, None), ("p2", False, "succeeded", T0, 10.0, None, None, None, None, "b@x.y"),
         ("p3", False, "failed", T0, 10.0, None, None, "a@x.y", None, None), ("p4", True, "paid", T0, 1.0, None, None, None, None, None)],
        "charge_id string, is_paid boolean, status string, created_at timestamp, amount double, amount_captured double, amount_refunded double, customer_email string, customer_phone string, billing_email string")
    sales = spark.createDataFrame([("t1", T0, 9.0, 1.0, 8.0, "none@x.y", "+1 555 010 0001"), ("t2", T0, 9.0, 1.0, 8.0, "none@x.y", None)],
                                  "transaction_id string, transaction_at timestamp, amount double, fee_amount double, net_amount double, fan_email string, fan_phone string")
    contacts = spark.createDataFrame([contact("c1", "a@x.y"), contact("c2", "b@x.y"), contact("c3", phone="5550100001"), contact("c4", phone="5550100001")], CONTACTS)
    classes = spark.createDataFrame([("l", "c1", "Quiz", "Other")], "location_id string, contact_id string, campaign_class string, first_touch_class string")
    got = {r.payment_id: (r.net_amount, r.contact_id, r.match_method, r.match_status, r.campaign_class) for r in links.payment_lines(card, sales, contacts, classes).collect()}
    assert got == {
        "p1": (Decimal("5.00"), "c1", "email_exact", "matched", "Quiz"), "p2": (Decimal("10.00"), "c2", "billing_email_direct", "matched", None),
        "p4": (Decimal("1.00"), None, None, "no_crm_contact_match_on_identity", None),
        "t1": (Decimal("8.00"), "c3", "phone_last10", "ambiguous_multi_candidate", None), "t2": (Decimal("8.00"), None, None, "direct_sale_no_crm_contact", None)}
