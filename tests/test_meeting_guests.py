"""Meeting guests and contacts of the same companies. All people are made up for the tests."""

from __future__ import annotations

from itertools import product

from leadspark.plans.identity import meeting_participant_match

GUESTS = "meeting_id string, participant_email string, participant_name string, participant_domain string, is_external boolean"
CONTACTS = "location_id string, contact_id string, email_norm string, email_canon string, first_name string, last_name string, last_seen_at timestamp"


def test_contacts_of_several_tiers_count_once(spark):
    emails = ["ann@firm.test", "info@firm.test", "bo@other.test", "ann@gmail.com", None]
    people = [("Ann", "Lee"), ("ann", None), ("Ann Lee", "Fox"), ("Ann", "Lee Fox"), ("Lee", "Fox"), (None, "Lee"), (None, None)]
    contacts = [("l", f"c{i}", e, e, first, last, None) for i, (e, (first, last)) in enumerate(product(emails, people))]
    guests = [(f"m{i}", e, name, e.split("@")[1], True) for i, (e, name) in enumerate(product(emails[:4], ["Ann Lee Fox", "ann", "Lee Fox", "Bo", None]))]

    def tiers(guest, contact):
        email, name, domain = guest[1], (guest[2] or "").lower(), guest[3]
        full = " ".join(filter(None, contact[4:6])).lower()
        fellow = domain != "gmail.com" and (contact[2] or "@").split("@")[1] == domain and name
        same_first = fellow and (contact[4] or "").lower() == name.split(" ")[0]
        return [t for t, holds in ((1, email == contact[2]), (3, same_first), (4, fellow and full and full in name)) if holds]

    want = {}
    for g in guests:
        hits = [(min(t), c[1]) for c in contacts if (t := tiers(g, c))]
        want[g[0]] = (len(hits), min(hits)[1] if hits else None)
    got = meeting_participant_match(spark.createDataFrame(guests, GUESTS), spark.createDataFrame(contacts, CONTACTS)).collect()
    assert {r.meeting_id: (r.candidate_count, r.contact_id) for r in got} == want


def test_guests_do_not_meet_every_namesake(spark):
    n = 1000
    guests = spark.createDataFrame([(f"m{i}", f"g{i}@firm.test", "Ann Lee", "firm.test", True) for i in range(n)], GUESTS)
    contacts = spark.createDataFrame([("l", f"c{i:04}", f"c{i}@firm.test", f"c{i}@firm.test", "Ann", "Lee", None) for i in range(n)], CONTACTS)

    def rows_out(plan):
        count = plan.metrics().get("numOutputRows")
        children = plan.children()
        return [count.get().value() if count.isDefined() else 0, *(r for i in range(children.size()) for r in rows_out(children.apply(i)))]

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then keeps its row counts in one tree
    try:
        matches = meeting_participant_match(guests, contacts)
        assert {(r.contact_id, r.candidate_count, r.match_method) for r in matches.collect()} == {("c0000", n, "domain_first_name")}
        assert max(rows_out(matches._jdf.queryExecution().executedPlan())) < 50 * n
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
