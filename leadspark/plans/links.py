"""Records tied to the right contact, opportunity or owner at the right time, and contacts that are one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.operators.asof import asof_join, nearest_join
from leadspark.operators.components import components
from leadspark.operators.matching import Tier, tiered_match
from leadspark.operators.ranking import latest_by_key
from leadspark.operators.versions import point_in_time_join
from leadspark.plans.identity import FAR_FUTURE_MICROS, contact_candidates, last_seen_first

CONTACT = ["location_id", "contact_id"]
MONEY = "decimal(18,2)"


def entity_times(crm_current: DataFrame, entity_type: str, name: str, last: Column) -> DataFrame:
    """``location_id, name, at``: when each current entity was updated, else happened, else ``last``."""
    rows = crm_current.where(F.col("entity_type") == entity_type)
    return rows.select("location_id", F.col("entity_id").alias(name), F.coalesce("updated_at_ts", "event_ts", last).alias("at"))


def bookings_fact(bookings: DataFrame, cancellations: DataFrame, contacts: DataFrame, opportunities: DataFrame, users: DataFrame) -> DataFrame:
    """Every booked event with its contact and the opportunity that was the contact's latest when the booking was made."""
    people = contacts.where("email_norm is not null").groupBy(F.col("email_norm").alias("invitee_email")).agg(
        F.min(last_seen_first("contact_id", "location_id")).alias("c")).select("invitee_email", "c.location_id", "c.contact_id")
    booked = bookings.select("event_id", "event_type_name", "event_status", "invitee_email", F.col("created_at").alias("booked_at"),
                             F.col("start_time").alias("scheduled_for"), F.col("end_time").alias("scheduled_until")).join(people, "invitee_email", "left")
    deals = opportunities.select(*CONTACT, "created_at", "opportunity_id", "owner_id", "pipeline_id", "stage_id", "stage_name")
    found = asof_join(booked, deals, CONTACT, "booked_at", "created_at", ["opportunity_id", "owner_id", "pipeline_id", "stage_id", "stage_name"],
                      "backward", [F.col("opportunity_id")], "o_")
    known = users.select(F.col("user_id").alias("assigned_user_id")).distinct()
    owned = found.join(known, F.col("o_owner_id") == F.col("assigned_user_id"), "left").join(cancellations, "event_id", "left")
    return owned.select("event_id", "event_type_name", "event_status", *CONTACT, F.col("o_opportunity_id").alias("opportunity_id"), "assigned_user_id",
                        F.col("o_pipeline_id").alias("pipeline_id"), F.col("o_stage_id").alias("stage_id"), F.col("o_stage_name").alias("stage_name"),
                        "booked_at", "scheduled_for", "scheduled_until", "canceled_at")


def form_attribution(submissions: DataFrame, contacts: DataFrame, opportunities: DataFrame, crm_current: DataFrame) -> DataFrame:
    """Every form submission with the contact's opportunity nearest in time; UTM fields are filled from the contact."""
    start = F.timestamp_seconds(F.lit(0))
    deals = opportunities.select(*CONTACT, "opportunity_id", "pipeline_name", "stage_name", "status", "amount").join(
        entity_times(crm_current, "opportunity", "opportunity_id", start).withColumnRenamed("at", "deal_at"), ["location_id", "opportunity_id"])
    sent = submissions.join(entity_times(crm_current, "form_submission", "submission_id", start), ["location_id", "submission_id"])
    near = nearest_join(sent, deals, CONTACT, "at", "deal_at", ["opportunity_id", "pipeline_name", "stage_name", "status", "amount"], "SECOND", None, [F.col("opportunity_id")])
    tags = ["utm_source", "utm_medium", "utm_campaign"]
    people = contacts.select(*CONTACT, *(F.col(t).alias(f"contact_{t}") for t in tags))
    present = lambda c: F.when(C.strip_all(c) != "", F.col(c))
    return near.join(people, CONTACT, "left").select(
        "location_id", "submission_id", "form_id", "contact_id", "submitted_at", *(F.coalesce(present(t), present(f"contact_{t}")).alias(t) for t in tags),
        F.col("n_opportunity_id").alias("opportunity_id"), F.col("n_pipeline_name").alias("pipeline_name"), F.col("n_stage_name").alias("stage_name"),
        F.col("n_status").alias("opportunity_status"), F.col("n_amount").alias("opportunity_amount"), F.col("n_gap").cast("long").alias("gap_seconds"))


def opportunity_historical_owner(opportunities: DataFrame, crm_current: DataFrame, rep_history: DataFrame) -> DataFrame:
    """Name, team and role each opportunity's owner had when it was last updated; gaps are filled from the owner's last version."""
    same = lambda c: C.lower_trim(c)
    order = ["valid_from", "updated_at", "name", "team", "role", "valid_to"]
    versions = rep_history.select(same("user_id").alias("rep"), *order)
    last = latest_by_key(versions.dropna(subset=["rep"]), ["rep"], order).select("rep", F.struct("name", "team", "role").alias("last"))
    at = entity_times(crm_current, "opportunity", "opportunity_id", F.col("ingested_at"))
    deals = opportunities.select("location_id", "opportunity_id", "owner_id", same("owner_id").alias("rep")).join(at, ["location_id", "opportunity_id"])
    found = point_in_time_join(deals, versions, ["rep"], "at", "valid_from", "valid_to", ["name", "team", "role", "valid_from", "valid_to"], order[1:]).join(last, "rep", "left")
    value = lambda c: C.first_present(F.col(f"v_{c}"), F.col(f"last.{c}"))
    source = F.when(F.col("v_valid_from").isNotNull(), "scd2_point_in_time").when(F.col("last").isNotNull(), "current_bridge_fallback").otherwise("unresolved")
    return found.select("location_id", "opportunity_id", "owner_id", value("name").alias("rep_name"), value("team").alias("team_name"),
                        value("role").alias("rep_role"), F.col("v_valid_from").alias("valid_from"), F.col("v_valid_to").alias("valid_to"), source.alias("attribution_source"))


def meeting_contact_links(participants: DataFrame, contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Contacts that took part in each meeting, by exact email, and the deal that each of them had last."""
    order = F.struct(F.coalesce(-F.unix_micros("last_seen_at"), F.lit(FAR_FUTURE_MICROS)), F.coalesce(-F.unix_micros("first_seen_at"), F.lit(FAR_FUTURE_MICROS)), *CONTACT)
    people = contacts.where("email_norm is not null").groupBy(F.col("email_norm").alias("participant_email")).agg(F.min_by(F.struct(*CONTACT), order).alias("c"))
    present = participants.select("workspace_id", "meeting_id", "participant_email").distinct().join(people, "participant_email").select("workspace_id", "meeting_id", "c.*").distinct()
    deals = opportunities.dropna(subset=["contact_id"]).select(*CONTACT, F.coalesce("updated_at", "created_at").alias("at"), "opportunity_id", "stage_name", "status", "amount")
    return present.join(latest_by_key(deals, CONTACT, ["at", "opportunity_id"]).drop("at"), CONTACT, "left").select(
        "workspace_id", "meeting_id", *CONTACT, "opportunity_id", "stage_name", "status", "amount")


def payment_lines(card: DataFrame, checkout: DataFrame, contacts: DataFrame, classes: DataFrame) -> DataFrame:
    """Every paid payment with its payer matched to a contact, and that contact's campaign classes."""
    none = F.lit(None)
    charges = card.where(F.col("is_paid") | F.col("status").isin("succeeded", "paid")).select(
        F.lit("card").alias("platform"), F.col("charge_id").alias("payment_id"), F.col("created_at").alias("paid_at"),
        F.coalesce("amount_captured", "amount").cast(MONEY).alias("amount"), none.cast(MONEY).alias("fee_amount"),
        F.coalesce("amount_refunded", F.lit(0)).cast(MONEY).alias("refunded"), F.col("customer_email").alias("email"),
        C.phone_last10("customer_phone").alias("phone"), C.email_canon("billing_email").alias("billing"))
    charges = charges.withColumn("net_amount", (F.col("amount") - F.col("refunded")).cast(MONEY)).drop("refunded")
    sales = checkout.select(
        F.lit("checkout").alias("platform"), F.col("transaction_id").alias("payment_id"), F.col("transaction_at").alias("paid_at"),
        F.col("amount").cast(MONEY).alias("amount"), F.col("fee_amount").cast(MONEY).alias("fee_amount"), F.col("net_amount").cast(MONEY).alias("net_amount"),
        F.col("fan_email").alias("email"), C.phone_last10("fan_phone").alias("phone"), none.cast("string").alias("billing"))
    first = last_seen_first("location_id", "contact_id")
    people = lambda key: contact_candidates(contacts, F.col(key), first)
    tiers = [
        Tier("email_exact", 1.00, F.col("email"), people("email_norm")),
        Tier("email_canonical", 0.90, C.email_canon("email"), people("email_canon")),
        Tier("phone_last10", 0.70, F.col("phone"), people("phone_last10")),
        Tier("billing_email_direct", 0.85, F.col("billing"), people("email_canon")),
    ]
    matched = tiered_match(charges.unionByName(sales), ["platform", "payment_id"], tiers, CONTACT)
    named = F.coalesce("email", "phone", "billing").isNotNull()
    status = (F.when(F.col("candidate_count") == 1, "matched").when(F.col("candidate_count") > 1, "ambiguous_multi_candidate")
              .when(named, "direct_sale_no_crm_contact").otherwise("no_crm_contact_match_on_identity"))
    return matched.join(classes, CONTACT, "left").select(
        "platform", "payment_id", "paid_at", "amount", "fee_amount", "net_amount", *CONTACT, "match_method", F.col("match_score").alias("match_confidence"),
        "candidate_count", status.alias("match_status"), "campaign_class", "first_touch_class")


def duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts that shared emails or phones connect, directly or through others, and the one to keep of each group.

    Each shared value links its contacts to the smallest of them, so no pairs are formed.
    """
    who = F.struct(*CONTACT)
    values = F.array_compact(F.array(F.concat(F.lit("email:"), "email_canon"), F.concat(F.lit("phone:"), "phone_last10")))
    keyed = contacts.select(who.alias("a"), F.explode(values).alias("value"))
    hubs = keyed.groupBy("value").agg(F.min("a").alias("b"))
    groups = components(keyed.join(hubs, "value").select("a", "b"))
    members = contacts.select(*CONTACT, "last_seen_at").join(groups.select("vertex.*", "component"), CONTACT)
    chosen = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"), F.min(last_seen_first("location_id", "contact_id")).alias("best"))
    keep = (F.col("location_id") == F.col("best.location_id")) & (F.col("contact_id") == F.col("best.contact_id"))
    return members.join(chosen, "component").select(*CONTACT, F.col("component.location_id").alias("group_location_id"),
                                                    F.col("component.contact_id").alias("group_contact_id"), "group_size", keep.alias("keep"))
