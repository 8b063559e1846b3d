"""Offer resolution and deal attribution: which offer a booking is for, and which call closed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.operators.ranking import top_by_key

CONTACT = ["location_id", "contact_id"]
MONEY = "decimal(18,2)"


def offer_resolution(bookings: DataFrame, event_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Canonical offer per scheduled event: lowest priority, then longest rule; a tie is a hard conflict.

    Rules match the event type name (event_name), its scheduling URL (url, from
    ``event_urls(event_id, scheduling_url)``) and the primary invitee's UTM campaign and
    source; regex rules match when the pattern is found, others need equality.
    Pipeline-name rules are not applied to bookings. Rules meet each distinct value once:
    exact rules by an equi-join, patterns within their rule type.
    """
    fields = {"event_name": "event_type_name", "url": "scheduling_url", "campaign": "utm_campaign", "source": "utm_source"}
    pairs = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in fields.items()))
    values = bookings.join(event_urls, "event_id", "left").select("event_id", F.explode(pairs).alias("f")).select("event_id", "f.*")
    values = values.where(F.col("value").isNotNull())
    distinct = values.select("kind", "value").distinct()
    same_kind = F.col("kind") == F.col("rule_type")
    exact = distinct.join(rules.where(~F.col("is_regex")), same_kind & (F.col("value") == F.col("rule_value")))
    found = distinct.join(rules.where(F.col("is_regex")), same_kind & F.rlike(F.col("value"), F.col("rule_value")))
    hits = values.join(exact.unionByName(found), ["kind", "value"])
    tied = hits.groupBy("event_id", F.col("mapping_priority").alias("priority"), (-F.length("rule_value")).alias("neg_len")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("canonical_offer") != F.max("canonical_offer")).alias("conflict"),
        F.min(F.struct("canonical_offer", "rule_type", "rule_value")).alias("rule"),
    )
    best = tied.groupBy("event_id").agg(
        F.min(F.struct("priority", "neg_len", "conflict", "rule")).alias("b"), F.sum("n").cast("int").alias("n")
    )
    offer = F.when(F.col("b.conflict"), "unknown_hard_conflict").otherwise(F.coalesce("b.rule.canonical_offer", F.lit("unknown")))
    return bookings.select("event_id").join(best, "event_id", "left").select(
        "event_id", offer.alias("canonical_offer"), F.col("b.rule.rule_type").alias("rule_type"),
        F.col("b.rule.rule_value").alias("rule_value"), F.coalesce("n", F.lit(0)).alias("matched_rule_count"),
    )


def deal_attribution(
    sales_calls: DataFrame, payments: DataFrame, close_window_days: int = 60, credit_days: int = 180
) -> DataFrame:
    """Close call per (contact, offer) and the payments it earns.

    ``sales_calls``: meeting_id, location_id, contact_id, started_at, closer_email,
    offer, booking_confirmed. A call qualifies when a positive paid payment of the
    contact follows within ``close_window_days``; booking-confirmed calls
    come first, then the earliest. Its payments are those paid within
    ``credit_days`` after the call; the earliest is the close payment.
    """
    pay = payments.where(F.col("is_paid") & F.col("contact_id").isNotNull()).select(
        *CONTACT, "payment_id", "paid_at", "net_amount"
    )
    pairs = sales_calls.join(pay, CONTACT).where(F.col("paid_at") >= F.col("started_at"))
    until = lambda days: F.col("started_at") + F.make_dt_interval(days=F.lit(days))
    qualifying = pairs.where((F.col("paid_at") <= until(close_window_days)) & (F.col("net_amount") > 0)).select(
        *CONTACT, "offer", "meeting_id", "started_at", "booking_confirmed", "closer_email"
    ).distinct()
    close = top_by_key(
        qualifying, [*CONTACT, "offer"],
        [F.col("booking_confirmed").desc(), F.col("started_at").asc(), F.col("meeting_id").asc()],
    )
    credited = close.join(pay, CONTACT).where(
        (F.col("paid_at") >= F.col("started_at")) & (F.col("paid_at") <= until(credit_days))
    )
    first = F.min(F.struct("paid_at", "payment_id")).over(Window.partitionBy(*CONTACT, "offer"))
    return credited.select(
        "contact_id", "offer", F.col("meeting_id").alias("close_call_id"), "closer_email", "payment_id", "paid_at",
        F.col("net_amount").cast(MONEY).alias("net_amount"),
        (F.struct("paid_at", "payment_id") == first).alias("is_close_payment"),
    )
