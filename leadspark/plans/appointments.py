"""How appointments were prepared: the calls and texts between booking and start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.times import week_start
from leadspark.operators.intervals import sum_in_windows

CONTACT = ["location_id", "contact_id"]
CANCELED = ("canceled", "cancelled")


def outreach_before_start(appointments: DataFrame, calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Adds ``calls``, ``texts`` and ``connected_touches`` to ``appointments(invitee_id, booked_at, starts_at, contact)``.

    Touches from the booking up to, but not at, the start count, automated ones too. A text always counts as
    connected, a call if someone answered. Overlapping appointments of a contact each count a touch they span.
    """
    dialled = calls.select(*CONTACT, F.col("called_at").alias("touch_at"), F.lit(1).alias("call"), F.col("connected").cast("int").alias("reached"))
    texts = messages.where(F.col("direction").contains("out") & (F.col("message_type") == "sms"))
    texts = texts.select(*CONTACT, F.col("sent_at").alias("touch_at"), F.lit(0).alias("call"), F.lit(1).alias("reached"))
    sums = {"calls": F.col("call"), "texts": 1 - F.col("call"), "connected_touches": F.col("reached")}
    return sum_in_windows(appointments, dialled.unionByName(texts), CONTACT, ["invitee_id"], "booked_at", "starts_at", "touch_at", sums)


def appointment_touches(invitee_matches: DataFrame, invitees: DataFrame, calls: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per invitee with a known contact and a booked, uncancelled appointment, and the outreach before it."""
    stands = lambda status: ~F.coalesce(F.lower(status).isin(*CANCELED), F.lit(False))
    booked = invitees.where(F.col("created_at").isNotNull() & F.col("start_time").isNotNull() & stands("invitee_status") & stands("event_status"))
    booked = booked.select("invitee_id", F.col("created_at").alias("booked_at"), F.col("start_time").alias("starts_at"))
    known = invitee_matches.where("contact_id is not null").select("invitee_id", "event_id", *CONTACT)
    counted = outreach_before_start(known.join(booked, "invitee_id"), calls, messages)
    return counted.select("invitee_id", "event_id", *CONTACT, "booked_at", "starts_at", "calls", "texts", "connected_touches", (F.col("connected_touches") > 0).alias("reached"))


def pre_appointment_outreach(bookings: DataFrame, calls: DataFrame, messages: DataFrame, as_of: Column) -> DataFrame:
    """Per booking week and host: past appointments, the outreach before them, and show rates when reached and when not.

    Reached means a text or an answered call between booking and start. Cancelled appointments don't count.
    """
    past = bookings.where(F.col("contact_id").isNotNull() & F.col("created_at").isNotNull() & (F.col("start_time") < as_of)
                          & ~F.col("invitee_status").isin(*CANCELED))
    past = past.withColumnsRenamed({"created_at": "booked_at", "start_time": "starts_at"}).select(
        *CONTACT, "invitee_id", "booked_at", "starts_at", "invitee_status", "rescheduled", "host_user_uri")
    reached = F.col("connected_touches") > 0
    showed = (F.col("invitee_status") == "active") & ~F.coalesce(F.col("rescheduled"), F.lit(False))
    rate = lambda part, whole: F.try_divide(F.count_if(part).cast("double"), F.count_if(whole).cast("double"))
    return outreach_before_start(past, calls, messages).groupBy(week_start("booked_at").alias("week"), F.coalesce("host_user_uri", F.lit("unknown")).alias("host")).agg(
        F.count("*").alias("appointments"), F.count_if(reached).alias("reached_before"), rate(reached, F.lit(True)).alias("reached_share"),
        rate(reached & showed, reached).alias("show_rate_reached"), rate(~reached & showed, ~reached).alias("show_rate_not_reached"),
        F.sum("calls").alias("calls"), F.sum("texts").alias("texts"), F.sum("connected_touches").alias("connected_touches"))
