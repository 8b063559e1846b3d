"""Dashboard cuts of speed to lead, identity and revenue.

Every function reduces a fact table with one grouped aggregate (partial
aggregation before the shuffle); the few top-k cuts sort only the already
aggregated groups. Business hours are Monday to Friday, 09:00 to 18:00 New York
time, as a label only: the SLA clock never pauses. A ratio with a zero
denominator is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.times import month_start, week_start
from leadspark.operators.asof import asof_join
from leadspark.operators.shares import breakdown, share_of_total

CONTACT = ["location_id", "contact_id"]
# First attempt within this many seconds meets the SLA (45 minutes).
SLA_SECONDS = 45 * 60
# Cumulative response-time thresholds in minutes.
CDF_MINUTES = (1, 5, 15, 60, 240, 1440)
LOCAL_ZONE = "America/New_York"


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _minutes(c: str = "seconds_to_touch") -> Column:
    return F.col(c) / 60.0


def in_business_hours(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Monday to Friday, [09:00, 18:00) local time."""
    local = F.from_utc_timestamp(ts if isinstance(ts, Column) else F.col(ts), zone)
    weekday = (F.dayofweek(local) + 5) % 7 + 1  # 1 = Monday
    return (weekday <= 5) & (F.hour(local) >= 9) & (F.hour(local) < 18)


def speed_overall(speed: DataFrame) -> DataFrame:
    """One row: booking response times and SLA shares over all bookings, and touch rates of all triggers."""
    s = F.col("seconds_to_touch")
    booking = F.col("trigger_type") == "booking"
    form = F.col("trigger_type") == "form_fill"
    bookings = F.count_if(booking)
    mins = F.when(booking, _minutes())
    return speed.agg(
        bookings.alias("bookings"),
        F.count_if(booking & s.isNotNull()).alias("bookings_touched"),
        F.count_if(booking & s.isNull()).alias("bookings_untouched"),
        F.avg(mins).alias("avg_minutes"),
        F.percentile_approx(mins, 0.5, 10000).alias("median_minutes"),
        F.percentile_approx(mins, 0.9, 10000).alias("p90_minutes"),
        _rate(F.count_if(booking & (s <= SLA_SECONDS)), bookings).alias("within_sla_share"),
        _rate(F.count_if(booking & (s <= 300)), bookings).alias("within_5m_share"),
        _rate(F.count_if(booking & (s <= 900)), bookings).alias("within_15m_share"),
        _rate(F.count_if(booking & (s <= 3600)), bookings).alias("within_60m_share"),
        F.count(F.lit(1)).alias("triggers"),
        F.count(s).alias("triggers_touched"),
        _rate(F.count(s), F.count(F.lit(1))).alias("touch_rate"),
        F.count_if(form).alias("form_triggers"),
        F.count_if(form & s.isNotNull()).alias("form_triggers_touched"),
        _rate(F.count_if(form & s.isNotNull()), F.count_if(form)).alias("form_touch_rate"),
    )


def _speed_measures() -> list[Column]:
    s = F.col("seconds_to_touch")
    n = F.count(F.lit(1))
    return [
        n.alias("triggers"),
        F.count(s).alias("touched"),
        _rate(F.count(s), n).alias("touch_rate"),
        F.count_if(s <= SLA_SECONDS).alias("within_sla"),
        _rate(F.count_if(s <= SLA_SECONDS), n).alias("within_sla_rate"),
        F.count_if(s <= 300).alias("within_5m"),
        _rate(F.count_if(s <= 300), n).alias("within_5m_rate"),
        F.percentile_approx(_minutes(), 0.5, 10000).alias("median_minutes"),
    ]


def speed_breakdown(speed: DataFrame, contacts: DataFrame, min_triggers: int = 5, k: int = 12) -> DataFrame:
    """Touch, SLA and five-minute rates with the median, cut by trigger type and by lead source.

    The ``trigger_type`` cut lists every type. The ``source`` cut groups by the
    contact's lead source (blank or unknown as ``Unknown``) and trigger type, keeps
    groups with at least ``min_triggers`` triggers and returns the ``k`` largest
    (ties by source, then type).
    """
    by_type = speed.groupBy("trigger_type").agg(*_speed_measures()).select(
        F.lit("trigger_type").alias("cut"), F.lit(None).cast("string").alias("source_label"), "*"
    )
    src = F.coalesce(F.nullif(F.trim(F.col("lead_source")), F.lit("")), F.lit("Unknown"))
    j = speed.join(contacts.select(*CONTACT, "lead_source"), CONTACT, "left").withColumn("source_label", src)
    by_source = (
        j.groupBy("source_label", "trigger_type")
        .agg(*_speed_measures())
        .where(F.col("triggers") >= min_triggers)
        .orderBy(F.col("triggers").desc(), "source_label", "trigger_type")
        .limit(k)
        .select(F.lit("source").alias("cut"), "*")
    )
    return by_type.unionByName(by_source)


def response_cdf(speed: DataFrame, thresholds: Sequence[int] = CDF_MINUTES) -> DataFrame:
    """Cumulative share of triggers first touched within each threshold, per trigger type and for ``all``."""
    s = F.col("seconds_to_touch")
    counts = [F.count_if(s <= m * 60).alias(f"w{m}") for m in thresholds]
    per_type = speed.groupBy("trigger_type").agg(F.count(F.lit(1)).alias("triggers"), *counts)
    # The ``all`` row adds up the (few) per-type rows instead of scanning the facts again.
    sums = [F.sum(c).alias(c) for c in ["triggers"] + [f"w{m}" for m in thresholds]]
    total = per_type.agg(*sums).select(F.lit("all").alias("trigger_type"), "*")
    wide = per_type.unionByName(total)
    stacked = F.expr(
        "stack({n}, {pairs}) as (threshold_minutes, touched_within)".format(
            n=len(thresholds), pairs=", ".join(f"{m}, w{m}" for m in thresholds)
        )
    )
    long = wide.select("trigger_type", "triggers", stacked)
    return long.select(
        "trigger_type", F.col("threshold_minutes").cast("int").alias("threshold_minutes"), "triggers",
        "touched_within", _rate(F.col("touched_within"), F.col("triggers")).alias("share"),
    )


def business_hours_sla(rollup: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Worked, SLA-worked, reached and human-response rates of triggers inside and outside business hours."""
    window = F.when(in_business_hours("trigger_at", zone), "business_hours").otherwise("after_hours")
    n = F.count(F.lit(1))
    attempt_s = F.timestamp_diff("SECOND", F.col("trigger_at"), F.col("first_attempt_at"))
    human_s = F.timestamp_diff("SECOND", F.col("trigger_at"), F.col("first_human_response_at"))
    return rollup.groupBy(window.alias("service_window")).agg(
        n.alias("triggers"),
        F.count("first_attempt_at").alias("worked"),
        _rate(F.count("first_attempt_at"), n).alias("worked_rate"),
        F.count_if(attempt_s <= SLA_SECONDS).alias("worked_within_sla"),
        _rate(F.count_if(attempt_s <= SLA_SECONDS), n).alias("worked_within_sla_rate"),
        F.count("first_connection_at").alias("reached"),
        _rate(F.count("first_connection_at"), n).alias("reached_rate"),
        F.count("first_human_response_at").alias("human_responses"),
        _rate(F.count("first_human_response_at"), n).alias("human_response_rate"),
        F.count_if(human_s <= SLA_SECONDS).alias("human_within_sla"),
        _rate(F.count_if(human_s <= SLA_SECONDS), n).alias("human_within_sla_rate"),
        F.count_if(F.col("first_attempt_at").isNull()).alias("unworked"),
        _rate(F.count_if(F.col("first_attempt_at").isNull()), n).alias("unworked_rate"),
    )


def unworked_aging(rollup: DataFrame, as_of: Column) -> DataFrame:
    """Triggers with no attempt yet by age at ``as_of``: under 1 h, 1 to 24 h, over 24 h."""
    age = F.timestamp_diff("HOUR", F.col("trigger_at"), as_of)
    bucket = F.when(age < 1, "under_1h").when(age < 24, "1h_to_24h").otherwise("over_24h")
    order = F.when(age < 1, 1).when(age < 24, 2).otherwise(3)
    rows = rollup.where(F.col("first_attempt_at").isNull()).select(
        bucket.alias("age_bucket"), order.alias("bucket_order"), age.alias("age_hours")
    )
    return share_of_total(
        rows, ["age_bucket", "bucket_order"], name="triggers", share="share_of_unworked",
        extra=[F.min("age_hours").alias("youngest_hours"), F.max("age_hours").alias("oldest_hours")],
    )


def attribution_confidence(rollup: DataFrame, users: DataFrame) -> DataFrame:
    """Share of reached triggers whose first connection is credited to a known CRM user."""
    known = users.select(F.col("user_id").alias("first_connection_user_id")).distinct().withColumn("_known", F.lit(True))
    reached = rollup.where(F.col("first_connection_at").isNotNull()).join(known, "first_connection_user_id", "left")
    named = F.coalesce(F.col("_known"), F.lit(False))
    no_rep = F.col("first_connection_user_id").isNull()
    n = F.count(F.lit(1))
    return reached.agg(
        n.alias("reached"),
        F.count_if(named).alias("named_rep"),
        F.count_if(~named).alias("needs_mapping"),
        F.count_if(no_rep).alias("no_rep_supplied"),
        _rate(F.count_if(named), n).alias("named_rep_rate"),
        _rate(F.count_if(~named), n).alias("needs_mapping_rate"),
    )


def latest_opportunity(opportunities: DataFrame) -> DataFrame:
    """Each contact's most recently updated opportunity (then created, then id)."""
    o = opportunities.where(F.col("contact_id").isNotNull())
    best = F.max_by(
        F.struct("pipeline_name", "stage_name", "status"),
        F.struct(F.col("updated_at"), F.col("created_at"), F.col("opportunity_id")),
    )
    return o.groupBy(*CONTACT).agg(best.alias("o")).select(
        *CONTACT, F.col("o.pipeline_name").alias("pipeline_name"), F.col("o.stage_name").alias("stage_name"),
        F.col("o.status").alias("status"),
    )


def revenue_by_stage(payments: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Paid revenue and payers per payment month by the pipeline, stage and status of the payer's latest opportunity."""
    paid = payments.where(F.col("is_paid"))
    j = paid.join(latest_opportunity(opportunities), CONTACT, "left")

    def unk(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("no_opportunity"))

    return j.groupBy(
        month_start("paid_at").alias("month"), unk("pipeline_name").alias("pipeline_name"),
        unk("stage_name").alias("stage_name"), unk("status").alias("status"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct(F.when(F.col("contact_id").isNotNull(), F.struct(*CONTACT))).alias("payers"),
        F.sum("net_amount").alias("net_revenue"),
        F.sum("gross_amount").alias("gross_revenue"),
    )


def applications_monthly(submissions: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Form submissions, distinct contacts and distinct linked opportunities per month, form, source and campaign."""
    opps = opportunities.where(F.col("contact_id").isNotNull()).select(*CONTACT, "opportunity_id")
    s = submissions.select(
        "submission_id", *CONTACT, month_start("submitted_at").alias("month"),
        F.coalesce(F.col("form_name"), F.col("form_id"), F.lit("unknown")).alias("form"),
        F.coalesce(F.col("utm_source"), F.lit("unknown")).alias("utm_source"),
        F.coalesce(F.col("utm_campaign"), F.lit("unknown")).alias("utm_campaign"),
    )
    keys = ["month", "form", "utm_source", "utm_campaign"]
    base = s.groupBy(*keys).agg(
        F.count_distinct("submission_id").alias("submissions"),
        F.count_distinct(F.when(F.col("contact_id").isNotNull(), F.struct(*CONTACT))).alias("contacts"),
    )
    # Opportunities per group: pairs are reduced to distinct (group, contact) first, so a
    # contact with many submissions joins its opportunities once per group.
    gc = s.where(F.col("contact_id").isNotNull()).select(*keys, *CONTACT).distinct()
    linked = gc.join(opps, CONTACT).groupBy(*keys).agg(F.count_distinct("opportunity_id").alias("linked_opportunities"))
    return base.join(linked, keys, "left").fillna(0, subset=["linked_opportunities"])


def identity_quality(payments: DataFrame) -> DataFrame:
    """Payment lines and net amount per day, platform and match status, with the status's share of the day's net."""
    p = payments.select(F.col("paid_at").cast("date").alias("day"), "platform", "match_status", "net_amount")
    return share_of_total(
        p, ["day", "platform", "match_status"], ["day", "platform"], F.col("net_amount"), "net_amount", "share_of_day",
        extra=[F.count(F.lit(1)).alias("lines")],
    )


def invitee_match_diagnostics(matches: DataFrame, invitees: DataFrame) -> DataFrame:
    """Why booking invitees did or did not match a contact, with each reason's share."""
    j = matches.join(invitees.select("invitee_id", "invitee_email"), ["invitee_id", "invitee_email"], "left")
    email = F.col("invitee_email")
    reason = (
        F.when(F.col("contact_id").isNotNull() & (F.col("candidate_count") > 1), "matched_ambiguous")
        .when(F.col("match_method") == "exact_email", "matched_exact_email")
        .when(F.col("contact_id").isNotNull(), F.concat(F.lit("matched_"), F.col("match_method")))
        .when(email.isNull() | (F.trim(email) == ""), "no_email")
        .when(~email.contains("@"), "malformed_email")
        .otherwise("email_not_in_crm")
    )
    return share_of_total(j.withColumn("reason", reason), ["reason"], name="invitees")


def refunds_fact(refunds: DataFrame, bridge: DataFrame) -> DataFrame:
    """Checkout refunds with the contact of their parent transaction."""
    b = bridge.where(F.col("platform") == "checkout").select(
        F.col("payment_id").alias("transaction_id"), *CONTACT, "match_status"
    )
    return refunds.join(b, "transaction_id", "left").select(
        "refund_id", "transaction_id", "refunded_at", "refund_amount", "refund_amount_net", "fee", "refund_cost",
        *CONTACT, F.coalesce(F.col("match_status"), F.lit("unmatched")).alias("match_status"),
    )


def rep_activity(tasks: DataFrame, notes: DataFrame, reps: DataFrame) -> DataFrame:
    """Tasks and notes in one activity feed with a completion flag and the rep's resolved name."""
    t = tasks.select(
        "location_id", F.col("task_id").alias("activity_id"), F.lit("task").alias("activity_type"), "contact_id",
        "user_id", F.coalesce("created_at", "event_ts").alias("activity_at"), "completed", "completed_at",
    )
    n = notes.select(
        "location_id", F.col("note_id").alias("activity_id"), F.lit("note").alias("activity_type"), "contact_id",
        "user_id", F.coalesce("created_at", "event_ts").alias("activity_at"),
        F.lit(None).cast("boolean").alias("completed"), F.lit(None).cast("timestamp").alias("completed_at"),
    )
    r = reps.select(F.col("rep_key").alias("user_id"), F.col("name").alias("rep_name"))
    return t.unionByName(n).join(r, "user_id", "left").select(
        "location_id", "activity_id", "activity_type", "contact_id", "user_id",
        F.coalesce(F.col("rep_name"), F.lit("unresolved")).alias("rep_name"), "activity_at", "completed", "completed_at",
    )


def customer_monthly(transactions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per month: new and transacting checkout customers, transactions, net revenue and refunds."""
    cust = F.coalesce(F.col("fan_id"), F.lower(F.col("fan_email")))
    t = transactions.select(cust.alias("customer"), "transaction_id", "transaction_at", "net_amount").where(
        F.col("customer").isNotNull()
    )
    first = t.groupBy("customer").agg(month_start(F.min("transaction_at")).alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    monthly = t.groupBy(month_start("transaction_at").alias("month")).agg(
        F.count_distinct("customer").alias("transacting_customers"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("net_amount").alias("net_revenue"),
    )
    ref = refunds.groupBy(month_start("refunded_at").alias("month")).agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount").alias("refunded_amount")
    )
    out = monthly.join(first, "month", "full").join(ref, "month", "full").where(F.col("month").isNotNull())
    return out.fillna(0, subset=["new_customers", "transacting_customers", "transactions", "refunds"])


def call_to_booking(calls: DataFrame, bookings: DataFrame, days: int = 14) -> DataFrame:
    """Per setter and week: contacts called, those who ever booked, and those booking within ``days`` of that week's first call.

    Calls reduce to one (setter, week, contact) row with its first call before
    meeting bookings; the first booking at or after that call comes from an as-of
    join, so no call is paired with every booking of its contact.
    """
    c = calls.where(F.col("contact_id").isNotNull() & F.col("called_at").isNotNull()).groupBy(
        F.coalesce(F.col("user_id"), F.lit("unknown")).alias("setter_key"), week_start("called_at").alias("week"), *CONTACT
    ).agg(F.min("called_at").alias("first_call_at"))
    b = bookings.where(F.col("contact_id").isNotNull() & F.col("created_at").isNotNull()).select(
        *CONTACT, "invitee_id", "created_at"
    )
    ever = b.groupBy(*CONTACT).agg(F.lit(True).alias("_ever"))
    nxt = asof_join(c, b, CONTACT, "first_call_at", "created_at", ["invitee_id"], "forward", [F.col("invitee_id")], "nb_")
    soon = F.col("nb_ts").isNotNull() & (F.col("nb_ts") <= F.col("first_call_at") + F.expr(f"INTERVAL {int(days)} DAYS"))
    j = nxt.join(ever, CONTACT, "left")
    n = F.count(F.lit(1))
    return j.groupBy("setter_key", "week").agg(
        n.alias("called_contacts"),
        F.count_if(F.col("_ever").isNotNull()).alias("ever_booked"),
        _rate(F.count_if(F.col("_ever").isNotNull()), n).alias("ever_booked_rate"),
        F.count_if(soon).alias(f"booked_within_{int(days)}d"),
        _rate(F.count_if(soon), n).alias(f"booked_within_{int(days)}d_rate"),
    )


def response_bucket(seconds: Column) -> Column:
    """Response-time bucket with exclusive upper bounds: under 1, 5, 15 and 60 minutes, under 24 hours, slower, no touch."""
    return (
        F.when(seconds.isNull(), "no_touch").when(seconds < 60, "under_1m").when(seconds < 300, "1m_to_5m")
        .when(seconds < 900, "5m_to_15m").when(seconds < 3600, "15m_to_60m").when(seconds < 86400, "1h_to_24h")
        .otherwise("24h_plus")
    )


def close_rate_breakdown(speed: DataFrame, contacts: DataFrame, setters: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Share of triggered contacts that ever won an opportunity, cut by response bucket, lead source and setter, in one pass."""
    won = opportunities.where((F.col("status") == "won") & F.col("contact_id").isNotNull()).select(*CONTACT).distinct()
    j = (
        speed.join(contacts.select(*CONTACT, "lead_source"), CONTACT, "left")
        .join(setters.select("trigger_type", "trigger_id", "setter_key"), ["trigger_type", "trigger_id"], "left")
        .join(won.withColumn("_won", F.lit(True)), CONTACT, "left")
    )
    contact = F.when(F.col("contact_id").isNotNull(), F.struct(*CONTACT))
    won_contact = F.when(F.col("_won"), contact)
    cuts = {
        "response_bucket": response_bucket(F.col("seconds_to_touch")),
        "source": F.nullif(F.trim(F.col("lead_source")), F.lit("")),
        "setter": F.col("setter_key"),
    }
    measures = [
        F.count(F.lit(1)).alias("triggers"),
        F.count_distinct(contact).alias("contacts"),
        F.count_distinct(won_contact).alias("won_contacts"),
    ]
    out = breakdown(j, cuts, measures, [])
    return out.withColumn("close_rate", _rate(F.col("won_contacts"), F.col("contacts")))


def top_sources_daily(speed: DataFrame, contacts: DataFrame, as_of: Column, k: int = 10, days: int = 90) -> DataFrame:
    """Daily booking triggers over the last ``days`` days for the ``k`` sources with most bookings; the rest fold into ``other``.

    The top list is at most ``k`` rows, so it is broadcast to label the daily counts.
    """
    lo = F.date_sub(as_of.cast("date"), days - 1)
    src = F.coalesce(F.nullif(F.trim(F.col("lead_source")), F.lit("")), F.lit("Unknown"))
    b = (
        speed.where((F.col("trigger_type") == "booking") & (F.col("trigger_at") <= as_of) & (F.col("trigger_at").cast("date") >= lo))
        .join(contacts.select(*CONTACT, "lead_source"), CONTACT, "left")
        .select(F.col("trigger_at").cast("date").alias("day"), src.alias("source"))
    )
    daily = b.groupBy("day", "source").agg(F.count(F.lit(1)).alias("bookings"))
    top = daily.groupBy("source").agg(F.sum("bookings").alias("_total")).orderBy(F.col("_total").desc(), "source").limit(k)
    labelled = daily.join(F.broadcast(top.select("source", F.lit(True).alias("_top"))), "source", "left")
    name = F.when(F.col("_top"), F.col("source")).otherwise(F.lit("other"))
    return labelled.groupBy("day", name.alias("source")).agg(F.sum("bookings").alias("bookings"))


def recent_examples(speed: DataFrame, as_of: Column, k: int = 12) -> DataFrame:
    """The ``k`` newest untouched triggers with their age in hours, and the ``k`` most recently reached triggers.

    A top-k report: each list sorts only to its first ``k`` rows (ties by trigger id).
    """
    untouched = (
        speed.where(F.col("touch_id").isNull() & (F.col("trigger_at") <= as_of))
        .orderBy(F.col("trigger_at").desc(), "trigger_id")
        .limit(k)
        .select(
            F.lit("untouched").alias("list"), "trigger_type", "trigger_id", *CONTACT, "trigger_at",
            F.lit(None).cast("timestamp").alias("touch_at"), F.timestamp_diff("HOUR", F.col("trigger_at"), as_of).alias("age_hours"),
        )
    )
    reached = (
        speed.where(F.col("touch_id").isNotNull() & (F.col("touch_at") <= as_of))
        .orderBy(F.col("touch_at").desc(), "trigger_id")
        .limit(k)
        .select(
            F.lit("recently_reached").alias("list"), "trigger_type", "trigger_id", *CONTACT, "trigger_at", "touch_at",
            F.timestamp_diff("HOUR", F.col("touch_at"), as_of).alias("age_hours"),
        )
    )
    return untouched.unionByName(reached)


def qualified_appointments(attendance: DataFrame, as_of: Column) -> DataFrame:
    """Attended appointments per start month and UTM source and campaign: shows, distinct attendees and tracked share.

    Spend and cost per appointment are not in the landed data and stay NULL.
    """
    a = attendance.where((F.col("bucket") == "showed") & (F.col("start_time") < as_of))
    tracked = F.col("utm_source").isNotNull() | F.col("utm_campaign").isNotNull()
    n = F.count(F.lit(1))
    g = a.groupBy(
        month_start("start_time").alias("month"),
        F.coalesce("utm_source", F.lit("untracked")).alias("utm_source"),
        F.coalesce("utm_campaign", F.lit("untracked")).alias("utm_campaign"),
    ).agg(
        n.alias("appointments"),
        F.count_distinct(F.lower(F.col("invitee_email"))).alias("attendees"),
        _rate(F.count_if(tracked), n).alias("tracked_share"),
    )
    return g.withColumn("spend", F.lit(None).cast("double")).withColumn("cost_per_appointment", F.lit(None).cast("double"))


def identity_gaps(payments: DataFrame) -> DataFrame:
    """Per payment week, platform, match status, method and gap cause: paid lines, net revenue, key availability and share of the week.

    Cause of a missing match: ``no_keys`` (no payer email or phone), ``email_not_in_crm``
    (an email no contact tier resolved) or ``phone_not_in_crm`` (phone only);
    matched and ambiguous lines carry their status as cause.
    """
    p = payments.where(F.col("is_paid"))
    email = F.nullif(F.trim(F.col("payer_email")), F.lit(""))
    phone = F.nullif(F.regexp_replace(F.col("payer_phone"), "[^0-9]", ""), F.lit(""))
    cause = (
        F.when((F.col("match_status") != "unmatched") & (F.col("match_method") != "email_only"), F.col("match_status"))
        .when(email.isNotNull(), "email_not_in_crm")
        .when(phone.isNotNull(), "phone_not_in_crm")
        .otherwise("no_keys")
    )
    rows = p.select(
        week_start("paid_at").alias("week"), "platform", "match_status", "match_method", cause.alias("cause"),
        "net_amount", email.isNotNull().alias("_email"), phone.isNotNull().alias("_phone"),
    )
    return share_of_total(
        rows, ["week", "platform", "match_status", "match_method", "cause"], ["week", "platform"],
        name="payments", share="share_of_week",
        extra=[
            F.sum("net_amount").alias("net_revenue"),
            _rate(F.count_if(F.col("_email")), F.count(F.lit(1))).alias("email_share"),
            _rate(F.count_if(F.col("_phone")), F.count(F.lit(1))).alias("phone_share"),
        ],
    )


def first_attempt_outcomes(triggers: DataFrame, touches: DataFrame, k: int = 16) -> DataFrame:
    """Channel, status and outcome of each trigger's first outbound attempt, with the automated share; the ``k`` most common.

    The first attempt is the earliest touch at or after the trigger (ties by channel
    rank, then touch id), found with an as-of join. Outcome is ``connected`` or
    ``not_connected``; triggers never attempted are not counted.
    """
    t = touches.select(
        *CONTACT, "touch_at", "touch_id", "channel_rank",
        F.col("channel").alias("a_channel"), F.col("status").alias("a_status"), F.col("connected").alias("a_connected"),
        F.coalesce(F.lower(F.trim(F.col("source"))) == "workflow", F.lit(False)).alias("a_automated"),
    )
    first = asof_join(
        triggers.select("trigger_type", "trigger_id", *CONTACT, "trigger_at"), t, CONTACT, "trigger_at", "touch_at",
        ["a_channel", "a_status", "a_connected", "a_automated"], "forward", [F.col("channel_rank"), F.col("touch_id")], "fa_",
    ).where(F.col("fa_ts").isNotNull())
    outcome = F.when(F.coalesce(F.col("fa_a_connected"), F.lit(False)), "connected").otherwise("not_connected")
    n = F.count(F.lit(1))
    g = first.groupBy(
        F.coalesce(F.col("fa_a_channel"), F.lit("unknown")).alias("channel"),
        F.coalesce(F.col("fa_a_status"), F.lit("unknown")).alias("status"),
        outcome.alias("outcome"),
    ).agg(n.alias("attempts"), _rate(F.count_if(F.col("fa_a_automated")), n).alias("automated_share"))
    return g.orderBy(F.col("attempts").desc(), "channel", "status", "outcome").limit(k)
