"""Contact-level marts: marketing touches, lead magnets, buyers, campaigns and the rep directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.functions.times import month_start
from leadspark.operators.asof import asof_join
from leadspark.operators.ranking import global_rank

CONTACT = ["location_id", "contact_id"]
MONEY = "decimal(18,2)"


def first_last_touch(submissions: DataFrame, contacts: DataFrame) -> DataFrame:
    """First and last cleaned marketing touch per contact, falling back to the contact's own UTM fields."""
    touches = submissions.where(F.col("contact_id").isNotNull() & F.col("submitted_at").isNotNull()).select(
        *CONTACT, "submission_id", "submitted_at",
        C.clean_utm("utm_source").alias("src"), C.clean_utm("utm_campaign").alias("cmp"),
    ).where(F.col("src").isNotNull() | F.col("cmp").isNotNull())
    order = F.struct("submitted_at", "submission_id")
    agg = touches.groupBy(*CONTACT).agg(
        F.min_by(F.struct("src", "cmp", "submitted_at"), order).alias("f"),
        F.max_by(F.struct("src", "cmp", "submitted_at"), order).alias("l"),
    )
    c = contacts.select(*CONTACT, C.clean_utm("utm_source").alias("c_src"), C.clean_utm("utm_campaign").alias("c_cmp"))
    j = c.join(agg, CONTACT, "left")
    has_touch = F.col("f").isNotNull()
    has_own = F.col("c_src").isNotNull() | F.col("c_cmp").isNotNull()
    fs = F.when(has_touch, F.col("f.src")).otherwise(F.col("c_src"))
    ls = F.when(has_touch, F.col("l.src")).otherwise(F.col("c_src"))
    return j.select(
        *CONTACT,
        fs.alias("first_source"),
        F.when(has_touch, F.col("f.cmp")).otherwise(F.col("c_cmp")).alias("first_campaign"),
        F.col("f.submitted_at").alias("first_at"),
        ls.alias("last_source"),
        F.when(has_touch, F.col("l.cmp")).otherwise(F.col("c_cmp")).alias("last_campaign"),
        F.col("l.submitted_at").alias("last_at"),
        F.when(has_touch, "high").when(has_own, "medium").otherwise("low").alias("confidence"),
        F.when(has_touch | has_own, ~fs.eqNullSafe(ls)).otherwise(F.lit(False)).alias("conflict"),
    )


def matched_bookings(invitee_matches: DataFrame, invitees: DataFrame, exact_only: bool = True) -> DataFrame:
    """Invitees linked to a contact, with booking (created) and event start times."""
    m = invitee_matches.where(F.col("contact_id").isNotNull())
    if exact_only:
        m = m.where(F.col("match_method") == "exact_email")
    return m.select("invitee_id", *CONTACT).join(
        invitees.select("invitee_id", "event_id", "created_at", "start_time", "invitee_status", "rescheduled",
                        "canceler_type", "utm_campaign", "event_type_name", "scheduling_url"),
        "invitee_id",
    )


def lead_magnet_activity(submissions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Form submissions collapsed per contact, form, source, campaign and minute, with sequence and next booking."""
    s = submissions.where(F.col("contact_id").isNotNull() & F.col("submitted_at").isNotNull())
    minute = F.date_trunc("minute", "submitted_at")
    collapsed = s.groupBy(*CONTACT, "form_id", "utm_source", "utm_campaign", minute.alias("_minute")).agg(
        F.min(F.struct("submitted_at", "submission_id")).alias("first")
    ).select(*CONTACT, "form_id", F.col("first.submitted_at").alias("submitted_at"), F.col("first.submission_id").alias("_sid"))
    w = Window.partitionBy(*CONTACT).orderBy("submitted_at", "_sid")
    seq = (
        collapsed.withColumn("seq", F.row_number().over(w).cast("int"))
        .withColumn("reverse_seq", (F.count(F.lit(1)).over(Window.partitionBy(*CONTACT)) - F.col("seq") + 1).cast("int"))
        .withColumn("previous_form_id", F.lag("form_id").over(w))
        .withColumn("next_form_id", F.lead("form_id").over(w))
        .withColumn("seconds_since_previous", F.timestamp_diff("SECOND", F.lag("submitted_at").over(w), F.col("submitted_at")))
    )
    b = bookings.select(*CONTACT, F.col("created_at").alias("booked_at"), "invitee_id")
    j = asof_join(seq, b, CONTACT, "submitted_at", "booked_at", [], "forward", [F.col("invitee_id")], "nb_")
    return j.select(
        *CONTACT, "form_id", "submitted_at", "seq", "reverse_seq", "previous_form_id", "next_form_id",
        "seconds_since_previous", F.col("nb_ts").alias("next_booking_at"),
        F.coalesce(F.timestamp_diff("SECOND", F.col("submitted_at"), F.col("nb_ts")) <= 48 * 3600, F.lit(False)).alias("booked_within_48h"),
    )


def lead_magnet_detail(
    opportunities: DataFrame, outreach: DataFrame, bookings: DataFrame, payments: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Touches, bookings and paid net revenue inside each opportunity's window until the contact's next one.

    Every opportunity has a row. One without a contact or a creation time has no window: its ``seq`` and
    ``window_end`` are NULL, its counts and revenue zero, and it does not end another's window.
    """
    o = opportunities.select(*CONTACT, "opportunity_id", "pipeline_id", "created_at")
    has_window = F.col("contact_id").isNotNull() & F.col("created_at").isNotNull()
    # Opportunities without a window are partitions of their own, so that those without a contact don't meet in one task.
    w = Window.partitionBy(*CONTACT, F.when(~has_window, F.col("opportunity_id"))).orderBy("created_at", "opportunity_id")
    windows = o.withColumn("seq", F.when(has_window, F.row_number().over(w)).cast("int")).withColumn("window_end", F.lead("created_at").over(w))
    events = (
        outreach.select(*CONTACT, F.col("touch_at").alias("ts"), F.lit("touch").alias("kind"), F.lit(None).cast(MONEY).alias("amount"))
        .unionByName(bookings.select(*CONTACT, F.col("created_at").alias("ts"), F.lit("booking").alias("kind"), F.lit(None).cast(MONEY).alias("amount")))
        .unionByName(
            payments.where(F.col("is_paid")).select(*CONTACT, F.col("paid_at").alias("ts"), F.lit("payment").alias("kind"), F.col("net_amount").cast(MONEY).alias("amount"))
        )
        .where(F.col("contact_id").isNotNull() & F.col("ts").isNotNull())
    )
    owned = asof_join(events, o.select(*CONTACT, "opportunity_id", "created_at"), CONTACT, "ts", "created_at", ["opportunity_id"], "backward", [F.col("opportunity_id")], "o_")
    per = owned.where(F.col("o_opportunity_id").isNotNull()).groupBy(*CONTACT, F.col("o_opportunity_id").alias("opportunity_id")).agg(
        F.count_if(F.col("kind") == "touch").alias("touches"),
        F.count_if(F.col("kind") == "booking").alias("bookings"),
        F.sum(F.when(F.col("kind") == "payment", F.col("amount"))).cast(MONEY).alias("net_revenue"),
    )
    tax = taxonomy.select("pipeline_id", "lead_magnet_category", "lead_magnet_offer_type")
    out = windows.join(per, [*CONTACT, "opportunity_id"], "left").join(tax, "pipeline_id", "left")
    return out.select(
        "location_id", "opportunity_id", "contact_id", F.col("created_at").alias("window_start"), "window_end", "seq",
        F.coalesce("touches", F.lit(0)).alias("touches"), F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.coalesce("net_revenue", F.lit(0).cast(MONEY)).alias("net_revenue"),
        "lead_magnet_category", "lead_magnet_offer_type",
    )


def buyer_detail(revenue: DataFrame, payments: DataFrame, opportunities: DataFrame, taxonomy: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per paying contact: first purchase, totals, first and latest-before-purchase lead magnet, earlier bookings."""
    paid = payments.where(F.col("is_paid") & F.col("contact_id").isNotNull()).select(*CONTACT, "platform", "payment_id", "paid_at")
    net = revenue.select("platform", "payment_id", "net_after_refunds")
    buyers = paid.join(net, ["platform", "payment_id"], "left").groupBy(*CONTACT).agg(
        F.min("paid_at").alias("first_purchase_at"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("net_after_refunds").cast(MONEY).alias("net_total"),
    )
    magnets = opportunities.join(taxonomy.where(F.col("is_lead_magnet")).select("pipeline_id"), "pipeline_id", "left_semi").select(
        *CONTACT, "opportunity_id", "created_at", "pipeline_name"
    )
    first = magnets.groupBy(*CONTACT).agg(F.min_by("pipeline_name", F.struct("created_at", "opportunity_id")).alias("first_magnet"))
    before = (
        magnets.join(buyers.select(*CONTACT, "first_purchase_at"), CONTACT)
        .where(F.col("created_at") <= F.col("first_purchase_at"))
        .groupBy(*CONTACT)
        .agg(F.max_by("pipeline_name", F.struct("created_at", "opportunity_id")).alias("latest_magnet_before"))
    )
    books = (
        bookings.join(buyers.select(*CONTACT, "first_purchase_at"), CONTACT)
        .where(F.col("created_at") < F.col("first_purchase_at"))
        .groupBy(*CONTACT)
        .agg(F.count(F.lit(1)).alias("bookings_before"))
    )
    out = buyers.join(first, CONTACT, "left").join(before, CONTACT, "left").join(books, CONTACT, "left")
    return out.select(
        *CONTACT, "first_purchase_at", "payments", "net_total", "first_magnet", "latest_magnet_before",
        F.coalesce("bookings_before", F.lit(0)).alias("bookings_before"),
        F.col("latest_magnet_before").isNotNull().alias("is_attributed"),
    )


def campaign_funnel(contacts: DataFrame, touches: DataFrame, payments: DataFrame) -> DataFrame:
    """Leads by creation month beside matched revenue by payment month, per attribution method."""
    camp = contacts.select(*CONTACT, "date_added", C.clean_utm("utm_campaign").alias("current")).join(
        touches.select(*CONTACT, F.col("first_campaign").alias("first_touch")), CONTACT, "left"
    )
    methods = F.array(
        F.struct(F.lit("current").alias("method"), F.col("current").alias("campaign")),
        F.struct(F.lit("first_touch").alias("method"), F.col("first_touch").alias("campaign")),
    )
    per_contact = camp.select(*CONTACT, "date_added", F.explode(methods).alias("m")).select(
        *CONTACT, "date_added", "m.method", F.coalesce("m.campaign", F.lit("Unknown")).alias("campaign")
    )
    leads = per_contact.where(F.col("date_added").isNotNull()).groupBy(
        month_start("date_added").alias("month"), "method", "campaign"
    ).agg(F.count(F.lit(1)).alias("leads"))
    paid = payments.where(F.col("is_paid") & F.col("paid_at").isNotNull()).select(
        *CONTACT, "paid_at", "net_amount", F.col("match_status")
    )
    matched = F.col("match_status") == "matched"
    lm = paid.withColumn("method", F.explode(F.array(F.lit("current"), F.lit("first_touch"))))
    rev = lm.join(per_contact.select(*CONTACT, "method", "campaign"), [*CONTACT, "method"], "left").select(
        month_start("paid_at").alias("month"), "method",
        F.when(matched, F.coalesce("campaign", F.lit("Unknown"))).otherwise("Unattributed").alias("campaign"),
        "net_amount",
    ).groupBy("month", "method", "campaign").agg(F.sum("net_amount").cast(MONEY).alias("revenue"))
    out = leads.join(rev, ["month", "method", "campaign"], "full")
    return out.select(
        "month", "method", "campaign", F.coalesce("leads", F.lit(0)).alias("leads"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
    )


def rep_directory(users: DataFrame, roster: DataFrame, activity_keys: DataFrame, meetings: DataFrame) -> DataFrame:
    """One record per rep key with name and email by precedence: roster, user directory, meeting recorder."""
    r = roster.select(
        F.coalesce(C.blank_to_null("user_id"), C.email_norm("email")).alias("rep_key"),
        C.blank_to_null(F.concat_ws(" ", C.blank_to_null("first_name"), C.blank_to_null("last_name"))).alias("r_name"),
        C.email_norm("email").alias("r_email"),
        F.col("role").alias("r_role"),
    ).where(F.col("rep_key").isNotNull())
    r = r.groupBy("rep_key").agg(F.max("r_name").alias("r_name"), F.max("r_email").alias("r_email"), F.max("r_role").alias("r_role"), F.lit(True).alias("_in_roster"))
    u = users.select(
        F.col("user_id").alias("rep_key"), F.col("name").alias("u_name"), F.col("email").alias("u_email"),
        F.lit(True).alias("_in_dir"),
    )
    keys = activity_keys.select("rep_key").unionByName(r.select("rep_key")).where(F.col("rep_key").isNotNull()).distinct()
    rec = meetings.where(F.col("recorder_email").isNotNull()).groupBy(F.col("recorder_email").alias("m_email")).agg(
        F.max("recorder_name").alias("m_name")
    )
    j = keys.join(r, "rep_key", "left").join(u, "rep_key", "left")
    j = j.withColumn("_email", F.coalesce("r_email", "u_email")).join(rec, F.col("_email") == F.col("m_email"), "left")
    return j.select(
        "rep_key",
        F.coalesce("r_name", "u_name", "m_name").alias("name"),
        F.col("_email").alias("email"),
        F.coalesce("r_role", F.lit("unknown")).alias("role"),
        F.coalesce(F.col("_in_dir"), F.lit(False)).alias("in_directory"),
        F.coalesce("_in_roster", F.lit(False)).alias("in_roster"),
    )


def unknown_rep_queue(touches: DataFrame, directory: DataFrame, as_of: Column) -> DataFrame:
    """Rep keys on calls and messages that the directory cannot name, ranked by recent touches."""
    unnamed = directory.where(F.col("name").isNull()).select("rep_key")
    t = touches.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("rep_key"), "touch_at", "from_number", "channel"
    ).join(unnamed, "rep_key", "left_semi")
    recent = (F.col("touch_at") > as_of - F.expr("INTERVAL 30 DAYS")) & (F.col("touch_at") <= as_of)
    g = t.groupBy("rep_key").agg(
        F.count_if(recent).alias("touches_30d"),
        F.count(F.lit(1)).alias("touches"),
        F.array_sort(F.collect_set(F.when(F.col("channel") == "call", F.col("from_number")))).alias("phone_hints"),
    )
    ranked = global_rank(g, [F.col("touches_30d").desc(), F.col("rep_key").asc()])
    return ranked.select("rep_key", "touches_30d", "touches", "phone_hints", F.col("rank").cast("int").alias("rank"))


def dim_users(users: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per CRM user: name, email, role from the roster (else ``unknown``) and active flag.

    The roster is reduced to one role per user id before the join, so a user listed
    twice in the roster stays one row.
    """
    r = roster.where(C.blank_to_null("user_id").isNotNull()).groupBy(F.col("user_id")).agg(
        F.max(F.lower(C.blank_to_null("role"))).alias("roster_role")
    )
    return users.join(r, "user_id", "left").select(
        "user_id", "name", "email", F.coalesce("roster_role", F.lit("unknown")).alias("role"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
    )
