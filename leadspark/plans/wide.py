"""Wide per-contact records and the funnel reports built on them.

Each input is aggregated to the contact first and then left-joined on the shared
``(location_id, contact_id)`` key, so the joins line up on one partitioning and
no input multiplies another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.functions.times import week_start
from leadspark.operators.asof import asof_join, asof_join_each
from leadspark.plans.reports import attendance_bucket, scheduling_setter

CONTACT = ["location_id", "contact_id"]
MONEY = "decimal(18,2)"
ORPHAN_KEY = "ORPHAN_REVENUE"


def _per_contact_bookings(bookings: DataFrame, as_of: Column) -> DataFrame:
    b = bookings.withColumn("bucket", attendance_bucket(as_of))
    return b.groupBy(*CONTACT).agg(
        F.count(F.lit(1)).alias("meetings_booked"),
        F.count_if(F.col("bucket") == "showed").alias("meetings_showed"),
        F.min("created_at").alias("first_booked_at"),
        F.max("created_at").alias("last_booked_at"),
    )


def _per_contact_opportunities(opportunities: DataFrame) -> DataFrame:
    o = opportunities.where(F.col("contact_id").isNotNull())
    latest = F.struct("updated_at", "opportunity_id")
    return o.groupBy(*CONTACT).agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count_if(F.col("status") == "won").alias("opportunities_won"),
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("opportunity_value"),
        F.max_by("stage_name", latest).alias("latest_stage"),
        F.max_by("status", latest).alias("latest_status"),
        F.max_by("owner_id", latest).alias("opportunity_owner"),
    )


def golden_contact(
    contacts: DataFrame,
    touches: DataFrame,
    bookings: DataFrame,
    opportunities: DataFrame,
    transactions: DataFrame,
    survey_matches: DataFrame,
    surveys: DataFrame,
    conversations: DataFrame,
    as_of: Column,
) -> DataFrame:
    """One wide record per contact: identity keys, campaigns, bookings, deals, checkout value, survey, owner."""
    c = contacts.select(
        *CONTACT, "first_name", "last_name", "email_norm", "email_canon", "phone_last10", "name_norm", "owner_id",
        "date_added", C.clean_utm("utm_source").alias("current_source"), C.clean_utm("utm_campaign").alias("current_campaign"),
    )
    t = touches.select(*CONTACT, "first_source", "first_campaign", "confidence")
    ltv = transactions.where(F.col("fan_email").isNotNull()).groupBy(C.email_canon("fan_email").alias("email_canon")).agg(
        F.sum("net_amount").cast(MONEY).alias("checkout_lifetime_value"),
        F.count_distinct("transaction_id").alias("checkout_transactions"),
    )
    sv = survey_matches.where(F.col("contact_id").isNotNull()).select("response_id", *CONTACT).join(
        surveys.select("response_id", "submitted_at", "score", "business_stage", "budget"), "response_id"
    )
    latest_survey = sv.groupBy(*CONTACT).agg(
        F.max_by(F.struct("submitted_at", "score", "business_stage", "budget"), F.struct("submitted_at", "response_id")).alias("s")
    )
    conv_owner = conversations.where(F.col("contact_id").isNotNull() & F.col("owner_id").isNotNull()).groupBy(*CONTACT).agg(
        F.max_by("owner_id", F.struct("last_message_at", "conversation_id")).alias("conversation_owner")
    )
    out = (
        c.join(t, CONTACT, "left")
        .join(_per_contact_bookings(bookings, as_of), CONTACT, "left")
        .join(_per_contact_opportunities(opportunities), CONTACT, "left")
        .join(ltv, "email_canon", "left")
        .join(latest_survey, CONTACT, "left")
        .join(conv_owner, CONTACT, "left")
    )
    return out.select(
        *CONTACT, "first_name", "last_name", "email_norm", "email_canon", "phone_last10", "name_norm", "date_added",
        "current_source", "current_campaign", "first_source", "first_campaign",
        F.col("confidence").alias("attribution_confidence"),
        F.coalesce("meetings_booked", F.lit(0)).alias("meetings_booked"),
        F.coalesce("meetings_showed", F.lit(0)).alias("meetings_showed"),
        F.coalesce("opportunities", F.lit(0)).alias("opportunities"),
        F.coalesce("opportunities_won", F.lit(0)).alias("opportunities_won"),
        F.coalesce("opportunity_value", F.lit(0.0)).alias("opportunity_value"),
        "latest_stage", "latest_status",
        F.coalesce("checkout_lifetime_value", F.lit(0).cast(MONEY)).alias("checkout_lifetime_value"),
        F.coalesce("checkout_transactions", F.lit(0)).alias("checkout_transactions"),
        F.col("s.submitted_at").alias("latest_survey_at"), F.col("s.score").alias("latest_survey_score"),
        F.col("s.business_stage").alias("business_stage"), F.col("s.budget").alias("budget"),
        F.coalesce("owner_id", "conversation_owner").alias("owner_id"),
    )


def lead_journey(
    contacts: DataFrame, bookings: DataFrame, payments: DataFrame, opportunities: DataFrame, outreach: DataFrame,
    users: DataFrame, as_of: Column,
) -> DataFrame:
    """Per contact: bookings, paid revenue, latest stage, dials, most active setter, closer, quality flag."""
    paid = payments.where(F.col("is_paid") & F.col("contact_id").isNotNull()).groupBy(*CONTACT).agg(
        F.sum("net_amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("payments")
    )
    dials = outreach.where(F.col("channel") == "call").groupBy(*CONTACT).agg(F.count(F.lit(1)).alias("dials"))
    names = users.select(F.col("user_id"), F.col("name").alias("_uname"))
    per_rep = outreach.where(F.col("user_id").isNotNull()).groupBy(*CONTACT, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_rep = per_rep.join(names, "user_id", "left")
    setter = per_rep.groupBy(*CONTACT).agg(
        F.max_by("user_id", F.struct(F.col("_n"), F.coalesce("_uname", F.lit("")).alias("_name_rank"), F.col("user_id"))).alias("most_active_setter")
    )
    opp = _per_contact_opportunities(opportunities)
    out = (
        contacts.select(*CONTACT, "email_norm", "date_added")
        .join(_per_contact_bookings(bookings, as_of), CONTACT, "left")
        .join(paid, CONTACT, "left")
        .join(dials, CONTACT, "left")
        .join(setter, CONTACT, "left")
        .join(opp, CONTACT, "left")
    )
    flag = (
        F.when(F.col("email_norm").isNull(), "no_email")
        .when(F.col("revenue").isNotNull() & F.col("opportunities").isNull(), "revenue_without_opportunity")
        .otherwise("ok")
    )
    return out.select(
        *CONTACT, "date_added",
        F.coalesce("meetings_booked", F.lit(0)).alias("bookings"),
        F.coalesce("meetings_showed", F.lit(0)).alias("bookings_showed"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
        F.coalesce("payments", F.lit(0)).alias("payments"),
        "latest_stage", "latest_status",
        F.coalesce("dials", F.lit(0)).alias("dials"),
        "most_active_setter", F.col("opportunity_owner").alias("closer_user_id"),
        flag.alias("quality_flag"),
    )


def master_lead(
    golden: DataFrame, touches: DataFrame, payments: DataFrame, submissions: DataFrame, calls: DataFrame,
    closers: DataFrame,
) -> DataFrame:
    """Wide lead record with touches, payments, forms, calls and closer, plus one orphan-revenue row.

    Payments without a contact are summed into one ``ORPHAN_REVENUE`` row so that
    revenue totals over the mart equal the payments fact.
    """
    pay = payments.where(F.col("is_paid"))
    by_contact = pay.where(F.col("contact_id").isNotNull()).groupBy(*CONTACT).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("net_amount").cast(MONEY).alias("revenue"),
        F.max(F.lower(F.coalesce("product_name", F.lit(""))).contains("plan").cast("int")).alias("_plan"),
    )
    label = (
        F.when(F.col("payments").isNull(), F.lit(None).cast("string"))
        .when(F.col("_plan") == 1, "Payment Plan")
        .when(F.col("payments") > 1, "Repeat Buyer")
        .otherwise("Paid")
    )
    forms = submissions.where(F.col("contact_id").isNotNull()).groupBy(*CONTACT).agg(F.count(F.lit(1)).alias("form_fills"))
    dials = calls.groupBy(*CONTACT).agg(F.count(F.lit(1)).alias("calls"), F.count_if("connected").alias("connected_calls"))
    g = golden.select(
        *CONTACT, "email_norm", "first_name", "last_name", "date_added", "current_campaign", "first_campaign", "meetings_booked",
        "meetings_showed", "latest_stage", "latest_survey_score", "owner_id",
    )
    t = touches.select(*CONTACT, "first_source", "last_source", "last_campaign", "confidence", "conflict")
    cl = closers.select(*CONTACT, F.col("closer_email").alias("meeting_closer"))
    rows = (
        g.join(t, CONTACT, "left")
        .join(by_contact, CONTACT, "left")
        .join(forms, CONTACT, "left")
        .join(dials, CONTACT, "left")
        .join(cl, CONTACT, "left")
        .withColumn("payment_label", label)
        .withColumn("closer", F.coalesce("owner_id", "meeting_closer"))
        .withColumn("era", F.when(F.col("first_source").isNotNull() | F.col("current_campaign").isNotNull(), "utm").otherwise("pre_utm"))
        .withColumn("quality_flag", F.when(F.col("email_norm").isNull(), "no_email").otherwise("ok"))
        .withColumn("row_type", F.lit("contact"))
    )
    rows = rows.select(
        "row_type", *CONTACT, "email_norm", "first_name", "last_name", "date_added", "first_source", "first_campaign",
        "last_source", "last_campaign", "current_campaign", F.col("confidence").alias("touch_confidence"), "conflict",
        F.coalesce("form_fills", F.lit(0)).alias("form_fills"), F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("connected_calls", F.lit(0)).alias("connected_calls"), "meetings_booked", "meetings_showed",
        "latest_stage", "latest_survey_score", F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"), "payment_label", "closer", "era", "quality_flag",
    )
    orphan = pay.where(F.col("contact_id").isNull()).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("revenue")
    ).select(
        F.lit(ORPHAN_KEY).alias("row_type"), F.lit(None).cast("string").alias("location_id"),
        F.lit(ORPHAN_KEY).alias("contact_id"), "payments", "revenue",
    )
    return rows.unionByName(orphan, allowMissingColumns=True)


# Product families by title pattern; placeholder titles are unknown.
PRODUCT_FAMILIES = (
    ("(?i)mastermind", "Mastermind"),
    ("(?i)coaching|program", "Coaching"),
    ("(?i)kit|guide|course", "Digital Product"),
)
PLACEHOLDER_TITLES = "(?i)^(test|product|n/?a|unknown|)$"


def product_family(title: Column) -> Column:
    t = C.strip_all(F.coalesce(title, F.lit("")))
    expr = F.when(t.rlike(PLACEHOLDER_TITLES), "unknown")
    for pattern, family in PRODUCT_FAMILIES:
        expr = expr.when(t.rlike(pattern), family)
    return expr.otherwise(F.initcap(t))


def revenue_funnel(
    payments: DataFrame, transactions: DataFrame, subscriptions: DataFrame, card: DataFrame, touches: DataFrame,
    bookings: DataFrame, opportunities: DataFrame, submissions: DataFrame,
) -> DataFrame:
    """Per buyer: plan status, top product, pre-purchase path and the rep credited for the sale.

    Credit goes to the first connected call before the first purchase, else the
    first touch, else the latest opportunity owner, else the booking host.
    """
    pay = payments.where(F.col("is_paid") & F.col("contact_id").isNotNull())
    plan_types = transactions.select(F.col("transaction_id").alias("payment_id"), F.col("payment_type"), F.lit("checkout").alias("platform"))
    subs = card.select(F.col("charge_id").alias("payment_id"), "customer_id", F.lit("card").alias("platform")).join(
        subscriptions.where(F.col("status").isin("active", "trialing", "past_due")).select("customer_id").distinct().withColumn("_sub", F.lit(True)),
        "customer_id", "left",
    )
    p = pay.join(plan_types, ["platform", "payment_id"], "left").join(subs.select("platform", "payment_id", "_sub"), ["platform", "payment_id"], "left")
    fam = product_family(F.col("product_name"))
    per_product = p.groupBy(*CONTACT, fam.alias("product")).agg(F.sum("net_amount").alias("_rev"))
    top = per_product.groupBy(*CONTACT).agg(F.max_by("product", F.struct("_rev", "product")).alias("top_product"))
    buyers = p.groupBy(*CONTACT).agg(
        F.min("paid_at").alias("first_purchase_at"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("net_amount").cast(MONEY).alias("net_revenue"),
        F.max(F.coalesce(F.col("_sub"), F.lit(False)).cast("int")).alias("_auto"),
        F.max((F.col("payment_type") == "subscription").cast("int")).alias("_sub_type"),
        F.max(F.lower(F.coalesce("product_name", F.lit(""))).contains("plan").cast("int")).alias("_plan_name"),
        F.max((F.col("payment_type") == "payment_plan").cast("int")).alias("_plan_type"),
    )
    plan = (
        F.when((F.col("_auto") == 1) | (F.col("_sub_type") == 1), "auto_renew")
        .when(F.col("_plan_type") == 1, "payment_plan")
        .when(F.col("_plan_name") == 1, "plan_named")
        .when(F.col("payments") > 1, "multi_payment")
        .otherwise("single")
    )
    # Credited rep: first connected call, else first touch, before the first purchase.
    b = buyers.select(*CONTACT, "first_purchase_at")
    t = touches.join(b, CONTACT).where(F.col("touch_at") <= F.col("first_purchase_at"))
    credit = t.groupBy(*CONTACT).agg(
        F.min_by("user_id", F.when(F.col("connected") & F.col("user_id").isNotNull(), F.struct("touch_at", "touch_id"))).alias("_conn"),
        F.min_by("user_id", F.when(F.col("user_id").isNotNull(), F.struct("touch_at", "touch_id"))).alias("_first"),
        F.count(F.lit(1)).alias("touches_before"),
    )
    owners = opportunities.where(F.col("contact_id").isNotNull()).groupBy(*CONTACT).agg(
        F.max_by("owner_id", F.struct("updated_at", "opportunity_id")).alias("_owner")
    )
    bk = bookings.join(b, CONTACT).where(F.col("created_at") <= F.col("first_purchase_at"))
    host = bk.groupBy(*CONTACT).agg(
        F.min_by("host_user_uri", F.struct("created_at", "invitee_id")).alias("_host"), F.count(F.lit(1)).alias("bookings_before")
    )
    forms = submissions.join(b, CONTACT).where(F.col("submitted_at") <= F.col("first_purchase_at")).groupBy(*CONTACT).agg(
        F.count(F.lit(1)).alias("forms_before")
    )
    out = buyers.join(top, CONTACT, "left").join(credit, CONTACT, "left").join(owners, CONTACT, "left").join(host, CONTACT, "left").join(forms, CONTACT, "left")
    path = F.concat_ws(
        " > ",
        F.when(F.col("forms_before") > 0, F.lit("form")),
        F.when(F.col("touches_before") > 0, F.lit("outreach")),
        F.when(F.col("bookings_before") > 0, F.lit("booking")),
        F.lit("purchase"),
    )
    source = (
        F.when(F.col("_conn").isNotNull(), "connected_call").when(F.col("_first").isNotNull(), "first_touch")
        .when(F.col("_owner").isNotNull(), "opportunity_owner").when(F.col("_host").isNotNull(), "booking_host").otherwise("unassigned")
    )
    return out.select(
        *CONTACT, "first_purchase_at", "payments", "net_revenue", plan.alias("plan_status"), "top_product",
        path.alias("pre_purchase_path"),
        F.coalesce("_conn", "_first", "_owner", "_host").alias("credited_rep"), source.alias("credit_source"),
    )


def funnel_conversion(
    contacts: DataFrame, touches: DataFrame, bookings: DataFrame, opportunities: DataFrame, as_of: Column
) -> DataFrame:
    """Weekly lead, contacted, booked, showed and won counts per campaign, each stage in its own week."""
    camp = contacts.select(*CONTACT, F.coalesce(C.clean_utm("utm_campaign"), F.lit("Unknown")).alias("campaign"), "date_added")
    b = bookings.withColumn("bucket", attendance_bucket(as_of))
    events = (
        camp.select(*CONTACT, F.lit("lead").alias("stage"), F.col("date_added").alias("ts"))
        .unionByName(touches.groupBy(*CONTACT).agg(F.min("touch_at").alias("ts")).withColumn("stage", F.lit("contacted")))
        .unionByName(b.groupBy(*CONTACT).agg(F.min("created_at").alias("ts")).withColumn("stage", F.lit("booked")))
        .unionByName(b.where(F.col("bucket") == "showed").groupBy(*CONTACT).agg(F.min("start_time").alias("ts")).withColumn("stage", F.lit("showed")))
        .unionByName(
            opportunities.where(F.col("status") == "won").groupBy(*CONTACT).agg(
                F.min(F.coalesce("last_status_change_at", "updated_at")).alias("ts")
            ).withColumn("stage", F.lit("won"))
        )
    ).where(F.col("ts").isNotNull())
    e = events.join(camp.select(*CONTACT, "campaign"), CONTACT, "left").withColumn(
        "campaign", F.coalesce("campaign", F.lit("Unknown"))
    )
    g = e.groupBy(week_start("ts").alias("week"), "campaign").agg(
        *[F.count_if(F.col("stage") == s).alias(s + ("s" if s == "lead" else "")) for s in ("lead", "contacted", "booked", "showed", "won")]
    )
    return g.withColumn("contact_rate", F.try_divide(F.col("contacted"), F.col("leads")).cast("double")).withColumn(
        "book_rate", F.try_divide(F.col("booked"), F.col("leads")).cast("double")
    ).withColumn("show_rate", F.try_divide(F.col("showed"), F.col("booked")).cast("double")).withColumn(
        "win_rate", F.try_divide(F.col("won"), F.col("showed")).cast("double")
    )


def appointment_funnel(bookings: DataFrame, contacts: DataFrame, as_of: Column) -> DataFrame:
    """Weekly cancellations by party, shows and no-shows per setter and campaign, with rates."""
    camp = contacts.select(*CONTACT, C.clean_utm("utm_campaign").alias("_ccamp"))
    b = bookings.join(camp, CONTACT, "left").where(F.col("start_time").isNotNull()).withColumn("bucket", attendance_bucket(as_of))
    campaign = F.coalesce(C.clean_utm("utm_campaign"), F.col("_ccamp"), F.lit("Unknown"))
    g = b.groupBy(
        week_start("start_time").alias("week"), F.coalesce(scheduling_setter(F.col("scheduling_url")), F.lit("unknown")).alias("setter"),
        campaign.alias("campaign"),
    ).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if((F.col("bucket") == "canceled") & (F.col("canceler_type") == "host")).alias("canceled_by_host"),
        F.count_if((F.col("bucket") == "canceled") & (F.coalesce(F.col("canceler_type"), F.lit("invitee")) != "host")).alias("canceled_by_invitee"),
        F.count_if(F.col("bucket") == "rescheduled").alias("rescheduled"),
        F.count_if(F.col("bucket") == "showed").alias("showed"),
        F.count_if(F.col("bucket") == "no_show").alias("no_show"),
    )
    return g.withColumn("cancel_rate", F.try_divide(F.col("canceled_by_host") + F.col("canceled_by_invitee"), F.col("appointments")).cast("double")).withColumn(
        "show_rate", F.try_divide(F.col("showed"), F.col("showed") + F.col("no_show")).cast("double")
    )


def unbooked_lead_quality(submissions: DataFrame, bookings: DataFrame, touches: DataFrame) -> DataFrame:
    """Booking rates at 7 and 14 days and ever for leads not booked at form time, by cohort week, campaign, magnet."""
    s = submissions.where(F.col("contact_id").isNotNull() & F.col("submitted_at").isNotNull())
    first = s.groupBy(*CONTACT).agg(
        F.min_by(F.struct("submitted_at", "form_name", "utm_campaign"), F.struct("submitted_at", "submission_id")).alias("f")
    ).select(*CONTACT, "f.submitted_at", "f.form_name", "f.utm_campaign")
    bk = bookings.select(*CONTACT, F.col("created_at").alias("booked_at"), "invitee_id").where(F.col("booked_at").isNotNull())
    before = asof_join(first, bk, CONTACT, "submitted_at", "booked_at", [], "backward", [F.col("invitee_id")], "pb_")
    leads = before.where(F.col("pb_ts").isNull()).drop("pb_ts")
    after = asof_join(leads, bk, CONTACT, "submitted_at", "booked_at", [], "forward", [F.col("invitee_id")], "nb_")
    t = touches.select(*CONTACT, "touch_at", "touch_id")
    worked = asof_join(after, t, CONTACT, "submitted_at", "touch_at", [], "forward", [F.col("touch_id")], "tt_")
    days = F.timestamp_diff("SECOND", F.col("submitted_at"), F.col("nb_ts")) / 86400.0
    g = worked.withColumn("_days", days).groupBy(
        week_start("submitted_at").alias("cohort_week"),
        F.coalesce(C.clean_utm("utm_campaign"), F.lit("Unknown")).alias("campaign"),
        F.coalesce("form_name", F.lit("unknown")).alias("magnet"),
    ).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("_days") <= 7).alias("booked_7d"),
        F.count_if(F.col("_days") <= 14).alias("booked_14d"),
        F.count("nb_ts").alias("booked_ever"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _days)").alias("median_days_to_book"),
        F.count_if(F.col("tt_ts").isNull()).alias("never_touched"),
    )
    for col in ("booked_7d", "booked_14d", "booked_ever", "never_touched"):
        g = g.withColumn(f"{col}_rate", F.try_divide(F.col(col), F.col("leads")).cast("double"))
    return g


def rep_scorecard(speed: DataFrame, setters: DataFrame, meetings: DataFrame, rule_labels: DataFrame, opportunities: DataFrame, users: DataFrame) -> DataFrame:
    """Weekly setter and closer metrics side by side, with the role inferred per week.

    Rates are ratios of sums over the week, never averages of rates. Meetings name reps by email, the CRM by user
    id; emails of known users count for their user id.
    """
    ids = users.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("_email")).agg(F.min("user_id").alias("_user_id"))

    def by_user(rows: DataFrame, column: str) -> DataFrame:
        named = rows.join(ids, F.col(column) == F.col("_email"), "left")
        return named.withColumn(column, F.coalesce("_user_id", column)).drop("_email", "_user_id")

    s = by_user(speed.join(setters, ["trigger_type", "trigger_id"]).where(F.col("setter_key").isNotNull()), "setter_key")
    setter_side = s.groupBy(week_start("trigger_at").alias("week"), F.col("setter_key").alias("rep_key")).agg(
        F.count(F.lit(1)).alias("triggers_touched"),
        F.count_if("within_sla").alias("within_sla"),
        F.count_if(F.col("trigger_type") == "booking").alias("bookings_touched"),
    )
    m = meetings.select("meeting_id", F.lower("recorder_email").alias("rep_key"), "started_at").join(
        rule_labels.where(F.col("label") == "sales").select("meeting_id"), "meeting_id", "left_semi"
    )
    calls = by_user(m, "rep_key").groupBy(week_start("started_at").alias("week"), "rep_key").agg(F.count(F.lit(1)).alias("sales_calls"))
    wins = opportunities.where((F.col("status") == "won") & F.col("owner_id").isNotNull()).groupBy(
        week_start(F.coalesce("last_status_change_at", "updated_at")).alias("week"), F.col("owner_id").alias("rep_key")
    ).agg(F.count(F.lit(1)).alias("wins"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("won_value"))
    j = setter_side.join(calls, ["week", "rep_key"], "full").join(wins, ["week", "rep_key"], "full").where(F.col("week").isNotNull())
    j = j.fillna(0, subset=["triggers_touched", "within_sla", "bookings_touched", "sales_calls", "wins", "won_value"])
    role = F.when(F.col("triggers_touched") >= F.col("sales_calls") + F.col("wins"), "setter").otherwise("closer")
    return j.select(
        "week", "rep_key", role.alias("role"), "triggers_touched", "within_sla",
        F.try_divide(F.col("within_sla"), F.col("triggers_touched")).cast("double").alias("sla_share"),
        "bookings_touched", "sales_calls", "wins", "won_value",
        F.try_divide(F.col("wins"), F.col("sales_calls")).cast("double").alias("close_rate"),
    )


# Text and email statuses that show a message reached the lead.
DELIVERED_STATUSES = ("delivered", "sent", "completed", "read")


def follow_up_steps(triggers: DataFrame, touches: DataFrame) -> DataFrame:
    """Per trigger: first attempt, first connection, first human response and first automated touch."""
    t = touches.withColumn("automated", F.coalesce(F.lower(C.strip_all("source")) == "workflow", F.lit(False)))
    human_response = ~F.col("automated") & (F.col("connected") | ((F.col("channel") != "call") & F.col("status").isin(*DELIVERED_STATUSES)))
    kinds = {
        "attempt": (F.lit(True), ["channel", "user_id"]),
        "connection": (F.col("connected"), ["user_id"]),
        "human": (human_response, []),
        "automated": (F.col("automated"), []),
    }
    out = asof_join_each(triggers, t, CONTACT, "trigger_at", "touch_at", {f"{n}_": k for n, k in kinds.items()}, "forward",
                         [F.col("channel_rank"), F.col("touch_id")])
    mins = {n: F.timestamp_diff("SECOND", F.col("trigger_at"), F.col(f"{n}_ts")) / 60.0 for n in kinds}
    return out.select(
        "trigger_type", "trigger_id", *CONTACT, "trigger_at",
        F.col("attempt_ts").alias("first_attempt_at"), F.col("attempt_channel").alias("first_attempt_channel"),
        F.col("attempt_user_id").alias("first_attempt_user_id"), mins["attempt"].alias("minutes_to_attempt"),
        F.col("connection_ts").alias("first_connection_at"), F.col("connection_user_id").alias("first_connection_user_id"),
        mins["connection"].alias("minutes_to_connection"),
        F.col("human_ts").alias("first_human_response_at"), mins["human"].alias("minutes_to_human_response"),
        F.col("automated_ts").alias("first_automated_at"),
        F.col("attempt_ts").isNotNull().alias("attempted"), F.col("connection_ts").isNotNull().alias("connected"),
        F.col("human_ts").isNotNull().alias("human_responded"), F.col("automated_ts").isNotNull().alias("automated"),
    )


def follow_up_quality(steps: DataFrame) -> DataFrame:
    """Every trigger's follow-up steps beside the number of triggers of its type and the share that reached each step."""
    reached = ["attempted", "connected", "human_responded", "automated"]
    rates = steps.groupBy("trigger_type").agg(
        F.count(F.lit(1)).alias("type_triggers"),
        *[F.count_if(c).alias(f"type_{c}") for c in reached],
        *[F.avg(F.col(c).cast("int")).alias(f"type_{c}_rate") for c in reached],
    )
    return steps.join(rates, "trigger_type").select(*steps.columns, *rates.columns[1:])
