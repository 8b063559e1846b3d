"""Closer and buyer scorecards, summaries and coverage reports.

Like the dashboard cuts, each reduces facts with grouped aggregates that combine
partially before the shuffle. Wins are credited to a closer with an as-of join
(the last sales call of the contact at or before the win), never by pairing every
call with every win of a contact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions.times import month_start, week_start
from leadspark.operators.asof import asof_join
from leadspark.operators.shares import breakdown, share_of_total

CONTACT = ["location_id", "contact_id"]
SLA_SECONDS = 45 * 60
# Buyer plan statuses that mean a plan rather than one or several one-off purchases.
PLAN_STATUSES = ("auto_renew", "payment_plan", "plan_named")


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def closer_close_rate(sales_calls: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per week and closer: sales calls, wins credited to the closer, and the close rate.

    A won opportunity is credited to the closer of the contact's last sales call at
    or before the win (status change time, else last update) and counted in the
    win's week; a win with no such call is credited to ``no_recorded_call``.
    """
    calls = sales_calls.select(*CONTACT, "meeting_id", "started_at", "closer_email")
    per_call = calls.groupBy(
        week_start("started_at").alias("week"), F.coalesce(F.col("closer_email"), F.lit("unknown")).alias("closer_email")
    ).agg(
        F.count_distinct("meeting_id").alias("sales_calls")
    )
    won = opportunities.where((F.col("status") == "won") & F.col("contact_id").isNotNull()).select(
        *CONTACT, "opportunity_id", F.coalesce("last_status_change_at", "updated_at").alias("won_at")
    ).where(F.col("won_at").isNotNull())
    credited = asof_join(
        won, calls, CONTACT, "won_at", "started_at", ["closer_email", "meeting_id"], "backward", [F.col("meeting_id")], "c_"
    )
    closer = F.when(F.col("c_ts").isNull(), F.lit("no_recorded_call")).otherwise(
        F.coalesce(F.col("c_closer_email"), F.lit("unknown"))
    )
    wins = credited.groupBy(week_start("won_at").alias("week"), closer.alias("closer_email")).agg(
        F.count(F.lit(1)).alias("wins")
    )
    out = per_call.join(wins, ["week", "closer_email"], "full").fillna(0, subset=["sales_calls", "wins"])
    return out.select("week", "closer_email", "sales_calls", "wins", _rate(F.col("wins"), F.col("sales_calls")).alias("close_rate"))


def closer_revenue(deals: DataFrame) -> DataFrame:
    """Per payment month, closer and offer: close and total revenue, clients and mean close payment."""
    d = deals.where(F.col("payment_id").isNotNull())
    close = F.col("is_close_payment")
    return d.groupBy(
        month_start("paid_at").alias("month"), F.coalesce(F.col("closer_email"), F.lit("unknown")).alias("closer_email"), "offer"
    ).agg(
        F.sum(F.when(close, F.col("net_amount"))).alias("close_revenue"),
        F.sum("net_amount").alias("total_revenue"),
        F.count_distinct("contact_id").alias("clients"),
        F.avg(F.when(close, F.col("net_amount"))).alias("mean_close_payment"),
    )


def buyer_summary(buyers: DataFrame) -> DataFrame:
    """One row: buyers, repeat buyers and rate, revenue per buyer, lead-magnet, booking and attribution coverage."""
    n = F.count(F.lit(1))
    return buyers.agg(
        n.alias("buyers"),
        F.count_if(F.col("payments") > 1).alias("repeat_buyers"),
        _rate(F.count_if(F.col("payments") > 1), n).alias("repeat_rate"),
        F.sum("net_total").alias("net_revenue"),
        F.try_divide(F.sum("net_total"), n).alias("revenue_per_buyer"),
        _rate(F.count("first_magnet"), n).alias("magnet_coverage"),
        _rate(F.count_if(F.col("bookings_before") > 0), n).alias("booking_coverage"),
        _rate(F.count_if(F.col("is_attributed")), n).alias("attributed_share"),
    )


def revenue_summary(payments: DataFrame, transactions: DataFrame, refunds: DataFrame, funnel: DataFrame) -> DataFrame:
    """One row: gross, net and refunded money, unreleased checkout payouts, plan share and unassigned share of buyers.

    Four one-row aggregates side by side; each input is reduced before they meet.
    """
    paid = payments.where(F.col("is_paid")).agg(
        F.sum("gross_amount").alias("gross_revenue"), F.sum("net_amount").alias("net_revenue"),
        F.count(F.lit(1)).alias("payments"),
    )
    unreleased = transactions.agg(
        F.sum(F.when(~F.coalesce(F.col("fund_released"), F.lit(False)), F.col("net_amount"))).alias("unreleased_payouts")
    )
    refunded = refunds.agg(F.sum("refund_amount").alias("refunded_amount"), F.count(F.lit(1)).alias("refunds"))
    n = F.count(F.lit(1))
    buyers = funnel.agg(
        n.alias("buyers"),
        _rate(F.count_if(F.col("plan_status").isin(*PLAN_STATUSES)), n).alias("plan_share"),
        _rate(F.count_if(F.col("credit_source") == "unassigned"), n).alias("unassigned_share"),
    )
    k = F.lit(0).alias("_k")
    parts = [df.select(k, "*") for df in (paid, unreleased, refunded, buyers)]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_k")
    return out.drop("_k")


def work_by_rep(rollup: DataFrame, reps: DataFrame, k: int = 20) -> DataFrame:
    """Who made the first attempt and who first connected: counts, shares and mean minutes per rep, top ``k`` by attempts."""
    attempts = share_of_total(
        rollup.where(F.col("first_attempt_at").isNotNull()).withColumn("rep_key", F.coalesce("first_attempt_user_id", F.lit("unknown"))),
        ["rep_key"], name="first_attempts", share="attempt_share",
        extra=[F.avg("minutes_to_attempt").alias("mean_minutes_to_attempt")],
    )
    connections = share_of_total(
        rollup.where(F.col("first_connection_at").isNotNull()).withColumn("rep_key", F.coalesce("first_connection_user_id", F.lit("unknown"))),
        ["rep_key"], name="first_connections", share="connection_share",
        extra=[F.avg("minutes_to_connection").alias("mean_minutes_to_connection")],
    )
    j = attempts.join(connections, "rep_key", "full").fillna(0, subset=["first_attempts", "first_connections"])
    top = j.orderBy(F.col("first_attempts").desc(), F.col("first_connections").desc(), "rep_key").limit(k)
    names = reps.select(F.col("rep_key"), F.col("name").alias("rep_name"))
    return top.join(names, "rep_key", "left").select(
        "rep_key", F.coalesce("rep_name", F.lit("unresolved")).alias("rep_name"), "first_attempts", "attempt_share",
        "mean_minutes_to_attempt", "first_connections", "connection_share", "mean_minutes_to_connection",
    )


def weekly_trend(speed: DataFrame, as_of: Column, weeks: int = 12) -> DataFrame:
    """Six headline speed metrics for each of the last ``weeks`` completed weeks, with the change from the week before.

    The week holding ``as_of`` is left out. The change window runs over at most
    ``weeks`` aggregated rows.
    """
    current = week_start(as_of)
    first = F.date_sub(current, 7 * weeks)
    s = F.col("seconds_to_touch")
    n = F.count(F.lit(1))
    t = speed.withColumn("week", week_start("trigger_at")).where((F.col("week") >= first) & (F.col("week") < current))
    agg = t.groupBy("week").agg(
        n.alias("triggers"),
        F.count_if(F.col("trigger_type") == "booking").alias("bookings"),
        _rate(F.count(s), n).alias("touch_rate"),
        _rate(F.count_if(s <= 300), n).alias("within_5m_rate"),
        _rate(F.count_if(s <= SLA_SECONDS), n).alias("within_sla_rate"),
        F.percentile_approx(s / 60.0, 0.5, 10000).alias("median_minutes"),
    )
    w = Window.orderBy("week")
    metrics = ["triggers", "bookings", "touch_rate", "within_5m_rate", "within_sla_rate", "median_minutes"]
    return agg.select("*", *[(F.col(m) - F.lag(m).over(w)).alias(f"{m}_change") for m in metrics])


def calendar_days(dates: DataFrame) -> DataFrame:
    """One row per calendar day between the first and last date of ``dates.day``, with date parts and period starts."""
    span = dates.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    d = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    weekday = (F.dayofweek("day") + 5) % 7 + 1
    return d.select(
        "day",
        F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"), weekday.cast("int").alias("weekday"),
        F.date_format("day", "EEEE").alias("weekday_name"), F.date_format("day", "MMMM").alias("month_name"),
        F.date_sub("day", weekday - 1).alias("week_start"), F.trunc("day", "month").alias("month_start"),
        F.trunc("day", "quarter").alias("quarter_start"), F.trunc("day", "year").alias("year_start"),
        (weekday <= 5).alias("is_weekday"),
    )


def rep_identity_coverage(speed: DataFrame, setters: DataFrame, users: DataFrame) -> DataFrame:
    """Per day and scope (each trigger type, and ``all``): touched triggers and the share credited to a resolved rep.

    A rep is resolved if the CRM's users hold the id or email credited; automation is nobody.
    """
    known = users.select(F.explode(F.array_compact(F.array("user_id", "email"))).alias("setter_key")).distinct().withColumn("_known", F.lit(True))
    j = speed.where(F.col("touch_id").isNotNull()).join(setters, ["trigger_type", "trigger_id"], "left").join(known, "setter_key", "left")
    resolved = F.col("_known") & ~F.col("setter_source").isin("unknown", "automation")
    per_type = j.groupBy(F.col("trigger_at").cast("date").alias("day"), F.col("trigger_type").alias("scope")).agg(
        F.count(F.lit(1)).alias("touched"), F.count_if(resolved).alias("resolved")
    )
    overall = per_type.groupBy("day").agg(F.sum("touched").alias("touched"), F.sum("resolved").alias("resolved")).select(
        "day", F.lit("all").alias("scope"), "touched", "resolved"
    )
    out = per_type.unionByName(overall)
    return out.select("day", "scope", "touched", "resolved", _rate(F.col("resolved"), F.col("touched")).alias("resolved_share"))


def meeting_match_diagnostics(matches: DataFrame, recorders: DataFrame) -> DataFrame:
    """Why meeting participants matched a contact or not, with each reason's share of participants.

    Participants sharing the recorder's email domain are internal and not expected
    to match.
    """
    rec = recorders.select("meeting_id", F.lower(F.substring_index("recorder_email", "@", -1)).alias("_rec_domain"))
    email = F.lower(F.col("participant_email"))
    domain = F.substring_index(email, "@", -1)
    j = matches.join(rec, "meeting_id", "left")
    reason = (
        F.when(F.col("contact_id").isNotNull() & (F.col("candidate_count") > 1), "matched_ambiguous")
        .when(F.col("contact_id").isNotNull(), F.concat(F.lit("matched_"), F.col("match_method")))
        .when(email.isNull() | (F.trim(email) == ""), "no_email")
        .when(domain == F.col("_rec_domain"), "internal_participant")
        .otherwise("not_in_crm")
    )
    return share_of_total(j.withColumn("reason", reason), ["reason"], name="participants")


def _meeting_outcome_rows(resolution: DataFrame, features: DataFrame, links: DataFrame, opportunities: DataFrame) -> DataFrame:
    """One row per meeting: final label, counts from the recording, and the latest opportunity of its best-matched contact."""
    best = links.groupBy("meeting_id").agg(
        F.max_by(F.struct(*CONTACT), F.struct("match_score", "contact_id", "location_id")).alias("c")
    ).select("meeting_id", F.col("c.location_id").alias("location_id"), F.col("c.contact_id").alias("contact_id"))
    o = opportunities.where(F.col("contact_id").isNotNull()).groupBy(*CONTACT).agg(
        F.max_by(F.struct("stage_name", "status"), F.struct("updated_at", "created_at", "opportunity_id")).alias("o")
    ).select(*CONTACT, F.col("o.stage_name").alias("stage_name"), F.col("o.status").alias("status"))
    f = features.select(
        "meeting_id", "started_at", F.lower("recorder_email").alias("closer_email"), "action_item_count", "question_count",
        "stage_moved_48h",
    )
    return (
        resolution.select("meeting_id", "final_label", "decided_by")
        .join(f, "meeting_id")
        .join(best, "meeting_id", "left")
        .join(o, CONTACT, "left")
        .withColumn("week", week_start("started_at"))
    )


def meeting_outcomes(resolution: DataFrame, features: DataFrame, links: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per week, final label and the linked contact's latest stage and status: meetings by how the label was decided,
    mean action items, progression within 48 hours and win rate."""
    r = _meeting_outcome_rows(resolution, features, links, opportunities)
    n = F.count(F.lit(1))
    by = [F.count_if(F.col("decided_by") == d).alias(f"decided_by_{d}") for d in ("booking_anchor", "contact_anchor", "progression", "internal", "manual", "model", "review")]
    return r.groupBy(
        "week", "final_label", F.coalesce("stage_name", F.lit("no_opportunity")).alias("stage_name"),
        F.coalesce("status", F.lit("no_opportunity")).alias("status"),
    ).agg(
        n.alias("meetings"), *by,
        F.avg("action_item_count").alias("mean_action_items"),
        _rate(F.count_if(F.col("stage_moved_48h") == 1), n).alias("progression_rate"),
        _rate(F.count_if(F.col("status") == "won"), n).alias("win_rate"),
    )


def closer_effectiveness(resolution: DataFrame, features: DataFrame, links: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per week and closer, over meetings labelled sales: questions and action items per call, linked share and win rates."""
    r = _meeting_outcome_rows(resolution, features, links, opportunities).where(F.col("final_label") == "sales")
    n = F.count(F.lit(1))
    linked = F.col("contact_id").isNotNull()
    return r.groupBy("week", F.coalesce("closer_email", F.lit("unknown")).alias("closer_email")).agg(
        n.alias("sales_calls"),
        F.try_divide(F.sum("question_count").cast("double"), n.cast("double")).alias("questions_per_call"),
        F.try_divide(F.sum("action_item_count").cast("double"), n.cast("double")).alias("actions_per_call"),
        _rate(F.count_if(linked), n).alias("linked_share"),
        _rate(F.count_if(F.col("status") == "won"), F.count_if(linked)).alias("linked_win_rate"),
        _rate(F.count_if(F.col("stage_moved_48h") == 1), n).alias("progression_rate"),
    )


def revenue_breakdown(funnel: DataFrame, k: int = 12) -> DataFrame:
    """Buyers, payments and net revenue cut by plan status, top product, pre-purchase path, credited rep and credit source; top ``k`` per cut by revenue."""
    cuts = {
        "plan_status": F.col("plan_status"), "top_product": F.col("top_product"), "pre_purchase_path": F.col("pre_purchase_path"),
        "credited_rep": F.col("credited_rep"), "credit_source": F.col("credit_source"),
    }
    measures = [F.count(F.lit(1)).alias("buyers"), F.sum("payments").alias("payments"), F.sum("net_revenue").alias("net_revenue")]
    return breakdown(funnel, cuts, measures, [F.col("net_revenue").desc_nulls_last(), F.col("buyers").desc()], k)


def magnets_before_purchase(buyers: DataFrame, opportunities: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Buyers with the offer type of their latest lead magnet before the first purchase and the whole days between the two."""
    types = taxonomy.where("is_lead_magnet").select("pipeline_id", F.col("lead_magnet_offer_type").alias("offer_type"))
    magnets = opportunities.select(*CONTACT, "opportunity_id", "pipeline_id", F.col("created_at").alias("magnet_at")).join(types, "pipeline_id")
    before = magnets.join(buyers.select(*CONTACT, "first_purchase_at"), CONTACT).where("magnet_at <= first_purchase_at")
    days = F.datediff("first_purchase_at", "magnet_at")
    latest = before.groupBy(*CONTACT).agg(F.max_by(F.struct("offer_type", days.alias("days")), F.struct("magnet_at", "opportunity_id")).alias("m"))
    return buyers.join(latest.select(*CONTACT, F.col("m.offer_type").alias("offer_type"), F.col("m.days").alias("days_to_purchase")), CONTACT, "left")


def buyer_breakdown(buyers: DataFrame, k: int = 12) -> DataFrame:
    """``magnets_before_purchase`` cut by attribution flag, offer type, first lead magnet and latest magnet before purchase.

    Each cut keeps its top ``k`` by revenue. Days to purchase are whole, so their exact median takes little memory.
    """
    cuts = {
        "offer_type": F.col("offer_type"),
        "attributed": F.col("is_attributed"), "first_magnet": F.col("first_magnet"),
        "latest_magnet_before": F.col("latest_magnet_before"),
    }
    measures = [
        F.count(F.lit(1)).alias("buyers"), F.sum("net_total").alias("net_revenue"),
        F.try_divide(F.sum("net_total"), F.count(F.lit(1))).alias("revenue_per_buyer"),
        _rate(F.count_if(F.col("bookings_before") > 0), F.count(F.lit(1))).alias("booking_coverage"),
        F.percentile("days_to_purchase", F.lit(0.5)).alias("median_days_to_purchase"),
    ]
    return breakdown(buyers, cuts, measures, [F.col("net_revenue").desc_nulls_last(), F.col("buyers").desc()], k)


def magnet_activity(magnets: DataFrame, opportunities: DataFrame, k: int = 12) -> DataFrame:
    """Lead-magnet windows, touches, bookings and window revenue cut by offer type, category and pipeline; top ``k`` per cut by revenue."""
    magnets = magnets.join(opportunities.select("location_id", "opportunity_id", "pipeline_name"), ["location_id", "opportunity_id"], "left")
    cuts = {"offer_type": F.col("lead_magnet_offer_type"), "category": F.col("lead_magnet_category"), "pipeline": F.col("pipeline_name")}
    measures = [
        F.count(F.lit(1)).alias("opportunities"), F.sum("touches").alias("touches"), F.sum("bookings").alias("bookings"),
        F.sum("net_revenue").alias("net_revenue"),
    ]
    return breakdown(magnets, cuts, measures, [F.col("net_revenue").desc_nulls_last(), F.col("opportunities").desc()], k)
