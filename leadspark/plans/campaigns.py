"""Campaign classes of contacts, the lead sources they came from, and what campaigns and follow-up bring in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.functions.times import month_start, parse_event_time, week_start
from leadspark.operators.ranking import latest_by_key
from leadspark.plans.crm import CONTACT_SCHEMA

CONTACT = ["location_id", "contact_id"]
MONEY = "decimal(18,2)"
UNKNOWN_SOURCE = "__unknown__"


def _texts(campaign: Column, utm_source: Column, source: Column) -> Column:
    """The texts that rules look at, lower-cased without outer white space; missing ones are empty."""
    names = {"campaign": campaign, "utm_source": utm_source, "source": source}
    return F.struct(*(F.coalesce(C.lower_trim(value), F.lit("")).alias(name) for name, value in names.items()))


def classes_of_texts(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """``texts, campaign_class`` of each distinct ``texts`` struct: the matching rule with the lowest order wins.

    Rules meet each distinct text once: exact rules by an equi-join, patterns within what they look at.
    """
    t = F.col("texts")
    every = F.concat_ws(" ", t.campaign, t.utm_source, t.source)
    seen = F.create_map(F.lit("campaign"), t.campaign, F.lit("utm_source"), t.utm_source, F.lit("source"), t.source, F.lit("any"), every)
    looked = texts.select("texts").distinct().select("texts", F.explode(seen).alias("match_on", "text"))
    values = looked.select("match_on", "text").distinct()
    rules = rules.select("match_on", "pattern", "is_regex", F.struct("rule_order", "campaign_class").alias("rule"))
    exact = rules.where(~F.col("is_regex")).select("match_on", F.col("pattern").alias("text"), "rule")
    hits = values.join(exact, ["match_on", "text"])
    patterns = rules.where("is_regex").select(F.col("match_on").alias("_on"), "pattern", "rule")
    found = values.join(patterns, (F.col("match_on") == F.col("_on")) & F.rlike("text", "pattern")).select("match_on", "text", "rule")
    best = hits.unionByName(found).groupBy("match_on", "text").agg(F.min("rule").alias("rule"))
    first = looked.join(best, ["match_on", "text"], "left").groupBy("texts").agg(F.min("rule").alias("rule"))
    return first.select("texts", F.when(_empty(t), "Unknown").otherwise(F.coalesce("rule.campaign_class", F.lit("Other"))).alias("campaign_class"))


def _empty(texts: Column) -> Column:
    return (texts.campaign == "") & (texts.utm_source == "") & (texts.source == "")


def first_versions(crm_raw: DataFrame) -> DataFrame:
    """Texts of each contact's first version: earliest added, then earliest landed, then smallest payload."""
    rows = crm_raw.where(F.col("entity_type") == "contact").withColumn("p", F.from_json("payload_json", CONTACT_SCHEMA))
    j = F.col("p")
    added = F.coalesce(parse_event_time(F.coalesce(j.dateAdded, j.date_added)), "event_ts", "updated_at_ts", "ingested_at")
    texts = _texts(F.coalesce(j.utmCampaign, j.utm_campaign), F.coalesce(j.utmSource, j.utm_source), j.source)
    first = F.min(F.struct(added.alias("added"), "ingested_at", "payload_json", texts.alias("texts")))
    return rows.groupBy("location_id", F.col("entity_id").alias("contact_id")).agg(first.alias("v")).select(*CONTACT, F.col("v.texts").alias("first_texts"))


def campaign_classes(contacts: DataFrame, crm_raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Campaign class of every contact, now and at first touch, and why attribution is missing."""
    now = contacts.select(*CONTACT, "email_norm", _texts(F.col("utm_campaign"), F.col("utm_source"), F.col("lead_source")).alias("texts"))
    both = now.join(first_versions(crm_raw), CONTACT, "left")
    classes = classes_of_texts(both.select("texts").union(both.select("first_texts")).where("texts is not null"), rules)
    first = classes.select(F.col("texts").alias("first_texts"), F.col("campaign_class").alias("first_touch_class"))
    reason = F.when(F.col("email_norm").isNull(), "no_email_on_contact").when(_empty(F.col("texts")), "no_campaign_or_source").otherwise("attribution_present")
    return both.join(classes, "texts", "left").join(first, "first_texts", "left").select(
        *CONTACT, "campaign_class", "first_touch_class", reason.alias("attribution_gap_reason"))


def lead_source_catalog(contacts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every lead source as written on contacts, described by the exact source rule of that name (case ignored)."""
    unknown = contacts.sparkSession.range(1).select(F.lit(UNKNOWN_SOURCE).alias("lead_source"))
    sources = contacts.select(F.coalesce("lead_source", F.lit(UNKNOWN_SOURCE)).alias("lead_source")).union(unknown).distinct()
    named = rules.where((F.col("match_on") == "source") & ~F.col("is_regex")).groupBy(F.lower("pattern").alias("_name")).agg(
        F.max(F.struct("source_description", "is_paid")).alias("rule"))
    is_unknown = F.col("lead_source") == UNKNOWN_SOURCE
    paid = F.when(~is_unknown, F.col("rule.is_paid"))
    return sources.join(named, F.lower("lead_source") == F.col("_name"), "left").select(
        "lead_source", F.when(is_unknown, "No lead-source attribution captured").otherwise(F.col("rule.source_description")).alias("source_description"),
        paid.alias("is_paid"), (~paid).alias("is_organic"))


def unbooked_conversion(submissions: DataFrame, bookings: DataFrame, calls: DataFrame, messages: DataFrame, classes: DataFrame) -> DataFrame:
    """Per touch week, setter and campaign class: leads that filled a form without booking, how they were worked and who booked.

    ``bookings`` are invitees with their contact and ``created_at``; a contact's earliest one counts.
    """
    asked = submissions.where("contact_id is not null").groupBy(*CONTACT).agg(F.min("submitted_at").alias("asked_at")).where("asked_at is not null")
    booked = bookings.where("contact_id is not null").groupBy(*CONTACT).agg(F.min("created_at").alias("booked_at"))
    leads = asked.join(booked, CONTACT, "left").where("booked_at is null or booked_at > asked_at")
    leads = leads.join(classes.select(*CONTACT, "campaign_class"), CONTACT)
    texts = messages.where(F.col("direction").contains("out") & (F.col("message_type") == "sms") & F.col("sent_at").isNotNull())
    touches = calls.select(*CONTACT, "user_id", F.col("called_at").alias("at"), F.lit(1).alias("dial"), F.lit(0).alias("text")).unionByName(
        texts.select(*CONTACT, "user_id", F.col("sent_at").alias("at"), F.lit(0).alias("dial"), F.lit(1).alias("text")))
    worked = touches.join(leads, CONTACT).where("at >= asked_at").groupBy(
        week_start("at").alias("report_week"), F.coalesce(F.when(C.strip_all("user_id") != "", F.col("user_id")), F.lit("unknown")).alias("setter_id"),
        "campaign_class", *CONTACT, "booked_at",
    ).agg(F.min("at").alias("first_at"), F.sum("dial").alias("dials"), F.sum("text").alias("texts"))
    within = lambda days: F.count_if((F.col("booked_at") >= F.col("first_at")) & (F.col("booked_at") <= F.col("first_at") + F.make_dt_interval(F.lit(days))))
    out = worked.groupBy("report_week", "setter_id", "campaign_class").agg(
        F.count(F.lit(1)).alias("leads_worked"), F.sum("dials").alias("dials"), F.sum("texts").alias("texts"),
        F.count_if(F.col("dials") > 0).alias("contacts_called"), F.count_if(F.col("texts") > 0).alias("contacts_texted"),
        F.count("booked_at").alias("eventually_booked"), within(7).alias("booked_within_7d"), within(14).alias("booked_within_14d"))
    rate = lambda c: F.round(F.col(c).cast("decimal(20,0)") / F.col("leads_worked").cast("decimal(18,0)"), 4).cast("double")
    return out.withColumns({"conversion_rate_all_time": rate("eventually_booked"), "conversion_rate_14d": rate("booked_within_14d")})


def ad_spend_return(ad_spend: DataFrame, contacts: DataFrame, matches: DataFrame, invitees: DataFrame, payments: DataFrame,
                    revenue: DataFrame, as_of: Column) -> DataFrame:
    """Monthly spend per UTM source and campaign beside that month's leads, their attended appointments and revenue."""
    tag = lambda c: F.coalesce(C.lower_trim(c), F.lit("(none)")).alias(c)
    key = ["month", "utm_source", "utm_campaign"]
    days = latest_by_key(ad_spend.select("report_date", "platform", "ad_campaign_id", "ingested_at", "spend_minor", "utm_campaign", "utm_source"),
                         ["report_date", "platform", "ad_campaign_id"], ["ingested_at", "spend_minor", "utm_campaign", "utm_source"])
    spend = days.groupBy(month_start("report_date").alias("month"), tag("utm_source"), tag("utm_campaign")).agg(
        (F.sum("spend_minor").cast("decimal(20,0)") / 100).cast(MONEY).alias("spend"))
    held = invitees.where((F.col("invitee_status") == "active") & (F.col("start_time") <= as_of)
                          & ~F.coalesce(F.col("event_status").isin("canceled", "cancelled"), F.lit(False))).select("invitee_id")
    seen = matches.where("contact_id is not null").join(held, "invitee_id", "left_semi").groupBy(*CONTACT).agg(F.count(F.lit(1)).alias("appointments"))
    paid = payments.where("is_paid and contact_id is not null").select("platform", "payment_id", *CONTACT).join(
        revenue.select("platform", "payment_id", "net_after_refunds"), ["platform", "payment_id"])
    bought = paid.groupBy(*CONTACT).agg(F.sum("net_after_refunds").alias("revenue"), F.lit(1).alias("buyer"))
    leads = contacts.where("date_added is not null").select(*CONTACT, month_start("date_added").alias("month"), tag("utm_source"), tag("utm_campaign"))
    won = leads.join(seen, CONTACT, "left").join(bought, CONTACT, "left").groupBy(*key).agg(
        F.count(F.lit(1)).alias("leads"), F.sum("appointments").alias("appointments"), F.count("buyer").alias("buyers"), F.sum("revenue").alias("net_revenue"))
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    out = spend.join(won, key, "full").select(*key, zero("spend", MONEY), *(zero(c, "long") for c in ("leads", "appointments", "buyers")), zero("net_revenue", MONEY))
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return out.withColumns({"cost_per_lead": ratio("spend", "leads"), "cost_per_appointment": ratio("spend", "appointments"),
                            "return_on_spend": ratio("net_revenue", "spend")})
