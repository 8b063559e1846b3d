"""Checks that facts refer to records that exist, that fields are filled, and that refunds agree with their payments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C

MONEY = "decimal(18,2)"
CONTACT = ["location_id", "contact_id"]


def rule(name: str, rows: DataFrame, holds: Column) -> DataFrame:
    """One result row: how many of ``rows`` there are and for how many ``holds`` isn't true."""
    failing = F.count_if(~F.coalesce(holds, F.lit(False)))
    return rows.agg(F.count(F.lit(1)).alias("checked_rows"), failing.alias("failing_rows")).select(
        F.lit(name).alias("check_name"), "checked_rows", "failing_rows", F.when(F.col("failing_rows") == 0, "PASS").otherwise("FAIL").alias("status"))


def reference(name: str, rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Whether ``known`` holds the columns of its own name for each row whose ``column`` is set."""
    found = known.distinct().withColumn("_known", F.lit(True))
    return rule(name, rows.where(F.col(column).isNotNull()).join(found, known.columns, "left"), F.col("_known"))


def integrity_checks(opportunities: DataFrame, outreach: DataFrame, contacts: DataFrame, crm_current: DataFrame, stages: DataFrame, booking_current: DataFrame,
                     facts: DataFrame, bookings: DataFrame, card: DataFrame, speed: DataFrame) -> DataFrame:
    """One row per check with the rows it looked at and the rows that break it."""
    people = contacts.select(*CONTACT)
    users = crm_current.where(F.col("entity_type") == "user").select(F.col("entity_id").alias("user_id"))
    events = booking_current.where(F.col("entity_type") == "scheduled_event").select(F.col("entity_id").alias("parent_id"))
    invitees = booking_current.where(F.col("entity_type") == "invitee").select("parent_id")
    deals = opportunities.select("location_id", "opportunity_id", "created_at")
    dated = facts.where("opportunity_id is not null").select("location_id", "opportunity_id", "booked_at").join(deals, ["location_id", "opportunity_id"], "left")
    return reduce(DataFrame.unionByName, [
        reference("opportunity_contact", opportunities.select(*CONTACT), "contact_id", people),
        reference("outreach_contact", outreach.select(*CONTACT), "contact_id", people),
        reference("outreach_user", outreach.select("user_id"), "user_id", users),
        reference("opportunity_stage", opportunities.select("pipeline_id", "stage_id"), "stage_id", stages.select("pipeline_id", "stage_id")),
        reference("invitee_event", invitees, "parent_id", events),
        rule("booking_opportunity_not_later", dated, F.col("created_at") <= F.col("booked_at")),
        rule("booking_time_order", bookings.where("start_time is not null and end_time is not null"), F.col("end_time") >= F.col("start_time")),
        rule("card_refund_within_captured", card.where("amount_refunded is not null"), F.col("amount_refunded").between(0, F.col("amount_captured"))),
        rule("touch_not_before_trigger", speed.where("seconds_to_touch is not null"), F.col("seconds_to_touch") >= 0),
    ])


# Least share of form submissions with a value, and the name of each check.
FILLED = {
    "landing_url": ("lead_magnet_landing_page_url_coverage", 0.90),
    "referrer": ("lead_magnet_referrer_url_coverage", 0.40),
    "utm_source": ("lead_magnet_utm_source_coverage", 0.70),
    "utm_medium": ("lead_magnet_utm_medium_coverage", 0.70),
    "utm_campaign": ("lead_magnet_utm_campaign_coverage", 0.65),
}
MOST_LOST = 0.05  # share of UTM values in the payload that staging may lose
# Parameters that identify a visitor or a session and don't belong in a stored URL.
SENSITIVE = ("mcp_token", "fbclid", "gclid", "ttclid", "_hsenc", "_hsmi", "mc_eid", "igshid", "wbraid", "gbraid")


def field_coverage(submissions: DataFrame, crm_current: DataFrame, opportunities: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per check: how well form submissions and the pipeline taxonomy are filled, against fixed limits."""
    params = F.from_json(F.get_json_object("payload_json", "$.others.eventData.url_params"), "map<string, string>")
    sent = crm_current.where(F.col("entity_type") == "form_submission").select("location_id", F.col("entity_id").alias("submission_id"), params.alias("params"))
    rows = submissions.join(sent, ["location_id", "submission_id"], "left")
    filled = lambda c: F.coalesce(C.strip_all(c) != "", F.lit(False))
    share = lambda c, among=F.lit(True): F.try_divide(F.count_if(c & among), F.count_if(among)).cast("double")
    checks = [(name, share(filled(c)), lambda v, limit=limit: v >= limit, "WARN") for c, (name, limit) in FILLED.items()]
    for tag in ("utm_source", "utm_campaign"):
        given = F.coalesce(F.col("params")[tag].isNotNull(), F.lit(False))
        checks.append((f"lead_magnet_{tag}_payload_propagation_gap", share(~filled(tag), given), lambda v: v <= MOST_LOST, "WARN"))
    secret = F.col("landing_url").rlike(rf"(?i)^[^#]*[?&]({'|'.join(SENSITIVE)})(=|&|#|$)")
    checks.append(("lead_magnet_landing_page_url_sensitive_token_rows", F.count_if(secret).cast("double"), lambda v: v == 0, "FAIL"))
    result = lambda name, value, passes, bad: F.struct(F.lit(name).alias("check_name"), value.alias("metric_value"), F.when(passes(value), "PASS").otherwise(bad).alias("result"))
    measured = rows.agg(*(value.alias(name) for name, value, _, _ in checks))
    forms = measured.select(F.explode(F.array(*(result(name, F.col(name), passes, bad) for name, _, passes, bad in checks))).alias("c")).select("c.*")
    missing = opportunities.select("pipeline_id").where("pipeline_id is not null").distinct().join(taxonomy.select("pipeline_id"), "pipeline_id", "left_anti")
    pipelines = missing.agg(F.count(F.lit(1)).cast("double").alias("n")).select(result("lead_magnet_detail_taxonomy_coverage", F.col("n"), lambda v: v == 0, "FAIL").alias("c"))
    return forms.unionByName(pipelines.select("c.*"))


def refund_parity(checkout: DataFrame, checkout_refunds: DataFrame, card: DataFrame, card_refunds: DataFrame) -> DataFrame:
    """Payments marked as refunded beside the refund records that exist; one row for each payment on either side."""
    marked = checkout.where("refund_count > 0").select(F.lit("checkout").alias("platform"), F.col("transaction_id").alias("payment_id")).unionByName(
        card.where("amount_refunded > 0").select(F.lit("card").alias("platform"), F.col("charge_id").alias("payment_id")))
    records = checkout_refunds.select(F.lit("checkout").alias("platform"), F.col("transaction_id").alias("payment_id"), F.col("refund_amount_net").alias("amount")).unionByName(
        card_refunds.where("charge_id is not null").select(F.lit("card").alias("platform"), F.col("charge_id").alias("payment_id"), "amount"))
    found = records.groupBy("platform", "payment_id").agg(F.count(F.lit(1)).alias("refund_count"), F.sum("amount").alias("refund_amount"))
    both = marked.withColumn("marked", F.lit(True)).join(found, ["platform", "payment_id"], "full")
    parity = F.when(F.col("marked").isNull(), "orphan_refund_no_parent").when(F.col("refund_count").isNull(), "parent_marked_refunded_no_event").otherwise("both")
    return both.select("platform", "payment_id", parity.alias("parity"), F.coalesce("refund_count", F.lit(0)).cast("long").alias("refund_count"),
                       F.coalesce("refund_amount", F.lit(0)).cast(MONEY).alias("refund_amount"))


# The largest deviation of a total from the expected one, as a share of it.
TOTAL_LIMITS = {"leads": 0.05, "applicants": 0.10, "revenue": 0.05}
UNMATCHED_REVENUE_LIMIT = 0.10


def mart_totals(contacts: DataFrame, survey_matches: DataFrame, revenue: DataFrame) -> DataFrame:
    """``metric, actual``: leads, contacts who applied by survey, paid net revenue, and its share without a contact."""
    net = F.coalesce(F.sum("net_amount"), F.lit(0)).cast("double")
    unmatched = F.sum(F.when(F.col("contact_id").isNull(), F.col("net_amount"))).cast("double")
    totals = {
        "leads": contacts.select(*CONTACT).distinct().agg(F.count(F.lit(1)).cast("double").alias("actual")),
        "applicants": survey_matches.select(*CONTACT).dropna().distinct().agg(F.count(F.lit(1)).cast("double").alias("actual")),
        "revenue": revenue.agg(net.alias("actual")),
        "unmatched_revenue_share": revenue.agg(F.coalesce(F.try_divide(unmatched, net), F.lit(0.0)).alias("actual")),
    }
    return reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("metric"), "actual") for name, t in totals.items()])


def expected_totals_check(totals: DataFrame, expected: DataFrame) -> DataFrame:
    """Every total beside its expected value: PASS within its limit, else FAIL; NO_EXPECTED if none is given.

    The share of unmatched revenue has a fixed limit instead of an expected value.
    """
    limit = F.coalesce(*[F.when(F.col("metric") == name, F.lit(share)) for name, share in TOTAL_LIMITS.items()])
    is_share = F.col("metric") == "unmatched_revenue_share"
    gap = F.abs(F.col("actual") - F.col("expected"))
    deviation = F.when(is_share, F.col("actual")).when(gap == 0, F.lit(0.0)).otherwise(F.try_divide(gap, F.abs(F.col("expected"))))
    rows = totals.join(expected.groupBy("metric").agg(F.max("expected").cast("double").alias("expected")), "metric", "left")
    rows = rows.withColumns({"deviation": deviation, "max_deviation": F.when(is_share, F.lit(UNMATCHED_REVENUE_LIMIT)).otherwise(limit)})
    status = (
        F.when(~is_share & F.col("expected").isNull(), "NO_EXPECTED")
        .when(F.col("deviation") <= F.col("max_deviation"), "PASS").otherwise("FAIL")
    )
    return rows.select("metric", "expected", "actual", "deviation", "max_deviation", status.alias("status"))
