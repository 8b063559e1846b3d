"""Payment and outreach facts, revenue detail, reconciliations and identity repair queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.functions.times import month_start
from leadspark.operators.asof import asof_join
from leadspark.operators.ranking import latest_by_key

MONEY = "decimal(18,2)"


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


CONTACT = ["location_id", "contact_id"]


def outreach_fact(all_calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Human outbound touches: non-workflow calls, plus texts and emails in threads with a manual message."""
    calls = all_calls.where(
        F.col("direction").contains("out")
        & F.col("called_at").isNotNull()
        & F.coalesce(F.lower(C.strip_all("source")) != "workflow", F.lit(True))
    ).select(
        F.lit("call").alias("channel"), F.col("call_id").alias("touch_id"), *CONTACT, "user_id",
        F.col("called_at").alias("touch_at"), "status",
    )
    texts = messages.where(
        F.col("direction").contains("out")
        & F.col("message_type").isin("sms", "email")
        & F.col("thread_last_manual_at").isNotNull()
        & F.col("sent_at").isNotNull()
    ).select(
        F.col("message_type").alias("channel"), F.col("message_id").alias("touch_id"), *CONTACT, "user_id",
        F.col("sent_at").alias("touch_at"), "status",
    )
    return calls.unionByName(texts)


def payments_with_identity(card: DataFrame, checkout: DataFrame, bridge: DataFrame) -> DataFrame:
    """Both processors in major units with the identity match and the payer's email and phone."""
    c = card.select(
        F.lit("card").alias("platform"), F.col("charge_id").alias("payment_id"), F.col("created_at").alias("paid_at"),
        F.col("amount").cast(MONEY).alias("gross_amount"), F.col("net_amount").cast(MONEY).alias("net_amount"),
        "is_paid", F.col("billing_email").alias("payer_email"), F.col("billing_phone").alias("payer_phone"),
        F.col("description").alias("product_name"),
    )
    k = checkout.select(
        F.lit("checkout").alias("platform"), F.col("transaction_id").alias("payment_id"),
        F.col("transaction_at").alias("paid_at"), F.col("amount").cast(MONEY).alias("gross_amount"),
        F.col("net_amount").cast(MONEY).alias("net_amount"), F.lit(True).alias("is_paid"),
        F.col("fan_email").alias("payer_email"), F.col("fan_phone").alias("payer_phone"),
        F.col("product_title").alias("product_name"),
    )
    b = bridge.select("platform", "payment_id", *CONTACT, "match_status", "match_method")
    return c.unionByName(k).join(b, ["platform", "payment_id"], "left")


PAYMENTS_FACT_COLUMNS = (
    "platform", "payment_id", "paid_at", "gross_amount", "net_amount", "is_paid", "location_id", "contact_id",
    "match_status",
)


def latest_opportunity_owner(opportunities: DataFrame) -> DataFrame:
    """Owner of each contact's most recently updated opportunity."""
    o = opportunities.where(F.col("contact_id").isNotNull()).select(
        *CONTACT, "updated_at", "opportunity_id", "owner_id"
    )
    latest = latest_by_key(o, CONTACT, ["updated_at", "opportunity_id"])
    return latest.select(*CONTACT, F.col("owner_id").alias("closer_user_id"))


def revenue_detail(payments: DataFrame, checkout_refunds: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Paid payments with refunds (checkout only), net after refunds, closer and quality flag."""
    refunds = checkout_refunds.groupBy("transaction_id").agg(
        F.sum(F.coalesce(F.col("refund_amount_net"), _zero())).cast(MONEY).alias("_refunds")
    )
    paid = payments.where(F.col("is_paid"))
    j = paid.join(refunds, (paid["platform"] == "checkout") & (paid["payment_id"] == refunds["transaction_id"]), "left")
    ref = F.when(F.col("platform") == "checkout", F.coalesce(F.col("_refunds"), _zero())).otherwise(_zero()).cast(MONEY)
    closers = latest_opportunity_owner(opportunities)
    out = j.withColumn("refunds", ref).join(closers, CONTACT, "left")
    flag = (
        F.when(F.col("contact_id").isNull(), "unmatched").when(F.col("match_status") == "ambiguous", "ambiguous").otherwise("ok")
    )
    return out.select(
        "platform", "payment_id", "contact_id", "paid_at", "net_amount", "refunds",
        (F.col("net_amount") - F.col("refunds")).cast(MONEY).alias("net_after_refunds"),
        F.when(F.col("contact_id").isNotNull(), F.col("closer_user_id")).alias("closer_user_id"),
        flag.alias("quality_flag"),
    )


# Minute buckets from booking to first call, upper bounds inclusive.
CALL_SPEED_BUCKETS = ((1, "<=1m"), (5, "<=5m"), (15, "<=15m"), (60, "<=60m"), (240, "<=240m"))


def booking_to_call_speed(invitee_matches: DataFrame, invitees: DataFrame, calls: DataFrame) -> DataFrame:
    """Whole minutes from each matched booking to the contact's first outbound call at or after it."""
    booked = (
        invitee_matches.where(F.col("match_method") == "exact_email")
        .select("invitee_id", *CONTACT)
        .join(invitees.select("invitee_id", F.col("created_at").alias("booked_at")), "invitee_id")
    )
    j = asof_join(booked, calls, CONTACT, "booked_at", "called_at", ["call_id"], "forward", [F.col("call_id")], "c_")
    minutes = F.when(F.col("c_ts").isNotNull(), F.timestamp_diff("MINUTE", F.col("booked_at"), F.col("c_ts")))
    bucket = F.when(minutes.isNull(), "no call")
    for upper, label in CALL_SPEED_BUCKETS:
        bucket = bucket.when(minutes <= upper, label)
    return j.select(
        "invitee_id", "contact_id", "booked_at", F.col("c_call_id").alias("call_id"), F.col("c_ts").alias("called_at"),
        minutes.alias("minutes"), bucket.otherwise(">240m").alias("bucket"),
    )


def top_unmatched_payers(payments: DataFrame, k: int = 50) -> DataFrame:
    """Paid payments without a contact grouped by payer: top k by revenue, for manual repair."""
    p = payments.where(F.col("is_paid") & F.col("contact_id").isNull())
    key = F.coalesce(C.email_norm("payer_email"), C.digits("payer_phone"), F.concat(F.lit("unknown:"), F.col("payment_id")))
    g = p.groupBy(key.alias("payer_key")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.coalesce(F.col("net_amount"), _zero())).cast(MONEY).alias("revenue")
    )
    top = g.orderBy(F.col("revenue").desc_nulls_last(), F.col("payer_key").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("payer_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "payer_key", "payments", "revenue")


def match_rate_check(bridge: DataFrame, floor: float = 0.70, warn_unmatched: float = 0.20, fail_unmatched: float = 0.35) -> DataFrame:
    """Per platform share of payments matched to a contact, graded against floors."""
    matched = F.col("match_status").isin("matched", "ambiguous") & F.col("contact_id").isNotNull()
    g = bridge.groupBy("platform").agg(
        F.count(F.lit(1)).alias("payments"),
        (F.count_if(matched) / F.count(F.lit(1))).alias("matched_share"),
        (F.count_if(F.col("match_status") == "unmatched") / F.count(F.lit(1))).alias("unmatched_share"),
    )
    status = (
        F.when((F.col("matched_share") < floor) | (F.col("unmatched_share") > fail_unmatched), "FAIL")
        .when(F.col("unmatched_share") > warn_unmatched, "WARN")
        .otherwise("PASS")
    )
    return g.withColumn("status", status)


def payment_conservation(payments: DataFrame, bridge: DataFrame, revenue: DataFrame) -> DataFrame:
    """Counts and money must agree between the payments fact, the bridge and revenue detail."""
    fact = payments.groupBy("platform").agg(
        F.count(F.lit(1)).cast(MONEY).alias("fact_rows"),
        F.count_if(F.col("is_paid")).cast(MONEY).alias("fact_paid_rows"),
        F.sum(F.when(F.col("is_paid"), F.col("net_amount"))).cast(MONEY).alias("fact_paid_net"),
    )
    br = bridge.groupBy("platform").agg(F.count(F.lit(1)).cast(MONEY).alias("bridge_rows"))
    rev = revenue.groupBy("platform").agg(
        F.count(F.lit(1)).cast(MONEY).alias("rev_rows"), F.sum("net_amount").cast(MONEY).alias("rev_net")
    )
    j = fact.join(br, "platform", "full").join(rev, "platform", "full")
    checks = F.array(
        F.struct(F.lit("bridge_rows").alias("check_name"), F.col("fact_rows").alias("l"), F.col("bridge_rows").alias("r"), F.lit(False).alias("money")),
        F.struct(F.lit("paid_rows").alias("check_name"), F.col("rev_rows").alias("l"), F.col("fact_paid_rows").alias("r"), F.lit(False).alias("money")),
        F.struct(F.lit("paid_net").alias("check_name"), F.col("rev_net").alias("l"), F.col("fact_paid_net").alias("r"), F.lit(True).alias("money")),
    )
    x = j.select("platform", F.explode(checks).alias("c"))
    l = F.coalesce(F.col("c.l"), _zero())
    r = F.coalesce(F.col("c.r"), _zero())
    ok = F.when(F.col("c.money"), F.abs(l - r) <= F.lit(0.01)).otherwise(l == r)
    return x.select(
        "platform", F.col("c.check_name").alias("check_name"), l.cast(MONEY).alias("left_value"),
        r.cast(MONEY).alias("right_value"), F.when(ok, "PASS").otherwise("FAIL").alias("status"),
    )


def checkout_lifetime_totals(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("fan_id", "product_id").agg(
        F.min("transaction_at").alias("first_at"),
        F.max("transaction_at").alias("last_at"),
        F.sum("net_amount").cast(MONEY).alias("lifetime_net"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


def _monthly(df: DataFrame, ts: str, value: F.Column, name: str, platform: str | None = None) -> DataFrame:
    out = df.where(F.col(ts).isNotNull()).groupBy(month_start(ts).alias("month"))
    out = out.agg(F.sum(value).cast(MONEY).alias(name))
    if platform is not None:
        out = out.withColumn("platform", F.lit(platform))
    return out


def _align(frames: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Put separate aggregates on the union of their keys, filling absent measures with 0."""
    padded = []
    for f in frames:
        cols = [F.col(k) for k in keys] + [
            (F.col(m) if m in f.columns else F.lit(None)).cast(MONEY).alias(m) for m in measures
        ]
        padded.append(f.select(*cols))
    u = padded[0]
    for f in padded[1:]:
        u = u.unionByName(f)
    return u.groupBy(*keys).agg(*[F.coalesce(F.sum(m), _zero()).cast(MONEY).alias(m) for m in measures])


def payment_reconciliation(
    card: DataFrame, card_refunds: DataFrame, card_disputes: DataFrame, checkout: DataFrame, payments: DataFrame
) -> DataFrame:
    """Monthly gross, refunds and disputes per platform, each in its own month, beside unified net."""
    frames = [
        _monthly(card.where(F.col("is_paid")), "created_at", F.col("amount"), "gross", "card"),
        _monthly(card_refunds, "created_at", F.col("amount"), "refunds", "card"),
        _monthly(card_disputes, "created_at", F.col("amount"), "disputes", "card"),
        _monthly(checkout, "transaction_at", F.col("amount"), "gross", "checkout"),
        payments.where(F.col("paid_at").isNotNull())
        .groupBy(month_start("paid_at").alias("month"), "platform")
        .agg(F.sum("net_amount").cast(MONEY).alias("unified_net")),
    ]
    measures = ["gross", "refunds", "disputes", "unified_net"]
    a = _align(frames, ["month", "platform"], measures)
    return a.select(
        "month", "platform", "gross", "refunds", "disputes",
        (F.col("gross") - F.col("refunds") - F.col("disputes")).cast(MONEY).alias("reconciled_net"), "unified_net",
    )


# Subscription statuses counted as active-like.
ACTIVE_LIKE = ("active", "trialing", "past_due")


def billing_lifecycle(invoices: DataFrame, card: DataFrame, card_refunds: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Monthly card billing: invoiced due and paid, collected, refunded, active-like subscriptions."""
    frames = [
        invoices.where(F.col("created_at").isNotNull()).groupBy(month_start("created_at").alias("month")).agg(
            F.sum("amount_due").cast(MONEY).alias("due"), F.sum("amount_paid").cast(MONEY).alias("paid")
        ),
        _monthly(card.where(F.col("is_paid")), "created_at", F.col("amount_captured"), "collected"),
        _monthly(card_refunds, "created_at", F.col("amount"), "refunded"),
    ]
    money = _align(frames, ["month"], ["due", "paid", "collected", "refunded"])
    subs = subscriptions.where(F.col("created_at").isNotNull()).groupBy(month_start("created_at").alias("month")).agg(
        F.count_if(F.col("status").isin(*ACTIVE_LIKE)).alias("active_subscriptions")
    )
    out = money.join(subs, "month", "full")
    return out.select(
        "month",
        *[F.coalesce(F.col(m), _zero()).cast(MONEY).alias(m) for m in ("due", "paid", "collected", "refunded")],
        F.coalesce(F.col("active_subscriptions"), F.lit(0)).cast("long").alias("active_subscriptions"),
    )


def missing_contact_queue(transactions: DataFrame, bridge: DataFrame, contacts: DataFrame) -> DataFrame:
    """Paid checkout buyers with no CRM contact: create (0 hits), repair (1) or review (more)."""
    gaps = bridge.where(
        (F.col("platform") == "checkout") & ((F.col("match_status") == "unmatched") | (F.col("match_method") == "email_only"))
    ).select(F.col("payment_id").alias("transaction_id"))
    t = transactions.join(gaps, "transaction_id", "left_semi")
    key = F.coalesce(F.col("fan_email"), F.col("fan_id"))
    buyers = t.groupBy(key.alias("buyer_key")).agg(
        F.max("fan_email").alias("email"),
        F.max("fan_phone").alias("phone"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum(F.coalesce(F.col("net_amount"), _zero())).cast(MONEY).alias("revenue"),
    ).where(F.col("buyer_key").isNotNull())
    con = contacts.select(*CONTACT, "email_norm", C.digits("phone_raw").alias("_digits"))
    by_email = buyers.join(con, buyers["email"] == con["email_norm"]).select("buyer_key", *CONTACT)
    by_phone = buyers.withColumn("_bd", C.digits("phone")).join(con, F.col("_bd") == con["_digits"]).select(
        "buyer_key", *CONTACT
    )
    hits = by_email.unionByName(by_phone).groupBy("buyer_key").agg(F.count_distinct(*CONTACT).alias("hits"))
    out = buyers.join(hits, "buyer_key", "left").withColumn("hits", F.coalesce(F.col("hits"), F.lit(0)).cast("int"))
    action = F.when(F.col("hits") == 0, "create").when(F.col("hits") == 1, "repair").otherwise("review")
    return out.select("buyer_key", "email", "phone", "transactions", "revenue", "hits", action.alias("action"))


def contact_sync_plan(queue: DataFrame, contacts: DataFrame, limit: int = 100) -> DataFrame:
    """Audit table of contact creations and links for the top missing buyers by revenue."""
    picked = (
        queue.where(F.col("action").isin("create", "repair") & F.col("email").isNotNull())
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("email").asc())
        .limit(limit)
        .select("email", "revenue", C.phone_last10("phone").alias("_p10"))
    )
    con = contacts.select(*CONTACT, "email_norm", "phone_last10")
    e = picked.join(con, picked["email"] == con["email_norm"]).select("email", *CONTACT)
    p = picked.join(con, picked["_p10"] == con["phone_last10"]).select("email", *CONTACT)
    cands = e.unionByName(p).groupBy("email").agg(
        F.count_distinct(*CONTACT).alias("candidates"), F.min(F.struct(*CONTACT)).alias("_c")
    )
    out = picked.join(cands, "email", "left").withColumn("candidates", F.coalesce(F.col("candidates"), F.lit(0)).cast("int"))
    decision = F.when(F.col("candidates") == 0, "create").when(F.col("candidates") == 1, "link").otherwise("skip")
    return out.select(
        "email", "revenue", "candidates", decision.alias("decision"),
        F.when(F.col("candidates") == 1, F.col("_c.contact_id")).alias("contact_id"),
    )
