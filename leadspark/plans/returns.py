"""What earned money and what lost it again: pages, sources, products and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.functions.times import month_start
from leadspark.operators.asof import asof_join
from leadspark.operators.intervals import sum_in_windows
from leadspark.operators.ranking import earliest_by_key, latest_by_key
from leadspark.plans.payments import MONEY, card_objects, minor_to_major

CONTACT = ["location_id", "contact_id"]
PAYMENT = ["platform", "payment_id"]
BEGIN, END = "0001-01-01", "9999-12-31"  # before and after all events


def money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def total(c: str | Column) -> Column:
    return money(F.sum(c))


def located(revenue: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue rows with the tenant of their contact."""
    return revenue.join(payments.select(*PAYMENT, "location_id", "gross_amount", "product_name"), PAYMENT, "left")


def landing_page_results(submissions: DataFrame, invitee_matches: DataFrame, invitees: DataFrame, revenue: DataFrame, payments: DataFrame) -> DataFrame:
    """Submissions, contacts, bookings and later revenue of every landing page and referrer.

    A contact's bookings and payments count on each page from its first submission there, so revenue doesn't add up over pages.
    """
    page = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("url")) for kind, c in (("landing_page", "landing_url"), ("referrer", "referrer")))))
    seen = submissions.select(*CONTACT, "submitted_at", page.alias("p")).select("p.*", *CONTACT, "submitted_at").where(C.strip_all("url") != "")
    sent = seen.groupBy("kind", "url").agg(F.count("*").alias("submissions"))
    visits = seen.where("contact_id is not null").groupBy("kind", "url", *CONTACT).agg(F.min("submitted_at").alias("start")).withColumn("end", F.lit(END).cast("timestamp"))
    booked = invitee_matches.where("contact_id is not null").select("invitee_id", *CONTACT).join(invitees.select("invitee_id", "created_at"), "invitee_id")
    paid = located(revenue, payments).select(*CONTACT, "paid_at", (F.col("net_after_refunds") * 100).cast("long").alias("cents"))
    ids = ["kind", "url", *CONTACT]
    visits = sum_in_windows(visits, booked, CONTACT, ids, "start", "end", "created_at", {"bookings": F.lit(1)})
    visits = sum_in_windows(visits, paid, CONTACT, ids, "start", "end", "paid_at", {"sales": F.lit(1), "cents": F.col("cents")})
    found = visits.groupBy("kind", "url").agg(F.count("*").alias("contacts"), F.count_if(F.col("bookings") > 0).alias("booked_contacts"), F.count_if(F.col("sales") > 0).alias("buyers"),
                                              (F.sum("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("net_revenue"))
    return sent.join(found, ["kind", "url"], "left").fillna(0, ["contacts", "booked_contacts", "buyers"]).select(
        "kind", "url", "submissions", "contacts", "booked_contacts", "buyers", money(F.col("net_revenue")).alias("net_revenue"))


def multi_touch_revenue(submissions: DataFrame, revenue: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue per month, source and campaign, shared among all touches before a payment, and given whole to the first or last.

    A payment meets each source and campaign of its contact once, with the number of touches up to the payment. One
    without a touch counts under (none).
    """
    tag = lambda c: F.coalesce(F.lower(C.strip_all(C.clean_utm(c))), F.lit("(none)"))
    touches = submissions.where(F.coalesce(C.clean_utm("utm_source"), C.clean_utm("utm_campaign")).isNotNull()).dropna(subset=[*CONTACT, "submitted_at"])
    touches = touches.select(*CONTACT, "submission_id", "submitted_at", tag("utm_source").alias("source"), tag("utm_campaign").alias("campaign"))
    worth = located(revenue, payments).select(*PAYMENT, *CONTACT, "paid_at", money(F.col("net_after_refunds")).alias("worth"))
    first = earliest_by_key(touches, CONTACT, ["submitted_at", "submission_id"]).select(*CONTACT, F.struct("source", "campaign").alias("first"))
    last = asof_join(worth, touches, CONTACT, "paid_at", "submitted_at", ["source", "campaign"], "backward", [F.col("submission_id")], "l_")
    worth = last.join(first, CONTACT, "left").withColumn("until", F.timestamp_micros(F.unix_micros("paid_at") + 1)).withColumn("since", F.lit(BEGIN).cast("timestamp"))
    tags = touches.select(*CONTACT, "source", "campaign").distinct()
    group = [*CONTACT, "source", "campaign"]
    pairs = worth.where("l_ts is not null").join(tags, CONTACT)
    pairs = sum_in_windows(pairs, touches, group, [*PAYMENT, "source", "campaign"], "since", "until", "submitted_at", {"n": F.lit(1)}).where("n > 0")
    whole = F.sum("n").over(Window.partitionBy(*PAYMENT))
    given = lambda place: F.when(place, F.col("worth")).otherwise(0)
    own = F.struct("source", "campaign")
    shared = pairs.select("paid_at", *PAYMENT, "source", "campaign", (F.col("worth").cast("double") * F.col("n") / whole).alias("linear"),
                          given(own == F.col("first")).alias("first"), given(own == F.struct(F.col("l_source").alias("source"), F.col("l_campaign").alias("campaign"))).alias("last"))
    none = worth.where("l_ts is null").select("paid_at", *PAYMENT, F.lit("(none)").alias("source"), F.lit("(none)").alias("campaign"),
                                              F.col("worth").cast("double").alias("linear"), F.col("worth").alias("first"), F.col("worth").alias("last"))
    return shared.union(none).groupBy(month_start("paid_at").alias("month"), "source", "campaign").agg(
        F.count("*").alias("payments"), F.sum("linear").alias("linear_revenue"), total("first").alias("first_touch_revenue"), total("last").alias("last_touch_revenue"))


def refund_risk(revenue: DataFrame, payments: DataFrame, card: DataFrame, disputes: DataFrame) -> DataFrame:
    """Refunds and disputes as a share of sales by platform, month of purchase, product and closer."""
    returned = card.select(F.lit("card").alias("platform"), F.col("charge_id").alias("payment_id"), F.col("amount_refunded").alias("card_refund"))
    disputed = disputes.groupBy(F.lit("card").alias("platform"), F.col("charge_id").alias("payment_id")).agg(F.sum(money(F.col("amount"))).alias("disputed"))
    rows = located(revenue, payments).join(returned, PAYMENT, "left").join(disputed, PAYMENT, "left")
    refund = money(F.when(F.col("platform") == "card", F.col("card_refund")).otherwise(F.col("refunds")))
    rows = rows.select("platform", month_start("paid_at").alias("month"), F.coalesce(C.lower_trim("product_name"), F.lit("(none)")).alias("product"), "closer_user_id",
                       "gross_amount", refund.alias("refund"), "disputed")
    out = rows.groupBy("platform", "month", "product", "closer_user_id").agg(
        F.count("*").alias("payments"), total("gross_amount").alias("gross_amount"), F.count_if(F.col("refund") > 0).alias("refunded_payments"), total("refund").alias("refund_amount"),
        F.count("disputed").alias("disputed_payments"), total("disputed").alias("dispute_amount"))
    back = (F.col("refund_amount") + F.col("dispute_amount")).cast("double")
    return out.withColumn("reversed_share", F.try_divide(back, F.col("gross_amount").cast("double")))


def customer_retention(checkout: DataFrame, refunds: DataFrame, bridge: DataFrame, first_last: DataFrame, as_of: Column) -> DataFrame:
    """Every checkout customer in every month since the first purchase: what was bought, and whether the customer stayed."""
    back = refunds.groupBy("transaction_id").agg(F.sum("refund_amount_net").alias("back"))
    bought = checkout.where((C.strip_all("fan_id") != "") & (F.col("transaction_at") <= as_of)).join(back, "transaction_id", "left")
    order = Window.partitionBy("fan_id").orderBy("transaction_at", "transaction_id")
    changed = F.row_number().over(order).alias("no"), F.lag("payment_type").over(order).alias("plan_before")
    bought = bought.select("fan_id", "transaction_id", "payment_type", month_start("transaction_at").alias("month"), (money(F.col("net_amount")) - money(F.col("back"))).alias("net"), *changed)
    months = bought.groupBy("fan_id", "month").agg(F.count("*").alias("transactions"), total("net").alias("net_revenue"),
                                                   F.count_if((F.col("no") > 1) & ~F.col("payment_type").eqNullSafe(F.col("plan_before"))).alias("plan_changes"))
    source = bridge.where("platform = 'checkout'").select(F.col("payment_id").alias("transaction_id"), *CONTACT).join(first_last.select(*CONTACT, "first_source"), CONTACT)
    begun = bought.where("no = 1").join(source, "transaction_id", "left").select("fan_id", F.col("month").alias("cohort_month"), "first_source")
    every = begun.select("*", F.explode(F.sequence("cohort_month", month_start(as_of), F.expr("interval 1 month"))).alias("month"))
    active = every.join(months, ["fan_id", "month"], "left").fillna(0, ["transactions", "plan_changes"])
    before = F.lag("transactions").over(Window.partitionBy("fan_id").orderBy("month")) > 0
    state = (F.when(F.col("month") == F.col("cohort_month"), "new").when(F.col("transactions") == 0, "lapsed").when(before, "retained").otherwise("reactivated"))
    return active.select("fan_id", "month", "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "transactions",
                         money(F.col("net_revenue")).alias("net_revenue"), state.alias("state"), "plan_changes", "first_source")


def product_catalog(card_current: DataFrame, checkout: DataFrame) -> DataFrame:
    """Every product of both processors with its price, and what checkout sold of it; card charges name no product."""
    field = lambda path: F.get_json_object("payload_json", f"$.{path}")
    card = card_objects(card_current, "product").select(
        F.lit("card").alias("platform"), F.col("object_id").alias("product_id"), C.blank_to_null(field("name")).alias("title"),
        minor_to_major(field("default_price.unit_amount")).alias("price"), F.lower(field("default_price.currency")).alias("currency"), C.to_bool_flag(field("active")).alias("is_active"))
    sold = checkout.where(C.strip_all("product_id") != "")
    titles = latest_by_key(sold.select("product_id", "transaction_at", "transaction_id", "product_title"), ["product_id"], ["transaction_at", "transaction_id"])
    sales = sold.groupBy("product_id").agg(F.min("transaction_at").alias("first_sold_at"), F.max("transaction_at").alias("last_sold_at"),
                                           F.count("*").alias("transactions"), total("net_amount").alias("lifetime_net"))
    titles = titles.select("product_id", C.blank_to_null("product_title").alias("title"), F.lit("checkout").alias("platform"), F.lit("usd").alias("currency"))
    both = card.unionByName(titles.join(sales, "product_id"), allowMissingColumns=True)
    return both.select("platform", "product_id", "title", "price", "currency", "is_active", "first_sold_at", "last_sold_at", "transactions", "lifetime_net")
