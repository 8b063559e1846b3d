"""Typed payment tables: card objects (minor units) and checkout transactions (major units)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions import cleaning as C
from leadspark.functions.times import epoch_seconds, parse_event_time
from leadspark.operators.ranking import latest_by_key

_S = T.StringType()
MONEY = "decimal(18,2)"


def minor_to_major(c) -> F.Column:
    """Minor units (cents) as an exact decimal of major units."""
    return (C.try_decimal(c, 20, 0) / F.lit(100)).cast(MONEY)


CARD_SCHEMA = T.StructType(
    [
        T.StructField(n, _S)
        for n in (
            "id", "object", "customer", "charge", "amount", "amount_captured", "amount_refunded", "currency", "status",
            "paid", "refunded", "description", "created", "invoice", "subscription", "amount_due", "amount_paid",
            "email", "phone", "name",
        )
    ]
    + [T.StructField("billing_details", T.StructType([T.StructField("email", _S), T.StructField("phone", _S)]))]
)


def card_objects(card_current: DataFrame, object_type: str) -> DataFrame:
    return card_current.where(F.col("object_type") == object_type).withColumn("p", F.from_json("payload_json", CARD_SCHEMA))


def card_customers(card_current: DataFrame) -> DataFrame:
    p = card_objects(card_current, "customer")
    return p.select(
        F.col("object_id").alias("customer_id"),
        C.email_norm(F.col("p.email")).alias("customer_email"),
        F.col("p.phone").alias("customer_phone"),
    )


def stage_card_payments(card_current: DataFrame) -> DataFrame:
    """Current charges in major units with billing identity and the customer's email."""
    p = card_objects(card_current, "charge")
    j = F.col("p")
    charges = p.select(
        F.col("object_id").alias("charge_id"),
        j.customer.alias("customer_id"),
        minor_to_major(j.amount).alias("amount"),
        minor_to_major(j.amount_captured).alias("amount_captured"),
        minor_to_major(j.amount_refunded).alias("amount_refunded"),
        F.lower(C.strip_all(j.currency)).alias("currency"),
        C.lower_trim(j.status).alias("status"),
        F.coalesce(C.to_bool_flag(j.paid), F.lit(False)).alias("is_paid"),
        j.description.alias("description"),
        C.email_norm(j.billing_details.email).alias("billing_email"),
        j.billing_details.phone.alias("billing_phone"),
        epoch_seconds(j.created).alias("created_at"),
    ).withColumn(
        "net_amount", (F.coalesce(F.col("amount_captured"), F.lit(0)) - F.coalesce(F.col("amount_refunded"), F.lit(0))).cast(MONEY)
    )
    customers = card_customers(card_current)
    out = charges.join(customers, "customer_id", "left")
    return out.select(
        "charge_id", "customer_id", "amount", "amount_captured", "amount_refunded", "net_amount", "currency", "status",
        "is_paid", "description", "billing_email", "billing_phone", "customer_email", "created_at",
        "customer_phone",
    )


def card_refunds(card_current: DataFrame) -> DataFrame:
    p = card_objects(card_current, "refund")
    return p.select(
        F.col("object_id").alias("refund_id"),
        F.col("p.charge").alias("charge_id"),
        minor_to_major(F.col("p.amount")).alias("amount"),
        C.lower_trim(F.col("p.status")).alias("status"),
        epoch_seconds(F.col("p.created")).alias("created_at"),
    )


def card_disputes(card_current: DataFrame) -> DataFrame:
    p = card_objects(card_current, "dispute")
    return p.select(
        F.col("object_id").alias("dispute_id"),
        F.col("p.charge").alias("charge_id"),
        minor_to_major(F.col("p.amount")).alias("amount"),
        C.lower_trim(F.col("p.status")).alias("status"),
        epoch_seconds(F.col("p.created")).alias("created_at"),
    )


def card_invoices(card_current: DataFrame) -> DataFrame:
    p = card_objects(card_current, "invoice")
    return p.select(
        F.col("object_id").alias("invoice_id"),
        F.col("p.customer").alias("customer_id"),
        minor_to_major(F.col("p.amount_due")).alias("amount_due"),
        minor_to_major(F.col("p.amount_paid")).alias("amount_paid"),
        C.lower_trim(F.col("p.status")).alias("status"),
        epoch_seconds(F.col("p.created")).alias("created_at"),
    )


def card_subscriptions(card_current: DataFrame) -> DataFrame:
    p = card_objects(card_current, "subscription")
    return p.select(
        F.col("object_id").alias("subscription_id"),
        F.col("p.customer").alias("customer_id"),
        C.lower_trim(F.col("p.status")).alias("status"),
        epoch_seconds(F.col("p.created")).alias("created_at"),
    )


CHECKOUT_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in ("id", "amount", "fee_amount", "net_amount", "currency", "transaction_date")]
    + [
        T.StructField("fan", T.StructType([T.StructField(n, _S) for n in ("id", "name", "email", "phone")])),
        T.StructField("product", T.StructType([T.StructField(n, _S) for n in ("id", "title")])),
        T.StructField("servicePayment", T.StructType([T.StructField(n, _S) for n in ("payment_type", "fund_released")])),
        T.StructField("refunds", _S),
    ]
)

REFUND_ITEM = T.ArrayType(
    T.StructType([T.StructField(n, _S) for n in ("id", "amount", "amount_gross", "fee", "refund_cost", "created_at")])
)


def checkout_latest(checkout_raw: DataFrame) -> DataFrame:
    """Latest landed row per transaction: latest ingest, then greatest payload."""
    return latest_by_key(checkout_raw, ["transaction_id"], ["ingested_at", "payload_json"])


def stage_checkout_transactions(checkout_raw: DataFrame) -> DataFrame:
    """Typed checkout transactions: always paid, always USD."""
    p = checkout_latest(checkout_raw).withColumn("p", F.from_json("payload_json", CHECKOUT_SCHEMA))
    j = F.col("p")
    refunds = F.from_json(j.refunds, REFUND_ITEM)
    return p.select(
        "transaction_id",
        parse_event_time(j.transaction_date).alias("transaction_at"),
        C.try_decimal(j.amount).alias("amount"),
        C.try_decimal(j.fee_amount).alias("fee_amount"),
        C.try_decimal(j.net_amount).alias("net_amount"),
        F.lit("usd").alias("currency"),
        j.fan.id.alias("fan_id"),
        j.fan["name"].alias("fan_name"),
        C.email_norm(j.fan.email).alias("fan_email"),
        j.fan.phone.alias("fan_phone"),
        j.product.id.alias("product_id"),
        j.product.title.alias("product_title"),
        F.lower(C.strip_all(j.servicePayment.payment_type)).alias("payment_type"),
        C.to_bool_flag(j.servicePayment.fund_released).alias("fund_released"),
        F.coalesce(F.size(refunds), F.lit(0)).cast("int").alias("refund_count"),
    ).withColumn("refund_count", F.when(F.col("refund_count") < 0, 0).otherwise(F.col("refund_count")))


def checkout_refunds(checkout_raw: DataFrame) -> DataFrame:
    """One row per refund element; a refund id repeated in one transaction counts once."""
    p = checkout_latest(checkout_raw).select(
        "transaction_id", F.from_json(F.get_json_object("payload_json", "$.refunds"), REFUND_ITEM).alias("refunds")
    )
    items = p.select("transaction_id", F.posexplode("refunds").alias("pos", "r")).where(F.col("r.id").isNotNull())
    first = items.groupBy("transaction_id", F.col("r.id").alias("refund_id")).agg(F.min_by("r", "pos").alias("r"))
    r = F.col("r")
    return first.select(
        "refund_id",
        "transaction_id",
        C.try_decimal(r.amount).alias("refund_amount"),
        C.try_decimal(r.amount_gross).alias("refund_amount_net"),
        C.try_decimal(r.fee).alias("fee"),
        C.try_decimal(r.refund_cost).alias("refund_cost"),
        parse_event_time(r.created_at).alias("refunded_at"),
    )
