"""Period reports: weekly and monthly aggregates over the staged tables.

Weeks start on Monday (UTC). A ratio with a zero denominator is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.functions.times import week_start
from leadspark.plans.crm import CONNECTED_STATUSES


def call_outcomes_weekly(all_calls: DataFrame) -> DataFrame:
    """Weekly dials per tenant, owner and status with direction and connected counts."""
    c = all_calls.where(F.col("called_at").isNotNull())
    d = F.coalesce(F.col("direction"), F.lit(""))
    out = d.contains("out")
    return c.groupBy(week_start("called_at").alias("week"), "location_id", "user_id", "status").agg(
        F.count(F.lit(1)).alias("dials"),
        F.count_if(out).alias("outbound"),
        F.count_if(~out & d.contains("in")).alias("inbound"),
        F.count_if(F.col("status").isin(*CONNECTED_STATUSES)).alias("connected"),
    )


def crm_activity_weekly(crm_current: DataFrame) -> DataFrame:
    """Weekly CRM activity per tenant by each entity's event time."""
    rows = crm_current.where(
        F.col("event_ts").isNotNull() & F.col("entity_type").isin("task", "note", "message", "call")
    ).select(
        "location_id",
        week_start("event_ts").alias("week"),
        "entity_type",
        C.to_bool_flag(F.get_json_object("payload_json", "$.completed")).alias("_done"),
        C.lower_trim(F.get_json_object("payload_json", "$.status")).alias("_status"),
    )
    t = F.col("entity_type")
    return rows.groupBy("week", "location_id").agg(
        F.count_if(t == "task").alias("tasks"),
        F.count_if((t == "task") & F.coalesce(F.col("_done"), F.lit(False))).alias("tasks_completed"),
        F.count_if(t == "note").alias("notes"),
        F.count_if(t == "message").alias("messages"),
        F.count_if(t == "call").alias("calls"),
        F.count_if((t == "call") & F.col("_status").isin(*CONNECTED_STATUSES)).alias("connected_calls"),
    )


def attendance_bucket(as_of: Column) -> Column:
    """canceled, rescheduled, showed (started before as_of and active), no_show, future."""
    started = F.col("start_time") < as_of
    active = F.col("invitee_status") == "active"
    return (
        F.when(F.col("invitee_status") == "canceled", "canceled")
        .when(F.coalesce(F.col("rescheduled"), F.lit(False)), "rescheduled")
        .when(started & active, "showed")
        .when(started, "no_show")
        .otherwise("future")
    )


def booking_status_weekly(invitees: DataFrame, as_of: Column) -> DataFrame:
    """Weekly invitees and distinct events per event type and attendance bucket."""
    b = invitees.where(F.col("start_time").isNotNull()).withColumn("bucket", attendance_bucket(as_of))
    return b.groupBy(week_start("start_time").alias("week"), "event_type_name", "bucket").agg(
        F.count(F.lit(1)).alias("invitees"), F.count_distinct("event_id").alias("events")
    )


def scheduling_setter(url: Column) -> Column:
    """First path segment of a scheduling URL, lower-cased."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[a-zA-Z]+://[^/]+/([^/?#]+)", 1), F.lit("")))


def show_rate_weekly(invitees: DataFrame, as_of: Column) -> DataFrame:
    """Weekly show rate per event type and setter."""
    b = invitees.where(F.col("start_time").isNotNull()).withColumn("bucket", attendance_bucket(as_of))
    g = b.groupBy(
        week_start("start_time").alias("week"), "event_type_name", scheduling_setter(F.col("scheduling_url")).alias("setter")
    ).agg(F.count_if(F.col("bucket") == "showed").alias("showed"), F.count_if(F.col("bucket") == "no_show").alias("no_show"))
    return g.withColumn(
        "show_rate", F.try_divide(F.col("showed"), F.col("showed") + F.col("no_show")).cast("double")
    )


def deal_book_health(opportunities: DataFrame, as_of: Column) -> DataFrame:
    """Open deal book per owner, pipeline, stage and status."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    recent = (F.col("updated_at") > as_of - F.expr("INTERVAL 7 DAYS")) & (F.col("updated_at") <= as_of)
    return opportunities.groupBy("owner_id", "pipeline_name", "stage_name", "status").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(amount).cast("double").alias("value"),
        F.sum(amount * F.coalesce(F.col("probability"), F.lit(0.0)) / 100.0).cast("double").alias("weighted_value"),
        F.count_if(recent).alias("updated_7d"),
    )
