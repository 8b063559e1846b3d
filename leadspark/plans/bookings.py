"""Typed booking tables: scheduled events, invitees, event types and webhook deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions import cleaning as C
from leadspark.functions.times import parse_event_time
from leadspark.operators.ranking import latest_by_key, top_by_key

_S = T.StringType()

EVENT_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in ("uri", "name", "status", "event_type", "start_time", "end_time", "created_at", "updated_at")]
    + [T.StructField("event_memberships", T.ArrayType(T.StructType([T.StructField("user", _S), T.StructField("user_email", _S)])))]
)

INVITEE_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in ("uri", "event", "email", "name", "status", "rescheduled", "created_at", "updated_at")]
    + [
        T.StructField("tracking", T.StructType([T.StructField(f"utm_{n}", _S) for n in ("source", "medium", "campaign")])),
        T.StructField("cancellation", T.StructType([T.StructField("canceler_type", _S), T.StructField("reason", _S)])),
        T.StructField(
            "questions_and_answers",
            T.ArrayType(T.StructType([T.StructField("question", _S), T.StructField("answer", _S), T.StructField("position", _S)])),
        ),
    ]
)

EVENT_TYPE_SCHEMA = T.StructType([T.StructField(n, _S) for n in ("uri", "name", "slug", "scheduling_url", "active")])

# Question patterns for self-reported lead source and goal on the booking form.
SELF_SOURCE_PATTERN = "(?i)hear about"
SELF_GOAL_PATTERN = "(?i)goal"


def uri_tail(c) -> F.Column:
    return F.nullif(F.regexp_extract(c, r"([^/]+)/?$", 1), F.lit(""))


def _answer(qa, pattern: str) -> F.Column:
    ordered = F.array_sort(
        F.filter(qa, lambda x: x.question.rlike(pattern)),
        lambda a, b: F.when(a.position.try_cast("int") < b.position.try_cast("int"), -1)
        .when(a.position.try_cast("int") > b.position.try_cast("int"), 1)
        .otherwise(0),
    )
    return C.blank_to_null(F.get(ordered, 0).answer)


def parse_events(current: DataFrame) -> DataFrame:
    p = current.where(F.col("entity_type") == "scheduled_event").withColumn("p", F.from_json("payload_json", EVENT_SCHEMA))
    j = F.col("p")
    return p.select(
        F.col("entity_id").alias("event_id"),
        j["name"].alias("event_name"),
        C.lower_trim(j.status).alias("event_status"),
        uri_tail(j.event_type).alias("event_type_id"),
        parse_event_time(j.start_time).alias("start_time"),
        parse_event_time(j.end_time).alias("end_time"),
        parse_event_time(j.created_at).alias("created_at"),
        F.coalesce(F.col("user_uri"), F.get(j.event_memberships, 0).user).alias("host_user_uri"),
        F.get(j.event_memberships, 0).user_email.alias("host_email"),
    )


def parse_invitees(current: DataFrame) -> DataFrame:
    p = current.where(F.col("entity_type") == "invitee").withColumn("p", F.from_json("payload_json", INVITEE_SCHEMA))
    j = F.col("p")
    return p.select(
        F.col("entity_id").alias("invitee_id"),
        F.coalesce(F.col("parent_id"), uri_tail(j.event)).alias("event_id"),
        C.email_norm(j.email).alias("invitee_email"),
        j["name"].alias("invitee_name"),
        C.lower_trim(j.status).alias("invitee_status"),
        C.to_bool_flag(j.rescheduled).alias("rescheduled"),
        parse_event_time(j.created_at).alias("created_at"),
        C.lower_trim(j.cancellation.canceler_type).alias("canceler_type"),
        C.blank_to_null(j.tracking.utm_source).alias("utm_source"),
        C.blank_to_null(j.tracking.utm_medium).alias("utm_medium"),
        C.blank_to_null(j.tracking.utm_campaign).alias("utm_campaign"),
        _answer(j.questions_and_answers, SELF_SOURCE_PATTERN).alias("self_source"),
        _answer(j.questions_and_answers, SELF_GOAL_PATTERN).alias("self_goal"),
    )


def parse_event_types(current: DataFrame) -> DataFrame:
    p = current.where(F.col("entity_type") == "event_type").withColumn("p", F.from_json("payload_json", EVENT_TYPE_SCHEMA))
    j = F.col("p")
    return p.select(
        F.col("entity_id").alias("event_type_id"),
        j["name"].alias("event_type_name"),
        j.scheduling_url.alias("scheduling_url"),
    )


def event_urls(current: DataFrame) -> DataFrame:
    """Scheduling URL of each current event's own event type."""
    types = parse_event_types(current).select("event_type_id", "scheduling_url")
    return parse_events(current).select("event_id", "event_type_id").join(types, "event_type_id").select("event_id", "scheduling_url")


def event_cancellations(current: DataFrame) -> DataFrame:
    """When each canceled current event was last updated."""
    p = current.where(F.col("entity_type") == "scheduled_event").select(F.col("entity_id").alias("event_id"), F.from_json("payload_json", EVENT_SCHEMA).alias("p"))
    canceled = C.lower_trim("p.status").isin("canceled", "cancelled")
    return p.where(canceled).select("event_id", parse_event_time("p.updated_at").alias("canceled_at"))


def primary_invitees(invitees: DataFrame) -> DataFrame:
    """One invitee per event: active first, then earliest created, then smallest id."""
    counts = invitees.groupBy("event_id").agg(F.count("*").cast("int").alias("invitee_count"))
    first = top_by_key(
        invitees,
        ["event_id"],
        [
            F.when(F.col("invitee_status") == "active", 0).otherwise(1),
            F.col("created_at").asc_nulls_last(),
            F.col("invitee_id").asc(),
        ],
    )
    return first.join(counts, "event_id", "left")


def stage_bookings(current: DataFrame) -> DataFrame:
    """One row per current scheduled event with its primary invitee and event type name."""
    events = parse_events(current)
    types = parse_event_types(current)
    prim = primary_invitees(parse_invitees(current))
    out = events.join(types, "event_type_id", "left").join(prim, "event_id", "left")
    return out.select(
        "event_id", "event_type_name", "event_status", "start_time", "end_time",
        events["created_at"].alias("created_at"), "host_user_uri", "invitee_id", "invitee_email", "invitee_status",
        "rescheduled", "canceler_type", "utm_source", "utm_medium", "utm_campaign", "self_source", "self_goal",
        F.coalesce(F.col("invitee_count"), F.lit(0)).alias("invitee_count"),
    )


def invitees_with_events(current: DataFrame) -> DataFrame:
    """Every current invitee with its event's schedule, status and event type."""
    events = parse_events(current).withColumnRenamed("created_at", "event_created_at")
    types = parse_event_types(current)
    inv = parse_invitees(current)
    return inv.join(events, "event_id", "left").join(types, "event_type_id", "left")


WEBHOOK_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("event", _S), T.StructField("payload", T.StructType([T.StructField(n, _S) for n in ("uri", "email", "event", "status")]))]
)


def invitee_lifecycle(webhooks: DataFrame, booking_current: DataFrame) -> DataFrame:
    """Created and canceled invitee deliveries with the invitee's current status."""
    hooks = webhooks.where(F.col("webhook_event_type").isin("invitee.created", "invitee.canceled")).withColumn(
        "p", F.from_json("payload_json", WEBHOOK_PAYLOAD_SCHEMA)
    )
    inv = booking_current.where(F.col("entity_type") == "invitee").select(
        F.col("entity_id").alias("invitee_id"),
        C.lower_trim(F.get_json_object("payload_json", "$.status")).alias("invitee_status"),
    )
    return hooks.join(inv, "invitee_id", "left").select(
        "webhook_event_id", "webhook_event_type", "invitee_id", "scheduled_event_id", "delivery_ts", "event_created_ts",
        C.email_norm(F.col("p.payload.email")).alias("invitee_email"),
        "invitee_status",
    )


def booking_versions(raw: DataFrame) -> DataFrame:
    return latest_by_key(raw, ["entity_type", "entity_id"], ["updated_at_ts", "event_ts", "ingested_at", "payload_json"])
