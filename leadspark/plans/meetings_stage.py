"""Typed recorded meetings, their participants, and rule-based meeting labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions import cleaning as C
from leadspark.functions.times import parse_event_time

_S = T.StringType()

MEETING_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in ("meeting_title", "scheduled_start_time", "recording_start_time", "recording_end_time")]
    + [
        T.StructField("recorded_by", T.StructType([T.StructField(n, _S) for n in ("email", "name", "team")])),
        T.StructField(
            "calendar_invitees",
            T.ArrayType(T.StructType([T.StructField(n, _S) for n in ("email", "name", "email_domain", "is_external")])),
        ),
        T.StructField("action_items", _S),
        T.StructField("next_steps", _S),
        T.StructField("questions", _S),
    ]
)

# Default title keywords of sales conversations.
SALES_TITLE_KEYWORDS = ("strategy", "discovery", "audit", "consult", "sales")
# Title keywords of internal meetings.
INTERNAL_TITLE_KEYWORDS = ("sync", "team", "training", "1:1", "review")


def _json_array_size(c) -> F.Column:
    return F.coalesce(F.json_array_length(c), F.lit(0)).cast("int")


def parse_meetings(meeting_current: DataFrame) -> DataFrame:
    """One row per current meeting with the participant array kept."""
    p = meeting_current.where(F.col("entity_type") == "call").withColumn("p", F.from_json("payload_json", MEETING_SCHEMA))
    j = F.col("p")
    return p.select(
        F.col("entity_id").alias("meeting_id"),
        "workspace_id",
        F.coalesce(F.col("title"), j.meeting_title).alias("title"),
        F.coalesce(F.col("event_ts"), parse_event_time(j.recording_start_time)).alias("started_at"),
        F.coalesce(F.col("ended_at_ts"), parse_event_time(j.recording_end_time)).alias("ended_at"),
        C.email_norm(j.recorded_by.email).alias("recorder_email"),
        j.recorded_by["name"].alias("recorder_name"),
        j.calendar_invitees.alias("invitees"),
        _json_array_size(j.action_items).alias("action_item_count"),
        _json_array_size(j.next_steps).alias("next_step_count"),
        _json_array_size(j.questions).alias("question_count"),
    )


def stage_meetings(meeting_current: DataFrame) -> DataFrame:
    """One row per meeting participant; meetings without invitees keep one row."""
    m = parse_meetings(meeting_current)
    exploded = m.select("*", F.explode_outer("invitees").alias("i"))
    email = C.email_norm(F.col("i.email"))
    return exploded.select(
        "meeting_id", "workspace_id", "title", "started_at", "ended_at", "recorder_email", "recorder_name",
        email.alias("participant_email"),
        F.col("i.name").alias("participant_name"),
        C.email_domain(email).alias("participant_domain"),
        C.to_bool_flag(F.col("i.is_external")).alias("is_external"),
        "action_item_count", "next_step_count", "question_count",
    )


def _keyword_pattern(words: Sequence[str]) -> str:
    import re

    return "(?i)(" + "|".join(re.escape(w) for w in words) + ")"


def meeting_rule_labels(
    meeting_current: DataFrame,
    sales_keywords: Sequence[str] = SALES_TITLE_KEYWORDS,
    internal_domains: Sequence[str] = (),
) -> DataFrame:
    """Rule label per meeting: internal, sales by title, external, or other.

    A participant is internal when its email domain is the recorder's domain or one
    of ``internal_domains``.
    """
    m = parse_meetings(meeting_current)
    rec_domain = C.email_domain("recorder_email")
    extra = [d.lower() for d in internal_domains]

    def is_internal(i):
        d = F.lower(F.coalesce(i.email_domain, C.email_domain(C.email_norm(i.email))))
        cond = d == rec_domain
        if extra:
            cond = cond | d.isin(*extra)
        return F.coalesce(cond, F.lit(False))

    invitees = F.coalesce(F.col("invitees"), F.array())
    internal_n = F.size(F.filter(invitees, is_internal))
    total_n = F.size(invitees)
    labelled = m.withColumn("internal_count", internal_n.cast("int")).withColumn(
        "external_count", (total_n - internal_n).cast("int")
    )
    title = F.coalesce(F.col("title"), F.lit(""))
    label = (
        F.when((F.col("external_count") == 0) & (F.col("internal_count") > 0), F.struct(F.lit("internal").alias("l"), F.lit(0.95).alias("c")))
        .when(title.rlike(_keyword_pattern(INTERNAL_TITLE_KEYWORDS)), F.struct(F.lit("internal").alias("l"), F.lit(0.75).alias("c")))
        .when(title.rlike(_keyword_pattern(sales_keywords)), F.struct(F.lit("sales").alias("l"), F.lit(0.85).alias("c")))
        .when(F.col("external_count") > 0, F.struct(F.lit("external").alias("l"), F.lit(0.70).alias("c")))
        .otherwise(F.struct(F.lit("other").alias("l"), F.lit(0.55).alias("c")))
    )
    return labelled.select(
        "meeting_id",
        label.l.alias("label"),
        label.c.alias("confidence"),
        "external_count",
        "internal_count",
    )
