"""Routing forms: where visitors were sent, and how many booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.functions.times import parse_event_time, week_start
from leadspark.plans.bookings import uri_tail

SUBMISSION = "created_at string, submitter string, submitter_type string, result struct<type: string>"
COLUMNS = ("submission_id", "form_id", "form_name", "form_status", "submitted_at", "result_type", "invitee_id")


def routing_submissions(current: DataFrame) -> DataFrame:
    """``COLUMNS`` of every current submission, and ``landed_at``, which stands in for a missing time."""
    forms = current.where(F.col("entity_type") == "routing_form").withColumn("p", F.from_json("payload_json", "name string, status string")).select(
        F.col("entity_id").alias("form_id"), F.col("p.name").alias("form_name"), F.col("p.status").alias("form_status"))
    sent = current.where(F.col("entity_type") == "routing_form_submission").withColumn("p", F.from_json("payload_json", SUBMISSION)).select(
        F.col("entity_id").alias("submission_id"), F.col("parent_id").alias("form_id"), parse_event_time("p.created_at").alias("submitted_at"),
        F.col("p.result.type").alias("result_type"), F.when(F.col("p.submitter_type") == "Invitee", uri_tail(F.col("p.submitter"))).alias("invitee_id"),
        F.coalesce("event_ts", "updated_at_ts", "ingested_at").alias("landed_at"))
    return sent.join(forms, "form_id", "left").select(*COLUMNS, "landed_at")


def routing_weekly(submissions: DataFrame) -> DataFrame:
    """Submissions per week, form name and status, with how many led to a booking."""
    named = lambda c: F.coalesce(C.blank_to_null(c), F.lit("unknown")).alias(c)
    return submissions.groupBy(week_start(F.coalesce("submitted_at", "landed_at")).alias("report_week"), named("form_name"), named("form_status")).agg(
        F.count(F.lit(1)).alias("submissions"), F.count_distinct("form_id").alias("forms"), F.count("invitee_id").alias("booked"))
