"""Typed survey responses and their answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions import cleaning as C
from leadspark.functions.times import parse_event_time

_S = T.StringType()

ANSWER = T.StructType(
    [
        T.StructField("type", _S),
        T.StructField("field", T.StructType([T.StructField(n, _S) for n in ("id", "ref", "title", "type")])),
        T.StructField("text", _S),
        T.StructField("email", _S),
        T.StructField("url", _S),
        T.StructField("file_url", _S),
        T.StructField("date", _S),
        T.StructField("number", _S),
        T.StructField("boolean", _S),
        T.StructField("phone_number", _S),
        T.StructField("choice", T.StructType([T.StructField("label", _S)])),
        T.StructField("choices", T.StructType([T.StructField("labels", T.ArrayType(_S))])),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in ("response_id", "form_id", "landed_at", "submitted_at")]
    + [
        T.StructField("hidden", T.StructType([T.StructField(n, _S) for n in ("utm_source", "utm_medium", "utm_campaign", "email")])),
        T.StructField("calculated", T.StructType([T.StructField("score", _S)])),
        T.StructField("answers", T.ArrayType(ANSWER)),
    ]
)

# Answer picked for each profile field: by field ref first, else by a title pattern.
PROFILE_FIELDS = (
    ("age_range", "age_range", "(?i)old|age"),
    ("business_stage", "business_stage", "(?i)stage"),
    ("budget", "monthly_budget", "(?i)budget|invest"),
    ("struggle", "biggest_struggle", "(?i)struggle"),
)


def answer_value(a) -> F.Column:
    """Answer as text: the first present of the typed value fields; choices joined with ', '."""
    return F.coalesce(
        a.text, a.email, a.url, a.file_url, a.date, a.choice.label, a.number, a.boolean, a.phone_number,
        F.array_join(a.choices.labels, ", "),
    )


def _profile_answer(answers, ref: str, title_pattern: str) -> F.Column:
    by_ref = F.get(F.filter(answers, lambda a: a.field.ref == F.lit(ref)), 0)
    by_title = F.get(F.filter(answers, lambda a: a.field.title.rlike(title_pattern)), 0)
    chosen = F.when(by_ref.isNotNull(), by_ref).otherwise(by_title)
    value = F.coalesce(chosen.choice.label, F.array_join(chosen.choices.labels, ", "), chosen.text)
    return C.blank_to_null(value)


def parsed_responses(survey_current: DataFrame) -> DataFrame:
    return survey_current.where(F.col("entity_type") == "response").withColumn("p", F.from_json("payload_json", RESPONSE_SCHEMA))


def stage_survey_responses(survey_current: DataFrame) -> DataFrame:
    p = parsed_responses(survey_current)
    j = F.col("p")
    answers = j.answers
    email_answer = F.get(F.filter(answers, lambda a: a["type"] == F.lit("email")), 0).email
    phone_answer = F.get(F.filter(answers, lambda a: a["type"] == F.lit("phone_number")), 0).phone_number
    cols = [
        F.col("entity_id").alias("response_id"),
        j.form_id.alias("form_id"),
        parse_event_time(j.landed_at).alias("landed_at"),
        parse_event_time(j.submitted_at).alias("submitted_at"),
        C.try_number(j.calculated.score).try_cast("int").alias("score"),
        F.coalesce(C.email_norm(email_answer), C.email_norm(j.hidden.email)).alias("email"),
        C.phone_last10(phone_answer).alias("phone_last10"),
        C.blank_to_null(j.hidden.utm_source).alias("utm_source"),
        C.blank_to_null(j.hidden.utm_medium).alias("utm_medium"),
        C.blank_to_null(j.hidden.utm_campaign).alias("utm_campaign"),
    ]
    cols += [_profile_answer(answers, ref, pattern).alias(name) for name, ref, pattern in PROFILE_FIELDS]
    return p.select(*cols)


# Parts of a struggle that name a goal or an obstacle; the first class with a hit counts.
GOALS = {
    "Increase Leads & Revenue": "lead|client|customer|book|appointment|call|close|sale|revenue|income|cash",
    "Clarify Offer & Positioning": "offer|niche|position|messag|brand",
    "Improve Marketing & Audience Growth": "content|social|instagram|tiktok|ads|marketing|audience",
    "Build Systems & Scale Capacity": "system|process|automat|team|operation|workflow|scale|time",
    "Strengthen Mindset & Consistency": "mindset|confidence|fear|overwhelm|consisten|motivat",
}
OBSTACLES = {
    "Lead Generation": "lead|client|customer|audience|traffic",
    "Sales Conversion": "close|sale|convert|book|appointment|follow.?up",
    "Time & Capacity": "time|capacity|overwhelm|burnout|consisten",
    "Offer & Positioning Clarity": "offer|niche|position|messag|clarity",
    "Systems & Operations": "system|process|automat|workflow|team|operation",
    "Mindset & Confidence": "mindset|confidence|fear|motivat",
    "Marketing Execution": "content|social|instagram|tiktok|ads|marketing",
}


def survey_goal_classes(responses: DataFrame) -> DataFrame:
    """Primary goal and primary obstacle in each response's free-text struggle."""
    text = F.lower("struggle")

    def first_hit(classes: dict[str, str]) -> F.Column:
        out = F.when(text.isNull(), F.lit(None).cast("string"))
        for name, parts in classes.items():
            out = out.when(text.rlike(f"(?s){parts}"), name)
        return out.otherwise("Other / Unclassified")

    return responses.select("response_id", "struggle", first_hit(GOALS).alias("primary_goal"), first_hit(OBSTACLES).alias("primary_obstacle"))


def survey_answers(survey_current: DataFrame) -> DataFrame:
    """One row per response and field; a field repeated in one response keeps the last element."""
    p = parsed_responses(survey_current)
    items = p.select(F.col("entity_id").alias("response_id"), F.posexplode("p.answers").alias("pos", "a"))
    last = items.groupBy("response_id", F.col("a.field.id").alias("field_id")).agg(F.max_by("a", "pos").alias("a"))
    a = F.col("a")
    return last.select(
        "response_id",
        "field_id",
        a.field.ref.alias("field_ref"),
        a.field.title.alias("field_title"),
        a["type"].alias("answer_type"),
        answer_value(a).alias("value"),
    )
