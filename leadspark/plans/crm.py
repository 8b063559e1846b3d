"""Typed CRM tables from current CRM envelope rows.

Each function takes the current CRM rows (one newest version per
``(entity_type, entity_id, location_id)``), filters one entity type before the
payload is parsed, parses the payload once with an explicit schema and drops it.
Fields that change shape between rows (an owner given as an id or as an object,
values given as text or numbers) are read as text and typed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions import cleaning as C
from leadspark.functions.times import epoch_millis, parse_event_time


def _text_schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _parsed(current: DataFrame, entity_type: str, schema: T.StructType) -> DataFrame:
    return current.where(F.col("entity_type") == entity_type).withColumn("p", F.from_json("payload_json", schema))


def _string_array(c) -> F.Column:
    """An array of text from a JSON array, or a one-element array from a scalar."""
    v = C.strip_all(c)
    return F.when(v.startswith("["), F.from_json(v, T.ArrayType(T.StringType()))).when(
        c.isNotNull(), F.array(c)
    )


CONTACT_SCHEMA = _text_schema(
    "id", "locationId", "location_id", "email", "phone", "firstName", "first_name", "lastName", "last_name",
    "source", "utmSource", "utm_source", "utmMedium", "utm_medium", "utmCampaign", "utm_campaign",
    "assignedTo", "assigned_to", "dateAdded", "date_added", "tags", "customFields",
)


def stage_contacts(current: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per current contact with names, owner, UTM, sorted tags and identity keys.

    camelCase keys win over snake_case. ``first_seen_at`` / ``last_seen_at`` span
    every landed version of the contact (``raw``), via one grouped aggregate.
    """
    p = _parsed(current, "contact", CONTACT_SCHEMA)
    j = F.col("p")
    email = C.email_norm(F.coalesce(j.email, F.lit(None)))
    tags = _string_array(j.tags)
    staged = p.select(
        "location_id",
        F.col("entity_id").alias("contact_id"),
        C.blank_to_null(F.coalesce(j.firstName, j.first_name)).alias("first_name"),
        C.blank_to_null(F.coalesce(j.lastName, j.last_name)).alias("last_name"),
        email.alias("email_norm"),
        C.phone_last10(j.phone).alias("phone_last10"),
        C.json_owner_id(F.coalesce(j.assignedTo, j.assigned_to)).alias("owner_id"),
        F.coalesce(j.utmSource, j.utm_source).alias("utm_source"),
        F.coalesce(j.utmMedium, j.utm_medium).alias("utm_medium"),
        F.coalesce(j.utmCampaign, j.utm_campaign).alias("utm_campaign"),
        F.when(tags.isNotNull(), F.array_sort(F.filter(tags, lambda t: t.isNotNull()))).alias("tags"),
        parse_event_time(F.coalesce(j.dateAdded, j.date_added)).alias("date_added"),
        j.phone.alias("phone_raw"),
        j.source.alias("lead_source"),
    )
    staged = (
        staged.withColumn("email_canon", C.email_canon("email_norm"))
        .withColumn("name_norm", C.name_norm("first_name", "last_name"))
    )
    seen = (
        raw.where(F.col("entity_type") == "contact")
        .groupBy("location_id", F.col("entity_id").alias("contact_id"))
        .agg(F.min("ingested_at").alias("first_seen_at"), F.max("ingested_at").alias("last_seen_at"))
    )
    return staged.join(seen, ["location_id", "contact_id"], "left").select(
        "location_id", "contact_id", "first_name", "last_name", "email_norm", "email_canon", "phone_last10",
        "name_norm", "owner_id", "utm_source", "utm_medium", "utm_campaign", "tags", "date_added",
        "first_seen_at", "last_seen_at", "phone_raw", "lead_source",
    )


STAGE_CONTACT_COLUMNS = (
    "location_id", "contact_id", "first_name", "last_name", "email_norm", "email_canon", "phone_last10",
    "name_norm", "owner_id", "utm_source", "utm_medium", "utm_campaign", "tags", "date_added",
    "first_seen_at", "last_seen_at",
)


PIPELINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("showInFunnel", T.StringType()),
        T.StructField(
            "stages",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("position", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def funnel_stages(current: DataFrame) -> DataFrame:
    """One row per stage of each current pipeline, flagging booked stages."""
    p = _parsed(current, "pipeline", PIPELINE_SCHEMA)
    stages = p.select(
        "location_id",
        F.col("entity_id").alias("pipeline_id"),
        F.col("p.name").alias("pipeline_name"),
        C.to_bool_flag(F.col("p.showInFunnel")).alias("show_in_funnel"),
        F.explode(F.col("p.stages")).alias("s"),
    )
    name = F.col("s.name")
    return stages.select(
        "location_id",
        "pipeline_id",
        "pipeline_name",
        "show_in_funnel",
        F.col("s.id").alias("stage_id"),
        name.alias("stage_name"),
        F.col("s.position").try_cast("int").alias("position"),
        (F.lower(name).contains("booked") | name.isin("Set", "Set/Triage")).alias("is_booked_stage"),
    )


OPPORTUNITY_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (
        "id", "contactId", "pipelineId", "pipelineStageId", "status", "monetaryValue", "effectiveProbability",
        "assignedTo", "name", "createdAt", "updatedAt", "lastStageChangeAt", "lastStatusChangeAt",
    )]
    + [
        T.StructField(
            "attributions",
            T.ArrayType(T.StructType([T.StructField("utmSource", T.StringType()), T.StructField("isFirst", T.StringType())])),
        )
    ]
)


def parse_opportunities(current: DataFrame) -> DataFrame:
    """Typed opportunity columns without pipeline names."""
    p = _parsed(current, "opportunity", OPPORTUNITY_SCHEMA)
    j = F.col("p")
    first_attr = F.get(F.filter(j.attributions, lambda a: C.to_bool_flag(a.isFirst) == F.lit(True)), 0)
    return p.select(
        "location_id",
        F.col("entity_id").alias("opportunity_id"),
        j.contactId.alias("contact_id"),
        j.pipelineId.alias("pipeline_id"),
        j.pipelineStageId.alias("stage_id"),
        C.lower_trim(j.status).alias("status"),
        C.try_number(j.monetaryValue).alias("amount"),
        C.try_number(j.effectiveProbability).alias("probability"),
        C.json_owner_id(j.assignedTo).alias("owner_id"),
        parse_event_time(j.createdAt).alias("created_at"),
        parse_event_time(j.updatedAt).alias("updated_at"),
        parse_event_time(j.lastStageChangeAt).alias("last_stage_change_at"),
        parse_event_time(j.lastStatusChangeAt).alias("last_status_change_at"),
        first_attr.utmSource.alias("first_attribution_source"),
        "ingested_at",
    )


def pipeline_names(stages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pipeline_id -> name, stage_id -> name) lookups, one row per id."""
    pipes = stages.groupBy("pipeline_id").agg(F.max("pipeline_name").alias("pipeline_name"))
    stage_names = stages.groupBy("pipeline_id", "stage_id").agg(F.max("stage_name").alias("stage_name"))
    return pipes, stage_names


def stage_opportunities(current: DataFrame, stages: DataFrame) -> DataFrame:
    """Typed opportunities with pipeline and stage names from the current pipelines."""
    opps = parse_opportunities(current)
    pipes, stage_names = pipeline_names(stages)
    out = opps.join(pipes, "pipeline_id", "left").join(stage_names, ["pipeline_id", "stage_id"], "left")
    return out.select(
        "location_id", "opportunity_id", "contact_id", "pipeline_id", "pipeline_name", "stage_id", "stage_name",
        "status", "amount", "probability", "owner_id", "created_at", "updated_at", "last_stage_change_at",
        "last_status_change_at", "first_attribution_source",
    )


ACTIVITY_SCHEMA = _text_schema(
    "id", "contactId", "conversationId", "direction", "messageType", "status", "dateAdded", "duration", "userId",
    "source", "from", "to", "body",
)

CONVERSATION_SCHEMA = _text_schema(
    "id", "contactId", "assignedTo", "email", "lastMessageType", "lastMessageDirection", "lastMessageDate",
    "lastManualMessageDate",
)


def stage_conversations(current: DataFrame) -> DataFrame:
    """Current conversation threads with their last and last manual message times."""
    p = _parsed(current, "conversation", CONVERSATION_SCHEMA)
    j = F.col("p")
    return p.select(
        "location_id",
        F.col("entity_id").alias("conversation_id"),
        j.contactId.alias("contact_id"),
        C.json_owner_id(j.assignedTo).alias("owner_id"),
        C.email_norm(j.email).alias("email_norm"),
        epoch_millis(j.lastMessageDate).alias("last_message_at"),
        epoch_millis(j.lastManualMessageDate).alias("thread_last_manual_at"),
    )


def stage_messages(current: DataFrame, conversations: DataFrame) -> DataFrame:
    """Typed messages; message_type lower-cased with a leading ``type_`` removed."""
    p = _parsed(current, "message", ACTIVITY_SCHEMA)
    j = F.col("p")
    msgs = p.select(
        "location_id",
        F.col("entity_id").alias("message_id"),
        C.blank_to_null(j.contactId).alias("contact_id"),
        j.conversationId.alias("conversation_id"),
        C.lower_trim(j.direction).alias("direction"),
        F.regexp_replace(C.lower_trim(j.messageType), r"^type_", "").alias("message_type"),
        C.lower_trim(j.status).alias("status"),
        j.userId.alias("user_id"),
        j.source.alias("source"),
        parse_event_time(j.dateAdded).alias("sent_at"),
    )
    threads = conversations.groupBy("conversation_id").agg(F.max("thread_last_manual_at").alias("thread_last_manual_at"))
    return msgs.join(threads, "conversation_id", "left").select(
        "location_id", "message_id", "contact_id", "conversation_id", "direction", "message_type", "status",
        "user_id", "source", "sent_at", "thread_last_manual_at",
    )


# Call statuses that mean a person picked up.
CONNECTED_STATUSES = ("answered", "completed")


def parse_calls(current: DataFrame) -> DataFrame:
    """Every current call with typed fields (any direction, any completeness)."""
    p = _parsed(current, "call", ACTIVITY_SCHEMA)
    j = F.col("p")
    status = C.lower_trim(j.status)
    return p.select(
        "location_id",
        F.col("entity_id").alias("call_id"),
        C.blank_to_null(j.contactId).alias("contact_id"),
        C.lower_trim(j.direction).alias("direction"),
        status.alias("status"),
        F.coalesce(status.isin(*CONNECTED_STATUSES), F.lit(False)).alias("connected"),
        j.userId.alias("user_id"),
        j.source.alias("source"),
        C.phone_last10(j["from"]).alias("from_last10"),
        j["from"].alias("from_number"),
        parse_event_time(j.dateAdded).alias("called_at"),
        C.try_number(j.duration).try_cast("long").alias("duration_s"),
        "event_ts",
    )


def stage_calls(current: DataFrame) -> DataFrame:
    """Outbound calls with a contact and a parseable time."""
    calls = parse_calls(current)
    return calls.where(
        F.col("contact_id").isNotNull() & F.col("called_at").isNotNull() & F.col("direction").contains("out")
    ).select(
        "location_id", "call_id", "contact_id", "direction", "status", "connected", "user_id", "source",
        "from_last10", "called_at", "duration_s",
    )


FORM_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (
        "id", "formId", "contactId", "name", "email", "createdAt", "utmSource", "utmMedium", "utmCampaign",
        "utm_source", "utm_medium", "utm_campaign",
    )]
    + [
        T.StructField(
            "others",
            T.StructType(
                [
                    T.StructField(
                        "eventData",
                        T.StructType(
                            [
                                T.StructField("page", T.StructType([T.StructField("url", T.StringType())])),
                                T.StructField("referrer", T.StringType()),
                                T.StructField("url_params", T.MapType(T.StringType(), T.StringType())),
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)


def stage_form_submissions(current: DataFrame) -> DataFrame:
    """Typed submissions: UTM from the payload, then URL parameters, then the page URL."""
    p = _parsed(current, "form_submission", FORM_SCHEMA)
    j = F.col("p")
    ev = j.others.eventData
    url = ev.page.url
    params = ev.url_params

    def utm(name: str, camel: str):
        return C.first_present(F.coalesce(j[camel], j[f"utm_{name}"]), params[f"utm_{name}"], C.url_param(url, f"utm_{name}"))

    return p.select(
        "location_id",
        F.col("entity_id").alias("submission_id"),
        j.formId.alias("form_id"),
        j["name"].alias("form_name"),
        C.blank_to_null(j.contactId).alias("contact_id"),
        parse_event_time(j.createdAt).alias("submitted_at"),
        C.strip_tracking(url).alias("landing_url"),
        ev.referrer.alias("referrer"),
        utm("source", "utmSource").alias("utm_source"),
        utm("medium", "utmMedium").alias("utm_medium"),
        utm("campaign", "utmCampaign").alias("utm_campaign"),
        C.email_norm(j.email).alias("email_norm"),
    )


STAGE_FORM_COLUMNS = (
    "location_id", "submission_id", "form_id", "form_name", "contact_id", "submitted_at", "landing_url",
    "referrer", "utm_source", "utm_medium", "utm_campaign",
)


TASK_SCHEMA = _text_schema(
    "id", "contactId", "assignedTo", "userId", "title", "body", "dueDate", "completed", "dateCompleted", "dateAdded",
)


def stage_tasks(current: DataFrame) -> DataFrame:
    p = _parsed(current, "task", TASK_SCHEMA)
    j = F.col("p")
    return p.select(
        "location_id",
        F.col("entity_id").alias("task_id"),
        j.contactId.alias("contact_id"),
        C.json_owner_id(j.assignedTo).alias("user_id"),
        j.title.alias("title"),
        parse_event_time(j.dueDate).alias("due_at"),
        F.coalesce(C.to_bool_flag(j.completed), F.lit(False)).alias("completed"),
        parse_event_time(j.dateCompleted).alias("completed_at"),
        parse_event_time(j.dateAdded).alias("created_at"),
        "event_ts",
    )


def stage_notes(current: DataFrame) -> DataFrame:
    p = _parsed(current, "note", TASK_SCHEMA)
    j = F.col("p")
    return p.select(
        "location_id",
        F.col("entity_id").alias("note_id"),
        j.contactId.alias("contact_id"),
        j.userId.alias("user_id"),
        F.length(j.body).alias("body_chars"),
        parse_event_time(j.dateAdded).alias("created_at"),
        "event_ts",
    )


USER_SCHEMA = _text_schema("id", "name", "firstName", "lastName", "email", "phone", "roles", "deleted")


def user_fields(p: DataFrame) -> list:
    """Tracked user attributes from a parsed user payload column ``p``."""
    j = F.col("p")
    full = C.blank_to_null(F.concat_ws(" ", C.blank_to_null(j.firstName), C.blank_to_null(j.lastName)))
    roles = C.strip_all(j.roles)
    role = F.when(roles.startswith("{"), F.get_json_object(roles, "$.role")).otherwise(roles)
    return [
        F.coalesce(C.blank_to_null(j["name"]), full).alias("name"),
        C.blank_to_null(j.firstName).alias("first_name"),
        C.blank_to_null(j.lastName).alias("last_name"),
        C.email_norm(j.email).alias("email"),
        j.phone.alias("phone"),
        C.lower_trim(role).alias("role"),
        (~F.coalesce(C.to_bool_flag(j.deleted), F.lit(False))).alias("is_active"),
    ]


def stage_users(current: DataFrame) -> DataFrame:
    """One row per current user id (newest version over tenants)."""
    from leadspark.operators.ranking import latest_by_key

    users = current.where(F.col("entity_type") == "user")
    users = latest_by_key(users, ["entity_id"], ["updated_at_ts", "event_ts", "ingested_at", "payload_json"])
    p = users.withColumn("p", F.from_json("payload_json", USER_SCHEMA))
    fields = user_fields(p)
    return p.select(F.col("entity_id").alias("user_id"), *fields).select(
        "user_id", "name", "first_name", "last_name", "email", "phone", "role", "is_active"
    )


CUSTOM_FIELD_DEF_SCHEMA = _text_schema("id", "name", "fieldKey", "dataType")
CUSTOM_VALUES_SCHEMA = _text_schema("customFields")


def custom_field_types(current: DataFrame) -> DataFrame:
    """``field_id, data_type`` of each current field definition (newest version over tenants)."""
    from leadspark.operators.ranking import latest_by_key

    defs = _parsed(current, "custom_field", CUSTOM_FIELD_DEF_SCHEMA).select(
        F.col("entity_id").alias("field_id"), F.upper(C.strip_all(F.col("p.dataType"))).alias("data_type"), "ingested_at",
        "updated_at_ts", "event_ts", "payload_json",
    )
    return latest_by_key(defs, ["field_id"], ["updated_at_ts", "event_ts", "ingested_at", "payload_json"]).select("field_id", "data_type")


def contact_custom_fields(current: DataFrame) -> DataFrame:
    """Long table of contact custom field values typed by the field definition."""
    defs = custom_field_types(current)
    item = T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())]))
    contacts = current.where(F.col("entity_type") == "contact").select(
        "location_id", F.col("entity_id").alias("contact_id"),
        F.from_json(F.get_json_object("payload_json", "$.customFields"), item).alias("fields"),
    )
    exploded = contacts.select("location_id", "contact_id", F.posexplode("fields").alias("pos", "f")).where(
        F.col("f.id").isNotNull()
    )
    # Last element wins when a field id repeats inside one payload.
    last = exploded.groupBy("location_id", "contact_id", F.col("f.id").alias("field_id")).agg(
        F.max_by(F.col("f.value"), F.col("pos")).alias("raw_value")
    )
    # No broadcast hint: nothing bounds the definition table, so adaptive execution
    # broadcasts it only when its measured size is under the session threshold.
    typed = last.join(defs, "field_id", "left")
    dt = F.col("data_type")
    v = F.col("raw_value")
    is_number = dt.isin("NUMERICAL", "MONETARY")
    is_date = dt == "DATE"
    is_array = dt.isin("CHECKBOX", "FILE_UPLOAD")
    return typed.select(
        "location_id",
        "contact_id",
        "field_id",
        "data_type",
        F.when(~(is_number | is_date | is_array) | dt.isNull(), v).alias("value_text"),
        F.when(is_number, C.try_number(v)).alias("value_number"),
        F.when(is_date, epoch_millis(v)).alias("value_date"),
        F.when(is_array, _string_array(v)).alias("value_array"),
    )
