"""Landed raw tables: explicit schemas, keys and version orderings.

Every source lands as envelope rows: typed keys and times plus one JSON payload.
Schemas are declared, never inferred, because the same payload field can change
shape between rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, B, D, L = T.StringType(), T.TimestampType(), T.BooleanType(), T.DateType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class RawTable:
    """A landed table: its schema, the key of one source entity and the order of its versions.

    ``version_order`` lists columns compared in turn, greatest wins, NULL below any value;
    ``payload_json`` is always the last tie-break so the winner is deterministic.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    version_order: tuple[str, ...]


CRM_RAW = RawTable(
    "crm_raw",
    _schema(
        ("entity_type", S), ("entity_id", S), ("location_id", S), ("event_ts", TS),
        ("updated_at_ts", TS), ("ingested_at", TS), ("source", S), ("payload_json", S),
        ("backfill_run_id", S), ("is_backfill", B), ("partition_date", D),
    ),
    ("entity_type", "entity_id", "location_id"),
    ("updated_at_ts", "event_ts", "ingested_at", "payload_json"),
)

BOOKING_RAW = RawTable(
    "booking_raw",
    _schema(
        ("entity_type", S), ("entity_id", S), ("parent_id", S), ("organization_uri", S),
        ("user_uri", S), ("event_ts", TS), ("updated_at_ts", TS), ("ingested_at", TS),
        ("source", S), ("payload_json", S), ("backfill_run_id", S), ("is_backfill", B),
        ("partition_date", D),
    ),
    ("entity_type", "entity_id"),
    ("updated_at_ts", "event_ts", "ingested_at", "payload_json"),
)

CARD_RAW = RawTable(
    "card_raw",
    _schema(
        ("object_type", S), ("object_id", S), ("event_ts", TS), ("ingested_at", TS),
        ("source", S), ("payload_json", S), ("backfill_run_id", S), ("is_backfill", B),
    ),
    ("object_type", "object_id"),
    ("event_ts", "ingested_at", "payload_json"),
)

CHECKOUT_RAW = RawTable(
    "checkout_raw",
    _schema(
        ("transaction_id", S), ("endpoint", S), ("event_ts", TS), ("ingested_at", TS),
        ("source", S), ("payload_json", S), ("backfill_run_id", S), ("is_backfill", B),
    ),
    ("transaction_id",),
    ("event_ts", "ingested_at", "payload_json"),
)

SURVEY_RAW = RawTable(
    "survey_raw",
    _schema(
        ("entity_type", S), ("entity_id", S), ("event_ts", TS), ("updated_at_ts", TS),
        ("ingested_at", TS), ("source", S), ("payload_json", S), ("backfill_run_id", S),
        ("is_backfill", B),
    ),
    ("entity_type", "entity_id"),
    ("updated_at_ts", "event_ts", "ingested_at", "payload_json"),
)

MEETING_RAW = RawTable(
    "meeting_raw",
    _schema(
        ("entity_type", S), ("entity_id", S), ("workspace_id", S), ("team_id", S),
        ("title", S), ("event_ts", TS), ("ended_at_ts", TS), ("updated_at_ts", TS),
        ("ingested_at", TS), ("source", S), ("payload_json", S), ("backfill_run_id", S),
        ("is_backfill", B), ("partition_date", D),
    ),
    ("entity_type", "workspace_id", "entity_id"),
    ("updated_at_ts", "event_ts", "ingested_at", "payload_json"),
)

BOOKING_WEBHOOKS = RawTable(
    "booking_webhooks",
    _schema(
        ("webhook_event_id", S), ("webhook_event_type", S), ("scheduled_event_id", S),
        ("invitee_id", S), ("delivery_ts", TS), ("event_created_ts", TS), ("ingested_at", TS),
        ("source", S), ("payload_json", S), ("headers_json", S),
    ),
    ("webhook_event_id",),
    ("ingested_at", "payload_json"),
)

MEETING_REVIEWS = RawTable(
    "meeting_reviews",
    _schema(
        ("call_id", S), ("reviewed_label", S), ("reviewed_by", S), ("reviewed_at", TS),
        ("review_notes", S), ("is_high_impact", B), ("label_source", S),
    ),
    ("call_id",),
    ("reviewed_at", "reviewed_label"),
)

LOAD_LEDGER = RawTable(
    "load_ledger",
    _schema(
        ("run_id", S), ("entity_type", S), ("location_id", S), ("status", S),
        ("next_cursor", S), ("pages_processed", L), ("rows_written", L), ("started_at", TS),
        ("updated_at", TS), ("error_text", S),
    ),
    ("run_id", "entity_type", "location_id"),
    ("updated_at",),
)

REP_ROSTER = RawTable(
    "rep_roster",
    _schema(("user_id", S), ("first_name", S), ("last_name", S), ("email", S), ("role", S)),
    ("user_id",),
    (),
)

OFFER_RULES = RawTable(
    "offer_rules",
    _schema(
        ("rule_type", S), ("rule_value", S), ("canonical_offer", S), ("mapping_priority", L),
        ("is_regex", B), ("notes", S),
    ),
    ("rule_type", "rule_value"),
    (),
)

FUNNEL_TAXONOMY = RawTable(
    "funnel_taxonomy",
    _schema(
        ("pipeline_id", S), ("pipeline_name", S), ("lead_magnet_reporting_name", S),
        ("lead_magnet_category", S), ("lead_magnet_offer_type", S), ("taxonomy_confidence", S),
        ("is_lead_magnet", B), ("is_booking_pipeline", B), ("is_sales_pipeline", B),
        ("is_excluded", B), ("is_active", B),
    ),
    ("pipeline_id",),
    (),
)

ROUTING_RAW = RawTable("routing_raw", BOOKING_RAW.schema, BOOKING_RAW.key, BOOKING_RAW.version_order)

AD_SPEND = RawTable(
    "ad_spend",
    _schema(
        ("report_date", D), ("platform", S), ("ad_campaign_id", S), ("utm_source", S), ("utm_campaign", S),
        ("spend_minor", L), ("impressions", L), ("clicks", L), ("ingested_at", TS),
    ),
    ("report_date", "platform", "ad_campaign_id"),
    ("ingested_at", "spend_minor", "utm_campaign", "utm_source"),
)

REP_HISTORY = RawTable(
    "rep_history",
    _schema(
        ("user_id", S), ("name", S), ("role", S), ("team", S), ("is_active", B), ("valid_from", TS), ("valid_to", TS),
        ("updated_at", TS),
    ),
    ("user_id", "valid_from"),
    ("updated_at",),
)

CAMPAIGN_RULES = RawTable(
    "campaign_rules",
    _schema(
        ("rule_order", L), ("campaign_class", S), ("match_on", S), ("pattern", S), ("is_regex", B),
        ("source_description", S), ("is_paid", B),
    ),
    ("rule_order", "campaign_class", "match_on", "pattern"),
    (),
)

RAW_TABLES: dict[str, RawTable] = {
    t.name: t
    for t in (
        CRM_RAW, BOOKING_RAW, CARD_RAW, CHECKOUT_RAW, SURVEY_RAW, MEETING_RAW,
        BOOKING_WEBHOOKS, MEETING_REVIEWS, LOAD_LEDGER, REP_ROSTER, OFFER_RULES, FUNNEL_TAXONOMY,
        ROUTING_RAW, AD_SPEND, REP_HISTORY, CAMPAIGN_RULES,
    )
}

# The six landing tables that carry source entities with versions.
LANDING_TABLES = ("crm_raw", "booking_raw", "card_raw", "checkout_raw", "survey_raw", "meeting_raw")


def table_path(raw_dir: str, name: str) -> str:
    """Location of one raw table inside a folder of landed tables."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    table = RAW_TABLES[name]
    return spark.read.schema(table.schema).parquet(table_path(raw_dir, name))
