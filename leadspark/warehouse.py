"""The warehouse: every table of the funnel built lazily from one folder of landed tables.

``Warehouse(spark, raw_dir)`` reads the landed tables with their declared schemas
and exposes each derived table as an attribute. Attributes are DataFrames defined
once per warehouse, so Catalyst sees one plan per output.

Shared staging tables (contacts, opportunities, calls, messages, invitees,
meetings, identity matches, payments, speed to lead) feed many branches of one
output: a wide mart joins contacts to several bridges that were themselves built
from contacts. Left lazy, each branch would parse and deduplicate the landed JSON
again, shuffling the largest landed table once per branch. With ``reuse`` on, such
a table is written once to the shared checkpoint folder the first time it is used,
and every branch scans that typed copy instead. Narrow outputs leave it off: for
them the extra write costs more than the repeated parse.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.plans import campaigns, links, marts, routing, wide, attribution, bookings, crm, identity, meetings, meetings_stage, payments, reports, revenue, speed, surveys
from leadspark.session import materialize
from leadspark.sources import raw as R
from leadspark.sources.current import current_versions


class Warehouse:
    """Lazy tables over the landed tables in ``raw_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        as_of=None,
        tables: dict[str, DataFrame] | None = None,
        reuse: bool = False,
    ):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self._as_of = as_of
        self._tables = dict(tables or {})
        self.reuse = reuse
        self.stored: dict[str, Callable[[], DataFrame]] = {}

    def __getattribute__(self, name: str):
        """Tables in ``stored`` are read from there when first asked for, and not derived."""
        own = object.__getattribute__(self, "__dict__")
        if name in own.get("stored", ()) and name not in own:
            own[name] = own["stored"][name]()
        return object.__getattribute__(self, name)

    def _shared(self, df: DataFrame) -> DataFrame:
        """A table several branches read: written once when ``reuse`` is on, else left lazy."""
        return materialize(df) if self.reuse else df

    # ----------------------------------------------------------------- landed tables
    def raw(self, name: str) -> DataFrame:
        """A landed table: the given replacement (for example rows streamed so far), else the file."""
        if name in self._tables:
            return self._tables[name]
        return R.read_raw(self.spark, self.raw_dir, name)

    @cached_property
    def crm_raw(self) -> DataFrame:
        return self.raw("crm_raw")

    @cached_property
    def booking_raw(self) -> DataFrame:
        return self.raw("booking_raw")

    @cached_property
    def card_raw(self) -> DataFrame:
        return self.raw("card_raw")

    @cached_property
    def checkout_raw(self) -> DataFrame:
        return self.raw("checkout_raw")

    @cached_property
    def survey_raw(self) -> DataFrame:
        return self.raw("survey_raw")

    @cached_property
    def meeting_raw(self) -> DataFrame:
        return self.raw("meeting_raw")

    @cached_property
    def booking_webhooks(self) -> DataFrame:
        return self.raw("booking_webhooks")

    @cached_property
    def meeting_reviews(self) -> DataFrame:
        return self.raw("meeting_reviews")

    @cached_property
    def load_ledger(self) -> DataFrame:
        return self.raw("load_ledger")

    @cached_property
    def rep_roster(self) -> DataFrame:
        return self.raw("rep_roster")

    @cached_property
    def offer_rules(self) -> DataFrame:
        return self.raw("offer_rules")

    @cached_property
    def funnel_taxonomy(self) -> DataFrame:
        return self.raw("funnel_taxonomy")

    @cached_property
    def as_of(self):
        """Reference time of period reports: the given value, else the newest landed ingest time."""
        if self._as_of is not None:
            return F.lit(self._as_of).cast("timestamp")
        return F.lit(self.newest_ingest)

    @cached_property
    def newest_ingest(self):
        """Newest ingest time over the landing tables (one small aggregate job)."""
        newest = None
        for name in R.LANDING_TABLES:
            value = self.raw(name).agg(F.max("ingested_at")).first()[0]
            if value is not None and (newest is None or value > newest):
                newest = value
        return newest

    # ---------------------------------------------------------------- current tables
    @cached_property
    def crm_current(self) -> DataFrame:
        return current_versions(self.crm_raw, R.CRM_RAW)

    @cached_property
    def booking_current(self) -> DataFrame:
        return current_versions(self.booking_raw, R.BOOKING_RAW)

    @cached_property
    def card_current(self) -> DataFrame:
        return current_versions(self.card_raw, R.CARD_RAW)

    @cached_property
    def checkout_current(self) -> DataFrame:
        return current_versions(self.checkout_raw, R.CHECKOUT_RAW)

    @cached_property
    def survey_current(self) -> DataFrame:
        return current_versions(self.survey_raw, R.SURVEY_RAW)

    @cached_property
    def meeting_current(self) -> DataFrame:
        return current_versions(self.meeting_raw, R.MEETING_RAW)

    # --------------------------------------------------------------------- CRM staging
    @cached_property
    def contacts(self) -> DataFrame:
        return self._shared(crm.stage_contacts(self.crm_current, self.crm_raw))

    @cached_property
    def stage_contacts(self) -> DataFrame:
        return self.contacts.select(*crm.STAGE_CONTACT_COLUMNS)

    @cached_property
    def funnel_stages(self) -> DataFrame:
        return crm.funnel_stages(self.crm_current)

    @cached_property
    def opportunities(self) -> DataFrame:
        return self._shared(crm.stage_opportunities(self.crm_current, self.funnel_stages))

    @cached_property
    def conversations(self) -> DataFrame:
        return crm.stage_conversations(self.crm_current)

    @cached_property
    def messages(self) -> DataFrame:
        return self._shared(crm.stage_messages(self.crm_current, self.conversations))

    @cached_property
    def all_calls(self) -> DataFrame:
        return self._shared(crm.parse_calls(self.crm_current))

    @cached_property
    def calls(self) -> DataFrame:
        return crm.stage_calls(self.crm_current)

    @cached_property
    def form_submissions(self) -> DataFrame:
        return self._shared(crm.stage_form_submissions(self.crm_current))

    @cached_property
    def stage_form_submissions(self) -> DataFrame:
        return self.form_submissions.select(*crm.STAGE_FORM_COLUMNS)

    @cached_property
    def tasks(self) -> DataFrame:
        return crm.stage_tasks(self.crm_current)

    @cached_property
    def notes(self) -> DataFrame:
        return crm.stage_notes(self.crm_current)

    @cached_property
    def users(self) -> DataFrame:
        return crm.stage_users(self.crm_current)

    @cached_property
    def contact_custom_fields(self) -> DataFrame:
        return crm.contact_custom_fields(self.crm_current)

    # ----------------------------------------------------------------- other staging
    @cached_property
    def stage_bookings(self) -> DataFrame:
        return bookings.stage_bookings(self.booking_current)

    @cached_property
    def invitees(self) -> DataFrame:
        """Every current invitee with its event and event type."""
        return self._shared(bookings.invitees_with_events(self.booking_current))

    @cached_property
    def event_types(self) -> DataFrame:
        return bookings.parse_event_types(self.booking_current)

    @cached_property
    def invitee_lifecycle(self) -> DataFrame:
        return bookings.invitee_lifecycle(self.booking_webhooks, self.booking_current)

    @cached_property
    def card_payments(self) -> DataFrame:
        return payments.stage_card_payments(self.card_current)

    @cached_property
    def stage_card_payments(self) -> DataFrame:
        return self.card_payments.drop("customer_phone")

    @cached_property
    def card_refunds(self) -> DataFrame:
        return payments.card_refunds(self.card_current)

    @cached_property
    def card_disputes(self) -> DataFrame:
        return payments.card_disputes(self.card_current)

    @cached_property
    def card_invoices(self) -> DataFrame:
        return payments.card_invoices(self.card_current)

    @cached_property
    def card_subscriptions(self) -> DataFrame:
        return payments.card_subscriptions(self.card_current)

    @cached_property
    def checkout_transactions(self) -> DataFrame:
        return payments.stage_checkout_transactions(self.checkout_raw)

    @cached_property
    def checkout_refunds(self) -> DataFrame:
        return payments.checkout_refunds(self.checkout_raw)

    @cached_property
    def survey_responses(self) -> DataFrame:
        return surveys.stage_survey_responses(self.survey_current)

    @cached_property
    def survey_answers(self) -> DataFrame:
        return surveys.survey_answers(self.survey_current)

    @cached_property
    def meetings(self) -> DataFrame:
        """One row per current meeting with its participant array."""
        return self._shared(meetings_stage.parse_meetings(self.meeting_current))

    @cached_property
    def stage_meetings(self) -> DataFrame:
        return self._shared(meetings_stage.stage_meetings(self.meeting_current))

    @cached_property
    def meeting_rule_labels(self) -> DataFrame:
        return meetings_stage.meeting_rule_labels(self.meeting_current)

    # ------------------------------------------------------------------------ identity
    @cached_property
    def invitee_contact_match(self) -> DataFrame:
        return self._shared(
            identity.invitee_contact_match(self.invitees, self.contacts)
        )

    @cached_property
    def survey_contact_match(self) -> DataFrame:
        return identity.survey_contact_match(self.survey_responses, self.contacts)

    @cached_property
    def payment_contact_bridge(self) -> DataFrame:
        return self._shared(identity.payment_contact_bridge(
            self.card_payments, self.checkout_transactions, self.contacts, self.conversations
        ))

    @cached_property
    def meeting_participant_match(self) -> DataFrame:
        return self._shared(
            identity.meeting_participant_match(self.stage_meetings, self.contacts)
        )

    @cached_property
    def meeting_contacts(self) -> DataFrame:
        """Meetings with each contact matched to a participant (any confidence but none)."""
        m = self.meeting_participant_match.where(F.col("contact_id").isNotNull()).select(
            "meeting_id", "location_id", "contact_id", "confidence"
        )
        return m.join(self.meetings.select("meeting_id", "started_at", "recorder_email", "title"), "meeting_id")

    @cached_property
    def campaign_classes(self) -> DataFrame:
        return self._shared(campaigns.campaign_classes(self.contacts, self.crm_raw, self.raw("campaign_rules")))

    @cached_property
    def bookings_fact(self) -> DataFrame:
        cancellations = bookings.event_cancellations(self.booking_current)
        return links.bookings_fact(self.stage_bookings, cancellations, self.contacts, self.opportunities, self.users)

    @cached_property
    def routing_submissions(self) -> DataFrame:
        return routing.routing_submissions(current_versions(self.raw("routing_raw"), R.ROUTING_RAW))

    # --------------------------------------------------------------------- speed to lead
    @cached_property
    def lead_triggers(self) -> DataFrame:
        return speed.lead_triggers(self.form_submissions, self.invitee_contact_match, self.invitees)

    @cached_property
    def touches(self) -> DataFrame:
        return speed.outbound_touches(self.calls, self.messages)

    @cached_property
    def speed_full(self) -> DataFrame:
        return self._shared(
            speed.speed_to_lead(self.lead_triggers, self.touches)
        )

    @cached_property
    def speed_to_lead(self) -> DataFrame:
        return self.speed_full.select(*speed.SPEED_COLUMNS)

    @cached_property
    def follow_up(self) -> DataFrame:
        """Per trigger: first attempt, first connection, first human response and first automated touch."""
        return wide.follow_up_steps(self.lead_triggers, self.touches)

    @cached_property
    def setter_attribution(self) -> DataFrame:
        return speed.setter_attribution(self.speed_full, self.all_calls, self.meeting_contacts)

    # ------------------------------------------------------------------------ revenue
    @cached_property
    def outreach_fact(self) -> DataFrame:
        return revenue.outreach_fact(self.all_calls, self.messages)

    @cached_property
    def payments(self) -> DataFrame:
        """Payments fact with payer email and phone kept for repair queues."""
        return self._shared(revenue.payments_with_identity(
            self.card_payments, self.checkout_transactions, self.payment_contact_bridge
        ))

    @cached_property
    def payments_fact(self) -> DataFrame:
        return self.payments.select(*revenue.PAYMENTS_FACT_COLUMNS)

    @cached_property
    def revenue_detail(self) -> DataFrame:
        return revenue.revenue_detail(self.payments, self.checkout_refunds, self.opportunities)

    @cached_property
    def missing_contact_queue(self) -> DataFrame:
        return revenue.missing_contact_queue(self.checkout_transactions, self.payment_contact_bridge, self.contacts)

    # ------------------------------------------------------------------------ reports
    @cached_property
    def invitee_attendance(self) -> DataFrame:
        """Current invitees with event schedule, type and attendance bucket as of ``as_of``."""
        return self.invitees.withColumn("bucket", reports.attendance_bucket(self.as_of))

    # ------------------------------------------------------------------------ meetings
    @cached_property
    def meeting_links(self) -> DataFrame:
        return meetings.meeting_contact_links(self.meeting_participant_match)

    @cached_property
    def meeting_booking_anchor(self) -> DataFrame:
        return meetings.meeting_booking_anchor(self.stage_meetings, self.invitees)

    @cached_property
    def meeting_features(self) -> DataFrame:
        """Feature rows per meeting, written once: the model fit scans them per iteration, scoring once more."""
        return materialize(self.meeting_feature_plan)

    @cached_property
    def meeting_feature_plan(self) -> DataFrame:
        return meetings.meeting_features(
            self.meetings, self.meeting_rule_labels, self.meeting_links, self.opportunities, self.meeting_booking_anchor,
            self.stage_meetings, self.invitees, self.invitee_contact_match,
        )

    @cached_property
    def meeting_training_rows(self) -> DataFrame:
        return meetings.training_rows(self.meeting_features, self.meeting_reviews)

    @cached_property
    def meeting_model(self):
        """The sales-call classifier fitted on this warehouse's labelled meetings."""
        return meetings.train_meeting_classifier(self.meeting_training_rows)

    # ------------------------------------------------------------------- attribution
    @cached_property
    def offer_resolution(self) -> DataFrame:
        return attribution.offer_resolution(self.stage_bookings, bookings.event_urls(self.booking_current), self.offer_rules)

    @cached_property
    def sales_calls(self) -> DataFrame:
        """Meetings labelled sales by rule with a matched contact, the offer of their anchoring booking."""
        sales = self.meeting_rule_labels.where(F.col("label") == "sales").select("meeting_id")
        calls = self.meeting_links.join(sales, "meeting_id", "left_semi").join(
            self.meetings.select("meeting_id", "started_at", F.lower("recorder_email").alias("closer_email")), "meeting_id"
        )
        anchors = self.meeting_booking_anchor.select("meeting_id", "event_id", "anchored")
        offers = self.offer_resolution.select("event_id", F.col("canonical_offer").alias("offer"))
        j = calls.join(anchors, "meeting_id", "left").join(offers, "event_id", "left")
        return j.select(
            "meeting_id", "location_id", "contact_id", "started_at", "closer_email",
            F.coalesce(F.col("offer"), F.lit("unknown")).alias("offer"),
            F.coalesce(F.col("anchored"), F.lit(False)).alias("booking_confirmed"),
        ).dropDuplicates(["meeting_id", "location_id", "contact_id"])

    # --------------------------------------------------------------------------- marts
    @cached_property
    def first_last_touch(self) -> DataFrame:
        return marts.first_last_touch(self.stage_form_submissions, self.contacts)

    @cached_property
    def matched_bookings(self) -> DataFrame:
        """Invitees matched to a contact by exact email, with their event."""
        return marts.matched_bookings(self.invitee_contact_match, self.invitees).join(
            self.invitees.select("invitee_id", "host_user_uri"), "invitee_id", "left"
        )

    @cached_property
    def golden_contact(self) -> DataFrame:
        return wide.golden_contact(
            self.contacts, self.first_last_touch, self.matched_bookings, self.opportunities, self.checkout_transactions,
            self.survey_contact_match, self.survey_responses, self.conversations, self.as_of,
        )

    @cached_property
    def contact_closer(self) -> DataFrame:
        return meetings.contact_closer(self.meeting_links, self.meetings, self.meeting_rule_labels)

    @cached_property
    def rep_activity_keys(self) -> DataFrame:
        """User ids seen on calls, messages and as opportunity or contact owners."""
        keys = (
            self.all_calls.select(F.col("user_id").alias("rep_key"))
            .unionByName(self.messages.select(F.col("user_id").alias("rep_key")))
            .unionByName(self.opportunities.select(F.col("owner_id").alias("rep_key")))
            .unionByName(self.contacts.select(F.col("owner_id").alias("rep_key")))
        )
        return keys.where(F.col("rep_key").isNotNull()).distinct()

    @cached_property
    def rep_directory(self) -> DataFrame:
        return marts.rep_directory(self.users, self.rep_roster, self.rep_activity_keys, self.meetings)
