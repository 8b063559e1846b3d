"""Published tables, one function each, taking ``(spark, raw_dir)``.

``raw_dir`` is a folder holding the landed tables as ``<name>.parquet``. Each
function returns a lazy DataFrame of the finished table; jobs whose purpose is to
maintain stored state (current tables, logs, histories, streams) also write it
under the session's table root (see ``leadspark.session.table_root``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

import datetime as dt
import json
import uuid
from functools import partial, reduce

from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.plans import appointments, campaigns, crm, dashboards, integrity, links, payments, routing, scorecards, surveys, marts, wide, attribution, profiles, returns, timelines, history, meetings, quality, reports, response_ranges, revenue, speed
from leadspark.operators.compare import compare_tables
from leadspark.session import materialize
from leadspark.sources import raw as R
from leadspark.sources.current import VersionedTable, append_version_log, read_if_exists, upsert_current, warehouse_dir
from leadspark.warehouse import Warehouse


def _wh(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> Warehouse:
    return published_warehouse(spark, raw_dir, as_of)


def _wide(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> Warehouse:
    """Warehouse for outputs that join many staging tables: those not published are written once."""
    return published_warehouse(spark, raw_dir, as_of, reuse=True)


# ------------------------------------------------------------------ current tables
def _current(spark: SparkSession, raw_dir: str, table: R.RawTable) -> DataFrame:
    batch = R.read_raw(spark, raw_dir, table.name)
    path = f"{warehouse_dir(spark, raw_dir)}/{table.name.replace('_raw', '')}_current"
    return upsert_current(spark, table, batch, path)


def crm_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest version of every CRM entity, kept as a versioned current table."""
    return _current(spark, raw_dir, R.CRM_RAW)


def booking_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest version of every booking entity, kept as a versioned current table."""
    return _current(spark, raw_dir, R.BOOKING_RAW)


def card_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest version of every card object, kept as a versioned current table."""
    return _current(spark, raw_dir, R.CARD_RAW)


def checkout_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest version of every checkout transaction, kept as a versioned current table."""
    return _current(spark, raw_dir, R.CHECKOUT_RAW)


def survey_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest version of every survey entity, kept as a versioned current table."""
    return _current(spark, raw_dir, R.SURVEY_RAW)


def meeting_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest version of every recorded meeting, kept as a versioned current table."""
    return _current(spark, raw_dir, R.MEETING_RAW)


# ----------------------------------------------------------------------- staging
def stage_contacts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed contacts with identity keys for matching."""
    return _wh(spark, raw_dir).stage_contacts


def stage_opportunities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed opportunities with pipeline and stage names."""
    return _wh(spark, raw_dir).opportunities


def stage_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed messages with their thread's last manual message time."""
    return _wh(spark, raw_dir).messages


def stage_calls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed outbound calls."""
    return _wh(spark, raw_dir).calls


def stage_form_submissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed form submissions with cleaned landing URL and filled UTM fields."""
    return _wh(spark, raw_dir).stage_form_submissions


def funnel_stages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per pipeline stage, flagging booked stages."""
    return _wh(spark, raw_dir).funnel_stages


def contact_custom_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contact custom field values typed by their definitions."""
    return _wh(spark, raw_dir).contact_custom_fields


def stage_bookings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per booked event with its primary invitee."""
    return _wh(spark, raw_dir).stage_bookings


def invitee_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Created and canceled invitee deliveries with the invitee's current status."""
    return _wh(spark, raw_dir).invitee_lifecycle


def stage_card_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed card charges in major units."""
    return _wh(spark, raw_dir).stage_card_payments


def stage_checkout_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed checkout transactions."""
    return _wh(spark, raw_dir).checkout_transactions


def checkout_refunds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per checkout refund."""
    return _wh(spark, raw_dir).checkout_refunds


def stage_survey_responses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed survey responses with profile answers."""
    return _wh(spark, raw_dir).survey_responses


def survey_answers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Long table of survey answers."""
    return _wh(spark, raw_dir).survey_answers


def stage_meetings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recorded meetings, one row per participant."""
    return _wh(spark, raw_dir).stage_meetings


def stage_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed CRM users."""
    return _wh(spark, raw_dir).users


def meeting_rule_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule label per recorded meeting."""
    return _wh(spark, raw_dir).meeting_rule_labels


# ------------------------------------------------------------------------ identity
def payment_contact_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every card and checkout payment linked to a contact by ordered identity tiers."""
    return _wh(spark, raw_dir).payment_contact_bridge


def invitee_contact_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Booking invitees matched to contacts by exact, then canonical email."""
    return _wh(spark, raw_dir).invitee_contact_match


def survey_contact_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Survey responses matched to contacts by email, canonical email, then phone."""
    return _wh(spark, raw_dir).survey_contact_match


def meeting_participant_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """External meeting participants matched to contacts."""
    return _wh(spark, raw_dir).meeting_participant_match


# -------------------------------------------------------------------- speed to lead
def speed_to_lead(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seconds from each lead trigger to the first outbound touch, with band and SLA flag."""
    return _wh(spark, raw_dir).speed_to_lead


def setter_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rep credited with each trigger's first touch."""
    return _wide(spark, raw_dir).setter_attribution


def speed_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily booking response times."""
    return speed.speed_daily(_wh(spark, raw_dir).speed_to_lead)


def speed_weekly_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly approximate response-time quantiles per trigger type."""
    return speed.speed_weekly_approx(_wh(spark, raw_dir).speed_to_lead)


def speed_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly response shares per setter and trigger type."""
    wh = _wide(spark, raw_dir)
    return speed.speed_weekly(wh.speed_to_lead, wh.setter_attribution)


def response_buckets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Response-time histogram per trigger type."""
    return speed.response_buckets(_wh(spark, raw_dir).speed_to_lead)


def coverage_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five-minute touch share of bookings by local weekday and hour."""
    return speed.coverage_heatmap(_wh(spark, raw_dir).speed_to_lead)


def rep_leaderboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 12 setters of the latest week."""
    wh = _wide(spark, raw_dir)
    return speed.rep_leaderboard(wh.speed_to_lead, wh.setter_attribution)


# ------------------------------------------------------------------------ revenue
def outreach_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Human outbound touches: non-workflow calls and texts in manually worked threads."""
    return _wide(spark, raw_dir).outreach_fact


def payments_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Card and checkout payments in major units with their identity match."""
    return _wh(spark, raw_dir).payments_fact


def revenue_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every paid payment with net after checkout refunds, closer and quality flag."""
    return _wh(spark, raw_dir).revenue_detail


def booking_to_call_speed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whole minutes from each matched booking to the contact's first outbound call."""
    wh = _wh(spark, raw_dir)
    return revenue.booking_to_call_speed(wh.invitee_contact_match, wh.invitees, wh.calls)


def top_unmatched_payers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 50 paid payers without a contact, by revenue."""
    return revenue.top_unmatched_payers(_wh(spark, raw_dir).payments)


def match_rate_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of payments matched to a contact per platform, graded against floors."""
    return revenue.match_rate_check(_wh(spark, raw_dir).payment_contact_bridge)


def payment_conservation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts and money agree between the payments fact, the bridge and revenue detail."""
    wh = _wh(spark, raw_dir)
    return revenue.payment_conservation(wh.payments_fact, wh.payment_contact_bridge, wh.revenue_detail)


def checkout_lifetime_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per checkout customer and product: first and last purchase, lifetime net, transactions."""
    return revenue.checkout_lifetime_totals(_wh(spark, raw_dir).checkout_transactions)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly gross, refunds and disputes per platform beside unified net."""
    wh = _wh(spark, raw_dir)
    return revenue.payment_reconciliation(
        wh.card_payments, wh.card_refunds, wh.card_disputes, wh.checkout_transactions, wh.payments_fact
    )


def billing_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly card billing: due, paid, collected, refunded and active-like subscriptions."""
    wh = _wh(spark, raw_dir)
    return revenue.billing_lifecycle(wh.card_invoices, wh.card_payments, wh.card_refunds, wh.card_subscriptions)


def missing_contact_queue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paid checkout buyers with no CRM contact and the action to take."""
    return _wide(spark, raw_dir).missing_contact_queue


def contact_sync_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Audit table of contact creations and links for the top 100 missing buyers."""
    wh = _wide(spark, raw_dir)
    return revenue.contact_sync_plan(wh.missing_contact_queue, wh.contacts)


# ------------------------------------------------------------------------ reports
def call_outcomes_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly dials per tenant, owner and status."""
    return reports.call_outcomes_weekly(_wide(spark, raw_dir).all_calls)


def crm_activity_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly CRM activity per tenant."""
    return reports.crm_activity_weekly(_wh(spark, raw_dir).crm_current)


def booking_status_weekly(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Weekly invitees and events per event type and attendance bucket."""
    wh = _wh(spark, raw_dir, as_of)
    return reports.booking_status_weekly(wh.invitees, wh.as_of)


def show_rate_weekly(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Weekly show rate per event type and setter."""
    wh = _wh(spark, raw_dir, as_of)
    return reports.show_rate_weekly(wh.invitees, wh.as_of)


def deal_book_health(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Open deal book per owner, pipeline, stage and status."""
    wh = _wh(spark, raw_dir, as_of)
    return reports.deal_book_health(wh.opportunities, wh.as_of)


# ------------------------------------------------------------- incremental loads and history
def _path(spark: SparkSession, raw_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, raw_dir)}/{name}"


def _last_day(wh: Warehouse) -> dt.date:
    return wh.newest_ingest.date()


def crm_version_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append-only log of every distinct CRM payload version; a repeated run appends nothing."""
    wh = _wh(spark, raw_dir)
    return append_version_log(spark, wh.crm_raw, _path(spark, raw_dir, "crm_version_log"), R.CRM_RAW.key)


def crm_changed_since(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Current CRM entities changed after each type's last completed load cursor (2 h lookback)."""
    wh = _wh(spark, raw_dir, as_of)
    return history.crm_changed_since(wh.crm_raw, wh.load_ledger, wh.as_of)


def backfill_window_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """30-day reload windows of calls and form submissions over the landed span, recorded as a table."""
    wh = _wh(spark, raw_dir)
    span = wh.crm_raw.agg(F.min("partition_date").alias("a"), F.max("partition_date").alias("b")).first()
    plan = history.backfill_window_plan(wh.crm_raw, wh.load_ledger, span["a"], span["b"] + dt.timedelta(days=1))
    return VersionedTable(spark, _path(spark, raw_dir, "backfill_plan")).commit(plan)


def pending_invitee_loads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Booked events whose invitee lists still need loading, oldest first."""
    wh = _wh(spark, raw_dir)
    return history.pending_invitee_loads(wh.booking_raw, wh.load_ledger)


def opportunity_daily_snapshot(spark: SparkSession, raw_dir: str, day: dt.date | None = None) -> DataFrame:
    """Snapshot of every current opportunity for one day (default: the last landed day).

    Writes into a table partitioned by snapshot_date, replacing only that day's partition.
    """
    wh = _wh(spark, raw_dir)
    day = day or _last_day(wh)
    snap = history.opportunity_daily_snapshot(wh.crm_raw, wh.funnel_stages, day)
    path = _path(spark, raw_dir, "opportunity_snapshots")
    snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path)
    stored = spark.read.parquet(path).where(F.col("snapshot_date") == F.lit(day))
    return stored.select(*snap.columns)


def opportunity_setter_closer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Setter is the first owner over daily snapshots, closer the last; both fall back to the current owner."""
    wh = _wh(spark, raw_dir)
    states = history.typed_snapshot(
        history.opportunity_states(wh.crm_raw).withColumnRenamed("day", "snapshot_date"), wh.funnel_stages
    )
    return history.opportunity_setter_closer(states, wh.opportunities)


def stage_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Day-over-day stage changes over daily snapshots of the whole landed span."""
    wh = _wh(spark, raw_dir)
    snaps = history.daily_snapshots(wh.crm_raw, wh.funnel_stages, F.lit(_last_day(wh)))
    return history.stage_transitions(snaps)


def user_history_scd2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type-2 history of CRM users: directory snapshots not applied yet are merged into the stored history.

    Applied snapshots are stored beside it, so that rows which land late count whatever their ingest time. They are
    stored after the history: a run that stops in between applies the same snapshots again, which changes nothing.
    """
    snapshots = history.user_snapshots(_wh(spark, raw_dir).crm_raw)
    table = VersionedTable(spark, _path(spark, raw_dir, "user_history"))
    log = VersionedTable(spark, _path(spark, raw_dir, "user_snapshots"))
    stored, applied = table.read(), log.read()
    fresh = materialize(snapshots if applied is None else snapshots.subtract(applied))
    if stored is not None and fresh.isEmpty():
        return stored
    known = fresh if applied is None else applied.join(fresh, ["user_id", "snapshot_at"], "left_anti").unionByName(fresh)
    result = table.commit(history.user_history(known) if stored is None else history.apply_user_snapshots(stored, fresh, known))
    log.commit(known)
    return result


def volume_history(spark: SparkSession, raw_dir: str, as_of_day: dt.date | None = None) -> DataFrame:
    """Daily row counts per landing table, appending only days after the last stored day."""
    wh = _wh(spark, raw_dir)
    as_of_day = as_of_day or _last_day(wh)
    path = _path(spark, raw_dir, "volume_history")
    counts = history.daily_volume({n: wh.raw(n) for n in R.LANDING_TABLES}, F.lit(as_of_day))
    stored = read_if_exists(spark, path)
    if stored is not None:
        last = stored.groupBy("table_name").agg(F.max("day").alias("_last"))
        counts = counts.join(last, "table_name", "left").where(
            F.col("_last").isNull() | (F.col("day") > F.col("_last"))
        ).drop("_last")
    counts.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("table_name", "day", "row_count")


def volume_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Day-over-day volume changes above 10% and days below the floor, from the volume history."""
    return history.volume_drift(volume_history(spark, raw_dir))


# ------------------------------------------------------------------------ quality
def _landing(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.raw(n) for n in R.LANDING_TABLES}


def raw_constraint_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Constraint checks on raw tables, appended to the check results table."""
    wh = _wh(spark, raw_dir)
    tables = {**_landing(wh), "load_ledger": wh.load_ledger}
    results = quality.raw_constraint_checks(tables)
    run_at = F.current_timestamp()
    results.withColumn("checked_at", run_at).write.mode("append").parquet(_path(spark, raw_dir, "check_results"))
    return results


def source_freshness(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Age of the newest row per landing table against warn and fail limits."""
    wh = _wh(spark, raw_dir, as_of)
    return quality.source_freshness(_landing(wh), wh.as_of)


def ingestion_parity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct typed ids over distinct raw ids per CRM entity type and for card charges."""
    wh = _wh(spark, raw_dir)

    def raw_ids(t: str) -> DataFrame:
        return wh.crm_raw.where(F.col("entity_type") == t).select(F.col("entity_id").alias("id"))

    typed = {
        "contact": wh.stage_contacts.select(F.col("contact_id").alias("id")),
        "opportunity": wh.opportunities.select(F.col("opportunity_id").alias("id")),
        "call": wh.calls.select(F.col("call_id").alias("id")),
        "message": wh.messages.select(F.col("message_id").alias("id")),
        "conversation": wh.conversations.select(F.col("conversation_id").alias("id")),
        "form_submission": wh.stage_form_submissions.select(F.col("submission_id").alias("id")),
        "task": wh.tasks.select(F.col("task_id").alias("id")),
        "note": wh.notes.select(F.col("note_id").alias("id")),
        "user": wh.users.select(F.col("user_id").alias("id")),
        "pipeline": wh.funnel_stages.select(F.col("pipeline_id").alias("id")),
        "custom_field": crm.custom_field_types(wh.crm_current).select(F.col("field_id").alias("id")),
    }
    pairs = {t: (raw_ids(t), ids, 0.95) for t, ids in typed.items()}
    pairs["charge"] = (
        wh.card_raw.where(F.col("object_type") == "charge").select(F.col("object_id").alias("id")),
        wh.card_payments.select(F.col("charge_id").alias("id")),
        0.80,
    )
    return quality.ingestion_parity(pairs)


def load_audit(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per loader run and entity type: latest state, idle loads and duplicate raw ids."""
    wh = _wh(spark, raw_dir, as_of)
    return quality.load_audit(wh.load_ledger, wh.booking_raw, wh.as_of)


def _clock(as_of: dt.datetime | None) -> Column:
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def _published_at(spark: SparkSession, raw_dir: str) -> Column:
    """When the tables were last published, NULL if they never were."""
    return F.lit(VersionedTable(spark, _path(spark, raw_dir, "published_run")).committed_at()).cast("timestamp")


def operations_panel(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness, 7- and 30-day row counts and raw-to-mart lag per landing table."""
    wh = _wh(spark, raw_dir, as_of)
    return quality.operations_panel(_landing(wh), _published_at(spark, raw_dir), wh.as_of)


def release_gate(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Pass / warn / fail release gates over the published marts, else over marts built here; only hard failures block.

    Ages count to ``as_of``, by default the current time, so that a full stop of loading shows.
    """
    wh = published_warehouse(spark, raw_dir, as_of, reuse=True, outdated=True)
    now = _clock(as_of)
    fresh = quality.source_freshness(_landing(wh), now)
    return quality.release_gate(
        wh.payments_fact, wh.revenue_detail, wh.payment_contact_bridge, wh.invitee_contact_match, wh.speed_to_lead,
        fresh, wh.as_of, _published_at(spark, raw_dir), now=now,
    )


# ------------------------------------------------------------------------ meetings
def meeting_booking_anchor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Meetings anchored as sales calls by an external guest's booking within 72 hours."""
    return _wide(spark, raw_dir).meeting_booking_anchor


def meeting_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per meeting features for the sales-call classifier, with the weak label."""
    return _wide(spark, raw_dir).meeting_feature_plan


def _fitted_model(spark: SparkSession, raw_dir: str, wh: Warehouse):
    model = wh.meeting_model
    model.write().overwrite().save(_path(spark, raw_dir, "models/meeting_classifier"))
    return model


def meeting_classifier_train(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit the sales-call classifier (saved for scoring) and return its fitted probabilities."""
    wh = _wide(spark, raw_dir)
    model = _fitted_model(spark, raw_dir, wh)
    fitted = meetings.sales_probability(model, wh.meeting_training_rows)
    return fitted.select("meeting_id", F.col("label").cast("int").alias("label"), "label_source", "probability")


def meeting_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model probabilities and reason codes for meetings without a weak or manual label."""
    wh = _wide(spark, raw_dir)
    return meetings.meeting_scores(wh.meeting_features, wh.meeting_reviews, _fitted_model(spark, raw_dir, wh))


def meeting_review_queue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unsure model scores queued for manual review with an impact bucket."""
    wh = _wide(spark, raw_dir)
    scores = meetings.meeting_scores(wh.meeting_features, wh.meeting_reviews, _fitted_model(spark, raw_dir, wh))
    return meetings.meeting_review_queue(scores, wh.meeting_links, wh.payments_fact, wh.opportunities)


def meeting_label_resolution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Final sales-call label per meeting from anchors, progression, reviews and the model."""
    wh = _wide(spark, raw_dir)
    return meetings.meeting_label_resolution(wh.meeting_features, wh.meeting_reviews, _fitted_model(spark, raw_dir, wh))


def meeting_opportunity_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Best opportunity per matched meeting participant."""
    wh = _wh(spark, raw_dir)
    return meetings.meeting_opportunity_score(wh.meeting_participant_match, wh.meetings, wh.opportunities)


def contact_closer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per contact, the recorder of the best revenue-relevant meeting."""
    wh = _wh(spark, raw_dir)
    return meetings.contact_closer(wh.meeting_links, wh.meetings, wh.meeting_rule_labels)


def closer_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per closer: calls, sales calls, contacts reached, first and last call."""
    wh = _wh(spark, raw_dir)
    return meetings.closer_stats(wh.meetings, wh.meeting_rule_labels, wh.meeting_links)


def speed_to_close(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly hours from the first sales meeting to a won deal per closer."""
    wh = _wh(spark, raw_dir)
    return meetings.speed_to_close(wh.opportunities, wh.meeting_links, wh.meetings, wh.meeting_rule_labels)


def offer_resolution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Canonical offer per scheduled event from exact and regex rules."""
    return _wh(spark, raw_dir).offer_resolution


def deal_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closing sales call per contact and offer, and the payments it earns within 180 days."""
    wh = _wide(spark, raw_dir)
    return attribution.deal_attribution(wh.sales_calls, wh.payments_fact)


# --------------------------------------------------------------------------- marts
def first_last_touch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each contact's first and last cleaned marketing touch with a confidence level."""
    return _wide(spark, raw_dir).first_last_touch


def lead_magnet_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Form submissions collapsed per minute with sequence, neighbours and next booking."""
    wh = _wh(spark, raw_dir)
    return marts.lead_magnet_activity(wh.stage_form_submissions, wh.matched_bookings)


def lead_magnet_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per opportunity window: touches, bookings and paid net revenue, with taxonomy."""
    wh = _wh(spark, raw_dir)
    return marts.lead_magnet_detail(
        wh.opportunities, wh.outreach_fact,
        marts.matched_bookings(wh.invitee_contact_match, wh.invitees, exact_only=False), wh.payments_fact, wh.funnel_taxonomy,
    )


def buyer_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per paying contact: first purchase, totals, lead magnets and earlier bookings."""
    wh = _wide(spark, raw_dir)
    return marts.buyer_detail(wh.revenue_detail, wh.payments_fact, wh.opportunities, wh.funnel_taxonomy, wh.matched_bookings)


def campaign_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Leads by creation month beside matched revenue by payment month per attribution method."""
    wh = _wh(spark, raw_dir)
    return marts.campaign_funnel(wh.contacts, wh.first_last_touch, wh.payments_fact)


def rep_directory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One record per rep key with name and email by precedence."""
    return _wh(spark, raw_dir).rep_directory


def unknown_rep_queue(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Unresolved rep keys ranked by their touches in the last 30 days."""
    wh = _wh(spark, raw_dir, as_of)
    calls = wh.all_calls.select(
        F.col("user_id"), F.col("called_at").alias("touch_at"), "from_number", F.lit("call").alias("channel")
    )
    msgs = wh.messages.select(
        F.col("user_id"), F.col("sent_at").alias("touch_at"), F.lit(None).cast("string").alias("from_number"),
        F.lit("message").alias("channel"),
    )
    return marts.unknown_rep_queue(calls.unionByName(msgs), wh.rep_directory, wh.as_of)


def golden_contact(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One wide record per contact: identity, campaigns, bookings, deals, checkout value, survey, owner."""
    return _wh(spark, raw_dir, as_of).golden_contact


def lead_journey(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per contact: bookings, revenue, latest stage, dials, most active setter, closer and quality flag."""
    wh = _wh(spark, raw_dir, as_of)
    return wide.lead_journey(wh.contacts, wh.matched_bookings, wh.payments_fact, wh.opportunities, wh.outreach_fact, wh.users, wh.as_of)


def master_lead(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Wide lead record plus an orphan-revenue row so totals reconcile with the payments fact."""
    wh = _wide(spark, raw_dir, as_of)
    return wide.master_lead(wh.golden_contact, wh.first_last_touch, wh.payments, wh.stage_form_submissions, wh.calls, wh.contact_closer)


def revenue_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per buyer: plan status, top product, pre-purchase path and credited rep."""
    wh = _wide(spark, raw_dir)
    return wide.revenue_funnel(
        wh.payments, wh.checkout_transactions, wh.card_subscriptions, wh.card_payments, wh.touches, wh.matched_bookings,
        wh.opportunities, wh.stage_form_submissions,
    )


def funnel_conversion(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Weekly lead, contacted, booked, showed and won counts per campaign."""
    wh = _wh(spark, raw_dir, as_of)
    return wide.funnel_conversion(wh.contacts, wh.touches, wh.matched_bookings, wh.opportunities, wh.as_of)


def appointment_funnel(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Weekly cancellations by party, shows and no-shows per setter and campaign."""
    wh = _wh(spark, raw_dir, as_of)
    return wide.appointment_funnel(wh.matched_bookings, wh.contacts, wh.as_of)


def unbooked_lead_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Booking rates at 7, 14 days and ever for leads not booked at form time."""
    wh = _wide(spark, raw_dir)
    return wide.unbooked_lead_quality(wh.stage_form_submissions, wh.matched_bookings, wh.touches)


def rep_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly setter and closer metrics per rep with the role inferred per week."""
    wh = _wide(spark, raw_dir)
    return wide.rep_scorecard(wh.speed_to_lead, wh.setter_attribution, wh.meetings, wh.meeting_rule_labels, wh.opportunities, wh.users)


def follow_up_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per trigger: first attempt, connection, human response and automated touch, beside its type's counts and rates."""
    return wide.follow_up_quality(materialize(_wh(spark, raw_dir).follow_up))


# ------------------------------------------------------------------ dashboard cuts
def speed_overall(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row: booking response times and SLA shares over all bookings, and trigger touch rates."""
    return dashboards.speed_overall(_wh(spark, raw_dir).speed_to_lead)


def speed_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Speed-to-lead rates and median by trigger type, and by lead source (top 12 with 5 or more triggers)."""
    wh = _wh(spark, raw_dir)
    return dashboards.speed_breakdown(wh.speed_to_lead, wh.contacts)


def response_cdf(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cumulative share of triggers touched within 1, 5, 15, 60, 240 and 1440 minutes."""
    return dashboards.response_cdf(_wh(spark, raw_dir).speed_to_lead)


def business_hours_sla(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Worked, reached and 45-minute rates of triggers inside and outside business hours."""
    return dashboards.business_hours_sla(_wh(spark, raw_dir).follow_up)


def unworked_aging(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Triggers with no attempt by age: under 1 h, 1 to 24 h, over 24 h."""
    wh = _wh(spark, raw_dir, as_of)
    return dashboards.unworked_aging(wh.follow_up, wh.as_of)


def attribution_confidence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of reached triggers whose first connection is credited to a known CRM user."""
    wh = _wh(spark, raw_dir)
    return dashboards.attribution_confidence(wh.follow_up, wh.users)


def revenue_by_stage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paid revenue and payers per month by the payer's latest opportunity pipeline, stage and status."""
    wh = _wh(spark, raw_dir)
    return dashboards.revenue_by_stage(wh.payments, wh.opportunities)


def applications_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Form submissions, contacts and linked opportunities per month, form, source and campaign."""
    wh = _wh(spark, raw_dir)
    return dashboards.applications_monthly(wh.form_submissions, wh.opportunities)


def identity_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment lines and net amount per day, platform and match status, with the share of the day."""
    return dashboards.identity_quality(_wh(spark, raw_dir).payments)


def invitee_match_diagnostics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Why booking invitees did or did not match a contact, with shares."""
    wh = _wh(spark, raw_dir)
    return dashboards.invitee_match_diagnostics(wh.invitee_contact_match, wh.invitees)


def refunds_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Checkout refunds with the contact of their parent transaction."""
    wh = _wh(spark, raw_dir)
    return dashboards.refunds_fact(wh.checkout_refunds, wh.payment_contact_bridge)


def rep_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tasks and notes in one feed with a completion flag and the resolved rep name."""
    wh = _wh(spark, raw_dir)
    return dashboards.rep_activity(wh.tasks, wh.notes, wh.rep_directory)


def customer_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New and transacting checkout customers, net revenue and refunds per month."""
    wh = _wh(spark, raw_dir)
    return dashboards.customer_monthly(wh.checkout_transactions, wh.checkout_refunds)


def call_to_booking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Called contacts per setter and week who booked, and who booked within 14 days of the first call."""
    wh = _wh(spark, raw_dir)
    return dashboards.call_to_booking(wh.calls, wh.matched_bookings)


# ------------------------------------------------------------ scorecards and summaries
def closer_close_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wins over sales calls per closer and week, plus wins with no recorded call."""
    wh = _wh(spark, raw_dir)
    return scorecards.closer_close_rate(wh.sales_calls, wh.opportunities)


def closer_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Close and total revenue, clients and mean close payment per month, closer and offer."""
    return scorecards.closer_revenue(deal_attribution(spark, raw_dir))


def buyer_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row: buyers, repeat rate, revenue per buyer, magnet, booking and attribution coverage."""
    return scorecards.buyer_summary(buyer_detail(spark, raw_dir))


def revenue_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row: gross, net, refunds, unreleased payouts, plan share and unassigned share of buyers."""
    wh = _wh(spark, raw_dir)
    card = wh.card_refunds.where(~F.coalesce(F.col("status").isin("failed", "canceled"), F.lit(False)))
    refunds = wh.checkout_refunds.select("refund_amount").unionByName(card.select(F.col("amount").alias("refund_amount")))
    return scorecards.revenue_summary(wh.payments, wh.checkout_transactions, refunds, revenue_funnel(spark, raw_dir))


def work_by_rep(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 20 reps by first attempts, with first connections, shares and mean minutes."""
    wh = _wh(spark, raw_dir)
    return scorecards.work_by_rep(wh.follow_up, wh.rep_directory)


def weekly_trend(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Six headline speed metrics over the last 12 completed weeks, with week-over-week change."""
    wh = _wh(spark, raw_dir, as_of)
    return scorecards.weekly_trend(wh.speed_to_lead, wh.as_of)


def calendar_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar dimension spanning the landed CRM partition dates."""
    wh = _wh(spark, raw_dir)
    return scorecards.calendar_days(wh.crm_raw.select(F.col("partition_date").cast("date").alias("day")))


def rep_identity_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day and trigger type (and all): touched triggers credited to a resolved rep."""
    wh = _wh(spark, raw_dir)
    return scorecards.rep_identity_coverage(wh.speed_to_lead, wh.setter_attribution, wh.users)


def meeting_match_diagnostics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Why meeting participants did or did not match a contact, with shares."""
    wh = _wh(spark, raw_dir)
    matches = wh.meeting_participant_match.select("meeting_id", "participant_email", "contact_id", "match_method", "candidate_count")
    guests = wh.stage_meetings.select("meeting_id", "participant_email", "participant_name").distinct()
    return scorecards.meeting_match_diagnostics(guests.join(matches, ["meeting_id", "participant_email"], "left"), wh.meetings)


def meeting_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Meetings per week, final label and linked stage and status: label sources, action items, progression, win rate."""
    wh = _wide(spark, raw_dir)
    res = meetings.meeting_label_resolution(wh.meeting_features, wh.meeting_reviews, _fitted_model(spark, raw_dir, wh))
    return scorecards.meeting_outcomes(res, wh.meeting_features, wh.meeting_links, wh.opportunities)


def closer_effectiveness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per week and closer over sales meetings: questions and actions per call, linked share and win rates."""
    wh = _wide(spark, raw_dir)
    res = meetings.meeting_label_resolution(wh.meeting_features, wh.meeting_reviews, _fitted_model(spark, raw_dir, wh))
    return scorecards.closer_effectiveness(res, wh.meeting_features, wh.meeting_links, wh.opportunities)


def healthcheck(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Warehouse health: landed tables at most 6 hours old, no ingestion parity failure, key marts non-empty.

    Ages count to ``as_of``, by default the current time, so that a full stop of loading shows.
    """
    wh = _wh(spark, raw_dir, as_of)
    marts = {
        "speed_to_lead": wh.speed_to_lead, "payments_fact": wh.payments_fact, "stage_contacts": wh.stage_contacts,
        "stage_opportunities": wh.opportunities,
    }
    return quality.healthcheck(quality.source_freshness(_landing(wh), _clock(as_of)), ingestion_parity(spark, raw_dir), marts)


def revenue_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyers and revenue by plan, top product, path, credited rep and credit source (top 12 each)."""
    return scorecards.revenue_breakdown(revenue_funnel(spark, raw_dir))


def buyer_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyers, revenue and days to purchase by attribution flag, offer type, first magnet and latest magnet before purchase (top 12 each)."""
    wh = _wh(spark, raw_dir)
    buyers = materialize(buyer_detail(spark, raw_dir))
    return scorecards.buyer_breakdown(scorecards.magnets_before_purchase(buyers, wh.opportunities, wh.funnel_taxonomy))


def magnet_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lead-magnet windows, touches, bookings and window revenue by offer type, category and pipeline (top 12 each)."""
    return scorecards.magnet_activity(lead_magnet_detail(spark, raw_dir), _wh(spark, raw_dir).opportunities)


def close_rate_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of triggered contacts who won, by response bucket, lead source and setter."""
    wh = _wide(spark, raw_dir)
    return dashboards.close_rate_breakdown(wh.speed_to_lead, wh.contacts, wh.setter_attribution, wh.opportunities)


def top_sources_daily(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Daily bookings over 90 days for the 10 busiest lead sources, the rest as other."""
    wh = _wh(spark, raw_dir, as_of)
    return dashboards.top_sources_daily(wh.speed_to_lead, wh.contacts, wh.as_of)


def recent_examples(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The 12 newest untouched triggers with their age, and the 12 most recently reached."""
    wh = _wide(spark, raw_dir, as_of)
    return dashboards.recent_examples(wh.speed_to_lead, wh.as_of)


def qualified_appointments(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Attended appointments per month and UTM source and campaign, with attendees and tracked share."""
    wh = _wh(spark, raw_dir, as_of)
    return dashboards.qualified_appointments(wh.invitee_attendance, wh.as_of)


def pre_appointment_outreach(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per booking week and host: calls and texts before past appointments, and show rates reached or not."""
    wh = _wide(spark, raw_dir, as_of)
    return appointments.pre_appointment_outreach(wh.matched_bookings, wh.calls, wh.messages, wh.as_of)


def appointment_touches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How well each appointment was prepared: calls and texts to its contact between booking and start."""
    wh = _wide(spark, raw_dir)
    return appointments.appointment_touches(wh.invitee_contact_match, wh.invitees, wh.calls, wh.messages)


def response_time_ranges(spark: SparkSession, raw_dir: str, as_of: dt.datetime = dt.datetime(2026, 6, 1)) -> DataFrame:
    """Response times for today, 7, 30, 90, 180 days and all time up to ``as_of`` (UTC), from stored daily summaries."""
    now = F.lit(as_of).cast("timestamp")
    days = VersionedTable(spark, _path(spark, raw_dir, "response_days")).commit(response_ranges.daily_responses(_wh(spark, raw_dir).speed_to_lead, now))
    return response_ranges.response_time_ranges(days, now)


def dim_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CRM users with the roster role (else unknown) and an active flag."""
    wh = _wh(spark, raw_dir)
    return marts.dim_users(wh.users, wh.rep_roster)


def identity_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paid lines and revenue per week, platform, match status, method and cause of a missing match, with key availability."""
    return dashboards.identity_gaps(_wh(spark, raw_dir).payments)


def first_attempt_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 16 most common channel, status and outcome combinations of first attempts, with the automated share."""
    wh = _wh(spark, raw_dir)
    return dashboards.first_attempt_outcomes(wh.lead_triggers, wh.touches)


# ------------------------------------------------------- campaigns, links and routing
def campaign_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reporting campaign class of every contact, now and at first touch."""
    return _wide(spark, raw_dir).campaign_classes


def lead_source_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every lead source seen on contacts, described and marked as paid or organic."""
    wh = _wh(spark, raw_dir)
    return campaigns.lead_source_catalog(wh.contacts, wh.raw("campaign_rules"))


def unbooked_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly conversion of leads who filled a form without booking, per setter and campaign class."""
    wh = _wide(spark, raw_dir)
    booked = wh.invitee_contact_match.join(wh.invitees.select("invitee_id", "created_at"), "invitee_id")
    return campaigns.unbooked_conversion(wh.form_submissions, booked, wh.calls, wh.messages, wh.campaign_classes)


def ad_spend_return(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Monthly advertising spend beside the leads, appointments and revenue it brought (default time: the newest landed booking row)."""
    wh = _wide(spark, raw_dir)
    now = F.lit(as_of or wh.booking_raw.agg(F.max("ingested_at")).first()[0]).cast("timestamp")
    return campaigns.ad_spend_return(wh.raw("ad_spend"), wh.contacts, wh.invitee_contact_match, wh.invitees, wh.payments, wh.revenue_detail, now)


def bookings_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every booked event with its contact and the opportunity that was active when it was booked."""
    return _wide(spark, raw_dir).bookings_fact


def form_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every form submission with the contact's opportunity nearest in time."""
    wh = _wide(spark, raw_dir)
    return links.form_attribution(wh.stage_form_submissions, wh.contacts, wh.opportunities, wh.crm_current)


def opportunity_historical_owner(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Name, team and role each opportunity's owner had when it was last updated."""
    wh = _wh(spark, raw_dir)
    return links.opportunity_historical_owner(wh.opportunities, wh.crm_current, wh.raw("rep_history"))


def payment_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every paid payment with its payer's contact and that contact's campaign classes."""
    wh = _wide(spark, raw_dir)
    return links.payment_lines(wh.card_payments, wh.checkout_transactions, wh.contacts, wh.campaign_classes)


def duplicate_contacts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contacts that are the same person through shared emails or phones, and the one to keep."""
    return links.duplicate_contacts(_wide(spark, raw_dir).contacts)


def routing_submissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed routing-form submissions with their form and the booking that followed."""
    return _wh(spark, raw_dir).routing_submissions.select(*routing.COLUMNS)


def routing_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly routing-form submissions per form and status."""
    return routing.routing_weekly(_wh(spark, raw_dir).routing_submissions)


def survey_goal_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Primary goal and obstacle in each survey response."""
    return surveys.survey_goal_classes(_wh(spark, raw_dir).survey_responses)


def refund_parity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments marked as refunded beside the refund records that exist."""
    wh = _wh(spark, raw_dir)
    checkout = payments.stage_checkout_transactions(wh.checkout_current)
    return integrity.refund_parity(checkout, payments.checkout_refunds(wh.checkout_current), wh.card_payments, wh.card_refunds)


def field_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How well landing URLs, UTM fields and the pipeline taxonomy are filled, against fixed limits."""
    wh = _wh(spark, raw_dir)
    return integrity.field_coverage(wh.stage_form_submissions, wh.crm_current, wh.opportunities, wh.funnel_taxonomy)


def integrity_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether facts refer to records that exist and marts keep their own rules."""
    wh = _wide(spark, raw_dir)
    return integrity.integrity_checks(wh.opportunities, wh.outreach_fact, wh.contacts, wh.crm_current, wh.funnel_stages, wh.booking_current,
                                      wh.bookings_fact, wh.stage_bookings, wh.card_payments, wh.speed_to_lead)


# ----------------------------------------------------------- returns, timelines, profiles
def landing_page_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which landing pages and referrers bring leads that book and buy."""
    wh = _wide(spark, raw_dir)
    return returns.landing_page_results(wh.stage_form_submissions, wh.invitee_contact_match, wh.invitees, wh.revenue_detail, wh.payments)


def multi_touch_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue per source and campaign by linear, first-touch and last-touch attribution."""
    wh = _wide(spark, raw_dir)
    return returns.multi_touch_revenue(wh.stage_form_submissions, wh.revenue_detail, wh.payments)


def refund_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refunds and disputes as a share of sales by product, month of purchase and closer."""
    wh = _wide(spark, raw_dir)
    return returns.refund_risk(wh.revenue_detail, wh.payments, wh.card_payments, wh.card_disputes)


def customer_retention(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Checkout customers month by month since their first purchase (default time: the newest landed checkout row)."""
    wh = _wide(spark, raw_dir)
    now = F.lit(as_of or wh.checkout_raw.agg(F.max("ingested_at")).first()[0]).cast("timestamp")
    return returns.customer_retention(wh.checkout_transactions, wh.checkout_refunds, wh.payment_contact_bridge, wh.first_last_touch, now)


def product_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every product sold through cards or checkout with its price and sales."""
    wh = _wh(spark, raw_dir)
    return returns.product_catalog(wh.card_current, wh.checkout_transactions)


def meeting_contact_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contacts that took part in each recorded meeting, with their latest deal."""
    wh = _wide(spark, raw_dir)
    return links.meeting_contact_links(wh.stage_meetings, wh.contacts, wh.opportunities)


def contact_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Everything that happened with each contact, in order."""
    wh = _wide(spark, raw_dir)
    event = lambda rows, name, at: rows.select("location_id", "contact_id", F.col(name).alias("event_id"), F.col(at).alias("event_at"))
    met = wh.meeting_participant_match.where(F.col("confidence").isin("high", "medium")).join(wh.meetings.groupBy("meeting_id").agg(F.min("started_at").alias("at")), "meeting_id")
    answered = wh.survey_contact_match.join(wh.survey_responses.select("response_id", F.coalesce("submitted_at", "landed_at").alias("at")), "response_id")
    paid = lambda platform: event(wh.payments.where(F.col("is_paid") & (F.col("platform") == platform)), "payment_id", "paid_at")
    return timelines.contact_timeline({
        "form": event(wh.stage_form_submissions, "submission_id", "submitted_at"), "call": event(wh.calls, "call_id", "called_at"), "message": event(wh.messages, "message_id", "sent_at"),
        "booking": event(wh.invitee_contact_match.join(wh.invitees.select("invitee_id", "created_at"), "invitee_id"), "invitee_id", "created_at"),
        "survey": event(answered, "response_id", "at"), "meeting": event(met, "meeting_id", "at").distinct(), "card_payment": paid("card"), "checkout_payment": paid("checkout"),
        "deal": event(wh.opportunities, "opportunity_id", "created_at"),
    })


def stage_dwell(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How long deals stay in each pipeline stage and how many wait there (default time: the newest landed CRM row)."""
    wh = _wh(spark, raw_dir)
    now = F.lit(as_of or wh.crm_raw.agg(F.max("ingested_at")).first()[0]).cast("timestamp")
    return timelines.stage_dwell(wh.crm_raw, wh.opportunities, wh.funnel_stages, now)


def no_show_rescue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebookings after missed appointments by the channel and speed of the first follow-up."""
    wh = _wide(spark, raw_dir)
    return timelines.no_show_rescue(wh.booking_webhooks, wh.invitee_contact_match, wh.invitees, wh.outreach_fact)


def payload_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every field path of the landed payloads with its types and fill rate, to notice API changes."""
    wh = _wh(spark, raw_dir)
    return profiles.payload_profile({name: wh.raw(name) for name in profiles.KINDS})


def refresh_changes(spark: SparkSession, raw_dir: str, before: dt.datetime = dt.datetime(2026, 5, 25), after: dt.datetime = dt.datetime(2026, 6, 1)) -> DataFrame:
    """Rows of the marts that two refreshes, from what had landed ``before`` and ``after`` (UTC), don't have alike."""
    landed = ("crm_raw", "booking_raw", "card_raw", "checkout_raw")
    as_of = lambda time: Warehouse(spark, raw_dir, time, {n: R.read_raw(spark, raw_dir, n).where(F.col("ingested_at") <= F.lit(time).cast("timestamp")) for n in landed}, reuse=True)
    old, new = as_of(before), as_of(after)
    keys = {"payments_fact": ["platform", "payment_id"], "revenue_detail": ["platform", "payment_id"], "speed_to_lead": ["trigger_type", "trigger_id"]}
    parts = [compare_tables(materialize(getattr(old, name)), materialize(getattr(new, name)), key).select(
        F.lit(name).alias("table_name"), F.col(key[0]).alias("key_group"), F.col(key[1]).alias("key_id"), "change", "changed_columns") for name, key in keys.items()]
    return parts[0].union(parts[1]).union(parts[2])


# ------------------------------------------------------------------ published warehouse
# Published tables as (layer, name, warehouse attribute), each after those it is made of. The shared layer holds what
# many queries join but none returns.
PUBLISHED = (
    *(("current", name, name) for name in ("crm_current", "booking_current", "card_current", "checkout_current", "survey_current", "meeting_current")),
    *(("shared", name, name) for name in ("funnel_stages", "conversations", "users", "contacts", "all_calls", "form_submissions", "invitees", "card_payments", "meetings")),
    ("staging", "stage_contacts", "stage_contacts"),
    ("staging", "stage_opportunities", "opportunities"),
    ("staging", "stage_messages", "messages"),
    ("staging", "stage_calls", "calls"),
    ("staging", "stage_form_submissions", "stage_form_submissions"),
    ("staging", "stage_bookings", "stage_bookings"),
    ("staging", "stage_card_payments", "stage_card_payments"),
    ("staging", "stage_checkout_transactions", "checkout_transactions"),
    ("staging", "stage_survey_responses", "survey_responses"),
    ("staging", "stage_meetings", "stage_meetings"),
    *(("shared", name, name) for name in ("first_last_touch", "invitee_contact_match", "survey_contact_match", "payment_contact_bridge", "meeting_participant_match", "payments", "speed_full")),
    *(("mart", name, name) for name in ("payments_fact", "revenue_detail", "speed_to_lead")),
)
# A table is sorted into files by the first of these that it has, so that a filter on it skips most files.
CLUSTERS = (("entity_type", "entity_id"), ("object_type", "object_id"), ("location_id", "contact_id"), ("workspace_id", "meeting_id"))


def expected_totals_check(spark: SparkSession, raw_dir: str, expected: DataFrame) -> DataFrame:
    """Leads, applicants and revenue of the marts against ``expected`` totals (metric, expected) kept elsewhere."""
    wh = _wide(spark, raw_dir)
    return integrity.expected_totals_check(integrity.mart_totals(wh.contacts, wh.survey_contact_match, wh.revenue_detail), expected)


def clustered(table: DataFrame) -> DataFrame:
    keys = next((k for k in CLUSTERS if set(k) <= set(table.columns)), None)
    return table.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else table


def _landed_state(wh: Warehouse) -> str:
    """Size and newest row of each landed table. Another state means that published tables are outdated."""
    parts = [rows.agg(F.lit(name).alias("name"), F.count("*").alias("n"), F.max("ingested_at").cast("string").alias("at")) for name, rows in _landing(wh).items()]
    return str(sorted(tuple(r) for r in reduce(DataFrame.union, parts).collect()))


def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish current, staging and mart tables from one reading of the landed rows; returns each table's rows.

    Each layer reads the tables written before it, so landed payloads are deduplicated and parsed once. One commit at
    the end publishes all tables of the run, so readers never see tables of two runs.
    """
    wh = Warehouse(spark, raw_dir)
    state, written = _landed_state(wh), []
    for layer, name, attribute in PUBLISHED:
        path = f"{_path(spark, raw_dir, 'published')}/{name}/{uuid.uuid4().hex}"
        table = getattr(wh, attribute)
        clustered(table).write.parquet(path)
        stored = spark.read.schema(table.schema).parquet(path)
        setattr(wh, attribute, stored)
        written.append((layer, name, attribute, path, table.schema.json(), stored.count(), state))
    run = spark.createDataFrame(written, "layer string, table_name string, attribute string, path string, columns string, row_count long, landed string")
    run = VersionedTable(spark, _path(spark, raw_dir, "published_run")).commit(run.coalesce(1))
    return run.where("layer <> 'shared'").select("layer", "table_name", "row_count")


def published_warehouse(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None, reuse: bool = False, outdated: bool = False) -> Warehouse:
    """A warehouse that reads the tables of the last refresh and derives all others from them.

    Once other rows have landed it reads those instead, unless ``outdated`` tables will do.
    """
    wh = Warehouse(spark, raw_dir, as_of, reuse=reuse)
    run = VersionedTable(spark, _path(spark, raw_dir, "published_run")).read()
    tables = [] if run is None else run.collect()  # a row for each published table
    if tables and (outdated or tables[0]["landed"] == _landed_state(wh)):
        read = lambda table: spark.read.schema(T.StructType.fromJson(json.loads(table["columns"]))).parquet(table["path"])
        wh.stored = {table["attribute"]: partial(read, table) for table in tables}
    return wh
