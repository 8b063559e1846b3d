"""Incremental loads and kept history: cursors, reload windows, daily snapshots, type-2 users, volume.

Tables that must remember earlier runs (snapshots, histories, volume counts) are
computed as DataFrames and written by the job functions; the functions here are
pure transformations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.operators.ranking import global_rank, latest_by_key
from leadspark.plans import crm
from leadspark.sources.raw import CRM_RAW

CRM_ORDER = list(CRM_RAW.version_order)


# ------------------------------------------------------------------ incremental reads
def load_cursors(ledger: DataFrame) -> DataFrame:
    """Latest completed cursor time per (entity_type, location_id)."""
    return (
        ledger.where(F.col("status") == "COMPLETED")
        .groupBy("entity_type", "location_id")
        .agg(F.max("updated_at").alias("cursor_at"))
    )


def crm_changed_since(crm_raw: DataFrame, ledger: DataFrame, as_of: Column, lookback_hours: int = 2) -> DataFrame:
    """Current CRM entities changed after their type's last cursor, with an overlapping lookback."""
    visible = crm_raw.where(F.col("ingested_at") <= as_of)
    current = latest_by_key(visible, list(CRM_RAW.key), CRM_ORDER)
    j = current.join(load_cursors(ledger), ["entity_type", "location_id"], "left")
    since = F.col("cursor_at") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    keep = F.col("cursor_at").isNull() | (F.col("ingested_at") > since)
    return j.where(keep).select(
        "entity_type", "entity_id", "location_id",
        F.coalesce("updated_at_ts", "event_ts", "ingested_at").alias("changed_at"),
        "ingested_at",
        F.col("cursor_at").isNotNull().alias("had_cursor"),
    )


def backfill_window_plan(
    crm_raw: DataFrame,
    ledger: DataFrame,
    start: dt.date,
    end: dt.date,
    days: int = 30,
    entity_types: tuple[str, ...] = ("call", "form_submission"),
) -> DataFrame:
    """Fixed reload windows per entity type; completed windows reload nothing."""
    spark = crm_raw.sparkSession
    n = max(0, ((end - start).days + days - 1) // days)
    windows = spark.createDataFrame(
        [(t, start + dt.timedelta(days=k * days), min(end, start + dt.timedelta(days=(k + 1) * days)))
         for t in entity_types for k in range(n)],
        "entity_type string, window_start date, window_end date",
    )
    offset = F.floor(F.datediff(F.col("partition_date"), F.lit(start)) / days)
    win_start = F.date_add(F.lit(start), (offset * days).cast("int"))
    rows = (
        crm_raw.where(F.col("entity_type").isin(*entity_types) & (F.col("partition_date") >= F.lit(start)) & (F.col("partition_date") < F.lit(end)))
        .select("entity_type", win_start.alias("window_start"), "entity_id", "location_id")
        .groupBy("entity_type", "window_start")
        .agg(F.count_distinct("entity_id", "location_id").alias("rows"))
    )
    done_runs = ledger.where((F.col("status") == "COMPLETED") & F.col("entity_type").isin(*entity_types)).select(
        "entity_type", F.col("started_at").cast("date").alias("d")
    )
    done = (
        windows.join(done_runs, (windows["entity_type"] == done_runs["entity_type"]) & (done_runs["d"] >= windows["window_start"]) & (done_runs["d"] < windows["window_end"]), "left_semi")
        .select("entity_type", "window_start")
        .withColumn("is_done", F.lit(True))
    )
    out = windows.join(done, ["entity_type", "window_start"], "left").join(rows, ["entity_type", "window_start"], "left")
    is_done = F.coalesce(F.col("is_done"), F.lit(False))
    return out.select(
        "entity_type", "window_start", "window_end", is_done.alias("is_done"),
        F.when(is_done, F.lit(0)).otherwise(F.coalesce(F.col("rows"), F.lit(0))).cast("long").alias("rows_to_load"),
    )


def pending_invitee_loads(booking_raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Booked events whose invitees still need loading, oldest first."""
    parents = (
        booking_raw.where(F.col("entity_type") == "scheduled_event")
        .groupBy(F.col("entity_id").alias("parent_id"))
        .agg(F.min("event_ts").alias("event_ts"))
    )
    loads = ledger.where(F.col("entity_type") == "invitee").select(
        F.col("next_cursor").alias("parent_id"), "updated_at", "run_id", "status"
    )
    state = latest_by_key(loads, ["parent_id"], ["updated_at", "run_id", "status"]).select(
        "parent_id", F.col("status").alias("load_status")
    )
    pending = parents.join(state, "parent_id", "left").where(
        F.col("load_status").isNull() | F.col("load_status").isin("FAILED", "PENDING", "RUNNING")
    )
    ranked = global_rank(pending, [F.col("event_ts").asc_nulls_last(), F.col("parent_id").asc()])
    return ranked.select("parent_id", "event_ts", "load_status", F.col("rank").cast("long").alias("rank"))


# ------------------------------------------------------------------ opportunity snapshots
def opportunity_states(crm_raw: DataFrame) -> DataFrame:
    """End-of-day current version of every opportunity on each day it received rows.

    The current version after a day is the newest (by updated, event, ingest time,
    payload) of all rows ingested up to that day, so a running maximum over days
    gives it without one pass per day.
    """
    rows = crm_raw.where(F.col("entity_type") == "opportunity").withColumn("day", F.col("ingested_at").cast("date"))
    version = F.struct(*[F.col(c) for c in CRM_ORDER], F.col("source"), F.col("is_backfill"))
    daily = rows.groupBy("location_id", "entity_id", "day").agg(F.max(version).alias("v"))
    w = Window.partitionBy("location_id", "entity_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.withColumn("v", F.max("v").over(w))
    return states.select(
        "location_id", "entity_id", "day", F.lit("opportunity").alias("entity_type"),
        *[F.col(f"v.{c}").alias(c) for c in CRM_ORDER],
    )


def typed_snapshot(states: DataFrame, stages: DataFrame, day_col: str = "snapshot_date") -> DataFrame:
    """Typed snapshot rows from opportunity state rows carrying ``payload_json`` and a day column."""
    p = states.withColumn("p", F.from_json("payload_json", crm.OPPORTUNITY_SCHEMA))
    j = F.col("p")
    _, stage_names = crm.pipeline_names(stages)
    s = p.select(
        F.col(day_col).alias("snapshot_date"),
        "location_id",
        F.col("entity_id").alias("opportunity_id"),
        j.pipelineId.alias("pipeline_id"),
        j.pipelineStageId.alias("pipeline_stage_id"),
        C.lower_trim(j.status).alias("status"),
        C.try_number(j.monetaryValue).alias("amount"),
        C.json_owner_id(j.assignedTo).alias("assigned_to_user_id"),
        crm.parse_event_time(j.lastStageChangeAt).alias("_stage_at"),
    )
    s = s.join(stage_names.withColumnRenamed("stage_id", "pipeline_stage_id"), ["pipeline_id", "pipeline_stage_id"], "left")
    days = F.datediff(F.col("snapshot_date"), F.col("_stage_at").cast("date"))
    return s.select(
        "snapshot_date", "location_id", "opportunity_id", "pipeline_stage_id", "stage_name", "status", "amount",
        "assigned_to_user_id",
        F.when(F.col("_stage_at").isNotNull(), F.greatest(days, F.lit(0))).cast("long").alias("days_in_current_stage"),
    )


def opportunity_daily_snapshot(crm_raw: DataFrame, stages: DataFrame, day: dt.date) -> DataFrame:
    """One row per opportunity current at the end of ``day`` (ingested before the next midnight)."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    visible = crm_raw.where((F.col("entity_type") == "opportunity") & (F.col("ingested_at") < F.lit(end)))
    current = latest_by_key(visible, list(CRM_RAW.key), CRM_ORDER).withColumn("snapshot_date", F.lit(day))
    return typed_snapshot(current, stages)


def daily_snapshots(crm_raw: DataFrame, stages: DataFrame, last_day: Column) -> DataFrame:
    """Snapshots for every day from each opportunity's first landed day to ``last_day``.

    Each state row is expanded over the days until the next state, so the output
    grain is one row per opportunity and day, as a daily snapshot job would write.
    """
    states = opportunity_states(crm_raw)
    w = Window.partitionBy("location_id", "entity_id").orderBy("day")
    spans = states.withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day))
    expanded = spans.withColumn("snapshot_date", F.explode(F.sequence(F.col("day"), F.col("_until"))))
    return typed_snapshot(expanded, stages)


def opportunity_setter_closer(snapshot_states: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Setter is the owner of the first snapshot with an owner, closer the last; current owner otherwise.

    Works on end-of-day state rows; a state holds until the next one, so its first
    and last days bound the same owners as the expanded daily snapshots.
    """
    owned = snapshot_states.where(F.col("assigned_to_user_id").isNotNull())
    firsts = owned.groupBy("location_id", "opportunity_id").agg(
        F.min_by("assigned_to_user_id", "snapshot_date").alias("_setter"),
        F.max_by("assigned_to_user_id", "snapshot_date").alias("_closer"),
    )
    o = opportunities.select("location_id", "opportunity_id", "owner_id")
    j = o.join(firsts, ["location_id", "opportunity_id"], "left")
    return j.select(
        "location_id", "opportunity_id",
        F.coalesce("_setter", "owner_id").alias("setter_user_id"),
        F.coalesce("_closer", "owner_id").alias("closer_user_id"),
    )


def stage_transitions(snapshots: DataFrame) -> DataFrame:
    """Day-over-day stage changes: previous stage, null-safe change flag, day gap."""
    w = Window.partitionBy("location_id", "opportunity_id").orderBy("snapshot_date")
    prev_stage = F.lag("pipeline_stage_id").over(w)
    prev_day = F.lag("snapshot_date").over(w)
    s = snapshots.select("snapshot_date", "location_id", "opportunity_id", "pipeline_stage_id").withColumn(
        "previous_stage_id", prev_stage
    ).withColumn("_prev_day", prev_day)
    return s.select(
        "snapshot_date", "location_id", "opportunity_id", "pipeline_stage_id", "previous_stage_id",
        F.when(F.col("_prev_day").isNull(), F.lit(False))
        .otherwise(~F.col("pipeline_stage_id").eqNullSafe(F.col("previous_stage_id")))
        .alias("stage_changed"),
        F.datediff("snapshot_date", "_prev_day").cast("int").alias("days_since_previous"),
    )


# ------------------------------------------------------------------ type-2 user history
USER_TRACKED = ("name", "email", "role", "is_active")


def user_snapshots(crm_raw: DataFrame) -> DataFrame:
    """One row per user and landing time (each distinct ingest time is one directory snapshot)."""
    users = crm_raw.where(F.col("entity_type") == "user")
    per = latest_by_key(users, ["entity_id", "ingested_at"], ["updated_at_ts", "event_ts", "payload_json"])
    p = per.withColumn("p", F.from_json("payload_json", crm.USER_SCHEMA))
    typed = p.select(F.col("entity_id").alias("user_id"), F.col("ingested_at").alias("snapshot_at"), *crm.user_fields(p))
    return typed.select("user_id", "snapshot_at", *USER_TRACKED)


def user_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 history from user snapshots applied in time order, starting empty.

    A user whose tracked values differ (null-safely) from its previous appearance
    opens a new version at that snapshot and closes the previous one there; absent
    users keep their open version; ``last_seen_at`` is the last snapshot that saw it.
    """
    w = Window.partitionBy("user_id").orderBy("snapshot_at")
    same = F.lit(True)
    for c in USER_TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    changed = F.when(F.lag("snapshot_at").over(w).isNull(), F.lit(1)).when(same, F.lit(0)).otherwise(F.lit(1))
    marked = snapshots.withColumn("_chg", changed).withColumn(
        "_ver", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = marked.groupBy("user_id", "_ver").agg(
        F.min("snapshot_at").alias("valid_from"),
        F.max("snapshot_at").alias("last_seen_at"),
        *[F.min_by(c, "snapshot_at").alias(c) for c in USER_TRACKED],
    )
    wv = Window.partitionBy("user_id").orderBy("valid_from")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(wv))
    return out.select(
        "user_id", *USER_TRACKED, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "last_seen_at"
    )


def merge_user_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply directory snapshots newer than any that ``history`` has seen; closed versions stay as they are.

    An open version takes part as two sightings of its user, at its start and when last seen, so the new
    snapshots extend or close it just as if all snapshots had been applied at once.
    """
    sightings = history.where("is_current").select(
        "user_id", F.explode(F.array_distinct(F.array("valid_from", "last_seen_at"))).alias("snapshot_at"), *USER_TRACKED
    )
    return history.where("not is_current").unionByName(user_history(sightings.unionByName(snapshots)))


def apply_user_snapshots(history: DataFrame, fresh: DataFrame, known: DataFrame) -> DataFrame:
    """``history`` after ``fresh`` snapshots in any order; ``known`` are all snapshots, the fresh ones included.

    Users with a fresh snapshot no later than their last sighting are built anew from all of theirs.
    """
    seen = history.groupBy("user_id").agg(F.max("last_seen_at").alias("_seen"))
    late = fresh.join(seen, "user_id").where("snapshot_at <= _seen").select("user_id").distinct()
    others = lambda df: df.join(late, "user_id", "left_anti")
    merged = merge_user_history(others(history), others(fresh))
    return merged.unionByName(user_history(known.join(late, "user_id", "left_semi")))


# ------------------------------------------------------------------ volume
def daily_volume(tables: dict[str, DataFrame], as_of_day: Column) -> DataFrame:
    """Rows ingested per table and UTC day, up to and including ``as_of_day``."""
    out = None
    for name, df in tables.items():
        counts = (
            df.where(F.col("ingested_at").cast("date") <= as_of_day)
            .groupBy(F.col("ingested_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "day", "row_count")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def volume_drift(history: DataFrame, floors: dict[str, int] | None = None, threshold: float = 0.10) -> DataFrame:
    """Day-over-day change per table against the previous stored day; days below a floor."""
    floors = floors or {}
    w = Window.partitionBy("table_name").orderBy("day")
    floor = F.lit(1)
    for name, value in floors.items():
        floor = F.when(F.col("table_name") == name, F.lit(value)).otherwise(floor)
    h = history.withColumn("previous_count", F.lag("row_count").over(w)).where(F.col("previous_count").isNotNull())
    change = F.try_divide(F.col("row_count") - F.col("previous_count"), F.col("previous_count")).cast("double")
    return h.select(
        "table_name", "day", "row_count", "previous_count", change.alias("change"),
        F.coalesce(F.abs(change) > threshold, F.lit(False)).alias("drift"),
        (F.col("row_count") < floor).alias("below_floor"),
    )
