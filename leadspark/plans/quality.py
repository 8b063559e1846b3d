"""Data-quality checks over landed and published tables.

Each check returns result rows (one per check) rather than raising, so runs can be
appended to a results table and gated on. Every table is scanned once per check
family: the counts of one table come from a single aggregate of ``count_if``s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _result(test: str, table: str, failing: Column) -> Column:
    return F.struct(F.lit(test).alias("test_name"), F.lit(table).alias("table_name"), failing.cast("long").alias("failing_rows"))


def raw_constraint_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Not null, unique version key, accepted values and non-empty checks on raw tables."""
    crm = tables["crm_raw"]
    version_key = ["entity_type", "entity_id", "location_id", "payload_json", "ingested_at"]
    dup = (
        crm.groupBy(*version_key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra"))
        .select(F.array(_result("unique_version_key", "crm_raw", F.col("extra"))).alias("r"))
    )
    parts = [dup]
    per_table = {
        "crm_raw": [("not_null_entity_id", F.count_if(F.col("entity_id").isNull()))],
        "booking_raw": [("not_null_entity_id", F.count_if(F.col("entity_id").isNull()))],
        "card_raw": [],
        "checkout_raw": [("not_null_transaction_id", F.count_if(F.col("transaction_id").isNull()))],
        "load_ledger": [
            (
                "accepted_status",
                F.count_if(~F.coalesce(F.col("status").isin("COMPLETED", "FAILED", "RUNNING", "PENDING"), F.lit(False))),
            )
        ],
    }
    for name, checks in per_table.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [expr.alias(f"_c{i}") for i, (_, expr) in enumerate(checks)]
        row = tables[name].agg(*aggs)
        results = [_result(test, name, F.col(f"_c{i}")) for i, (test, _) in enumerate(checks)]
        results.append(_result("non_empty", name, F.when(F.col("_rows") == 0, 1).otherwise(0)))
        parts.append(row.select(F.array(*results).alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    flat = out.select(F.explode("r").alias("x")).select("x.*")
    return flat.select(
        "test_name", "table_name", F.when(F.col("failing_rows") == 0, "PASS").otherwise("FAIL").alias("status"),
        "failing_rows",
    )


# Freshness limits in minutes: (warn above, fail above).
FRESHNESS_LIMITS = {
    "crm_raw": (6 * 60, 25 * 60),
    "booking_raw": (6 * 60, 25 * 60),
    "card_raw": (25 * 60, 45 * 24 * 60),
    "checkout_raw": (25 * 60, 45 * 24 * 60),
    "survey_raw": (25 * 60, 45 * 24 * 60),
    "meeting_raw": (25 * 60, 45 * 24 * 60),
}


def source_freshness(tables: dict[str, DataFrame], as_of: Column, limits: dict[str, tuple[int, int]] = FRESHNESS_LIMITS) -> DataFrame:
    """Age of the newest row per table against warn and fail limits."""
    out = None
    for name, (warn, fail) in limits.items():
        row = tables[name].where(F.col("ingested_at") <= as_of).agg(F.max("ingested_at").alias("newest_at"))
        age = F.timestamp_diff("MINUTE", F.col("newest_at"), as_of)
        status = (
            F.when(F.col("newest_at").isNull() | (age > fail), "FAIL").when(age > warn, "WARN").otherwise("PASS")
        )
        part = row.select(F.lit(name).alias("table_name"), "newest_at", age.alias("age_minutes"), status.alias("status"))
        out = part if out is None else out.unionByName(part)
    return out


def ingestion_parity(pairs: dict[str, tuple[DataFrame, DataFrame, float]]) -> DataFrame:
    """Distinct typed ids over distinct raw ids per entity: PASS, WARN (0.8 x floor), FAIL, NO_RAW_DATA.

    ``pairs`` maps an entity name to (raw ids, typed ids, minimum ratio); both frames
    have one column ``id``.
    """
    tagged = None
    floors = []
    for entity, (raw_ids, core_ids, floor) in pairs.items():
        part = raw_ids.select(F.lit(entity).alias("entity"), F.lit("raw").alias("side"), "id").unionByName(
            core_ids.select(F.lit(entity).alias("entity"), F.lit("core").alias("side"), "id")
        )
        tagged = part if tagged is None else tagged.unionByName(part)
        floors.append((entity, float(floor)))
    counts = tagged.groupBy("entity").agg(
        F.count_distinct(F.when(F.col("side") == "raw", F.col("id"))).alias("raw_ids"),
        F.count_distinct(F.when(F.col("side") == "core", F.col("id"))).alias("core_ids"),
    )
    limits = tagged.sparkSession.createDataFrame(floors, "entity string, _floor double")
    out = limits.join(counts, "entity", "left").fillna(0, subset=["raw_ids", "core_ids"])
    ratio = F.try_divide(F.col("core_ids"), F.col("raw_ids")).cast("double")
    status = (
        F.when(F.col("raw_ids") == 0, "NO_RAW_DATA")
        .when(ratio >= F.col("_floor"), "PASS")
        .when(ratio >= F.col("_floor") * 0.8, "WARN")
        .otherwise("FAIL")
    )
    return out.select("entity", "raw_ids", "core_ids", F.when(F.col("raw_ids") > 0, ratio).alias("ratio"), status.alias("status"))


def load_audit(ledger: DataFrame, booking_raw: DataFrame, as_of: Column, idle_minutes: int = 20) -> DataFrame:
    """Per loader run and entity type: latest status, rows written, idle loads, duplicate raw ids."""
    runs = ledger.groupBy("run_id", "entity_type").agg(
        F.max_by(F.col("status"), F.struct("updated_at", "status")).alias("status"),
        F.max("updated_at").alias("_last"),
        F.sum("rows_written").alias("rows_written"),
    )
    dups = (
        booking_raw.groupBy("entity_type", "entity_id")
        .agg(F.count_distinct("payload_json").alias("_versions"))
        .where(F.col("_versions") > 1)
        .groupBy("entity_type")
        .agg(F.count(F.lit(1)).alias("duplicate_ids"))
    )
    j = runs.join(dups, "entity_type", "left")
    stale = (F.col("status") == "RUNNING") & (F.col("_last") < as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(idle_minutes)))
    return j.select(
        "run_id", "entity_type", "status", "rows_written", F.coalesce(stale, F.lit(False)).alias("stale"),
        F.coalesce(F.col("duplicate_ids"), F.lit(0)).cast("long").alias("duplicate_ids"),
    )


def operations_panel(tables: dict[str, DataFrame], published_at: Column, as_of: Column) -> DataFrame:
    """Long-form panel per landing table: freshness, 7- and 30-day row counts, raw-to-mart lag.

    ``published_at`` is when the marts were last published; NULL, and so is the lag, if they never were.
    """
    out = None
    for name, df in tables.items():
        agg = df.agg(
            F.max("ingested_at").alias("newest_at"),
            F.count_if((F.col("ingested_at") > as_of - F.expr("INTERVAL 7 DAYS")) & (F.col("ingested_at") <= as_of)).alias("r7"),
            F.count_if((F.col("ingested_at") > as_of - F.expr("INTERVAL 30 DAYS")) & (F.col("ingested_at") <= as_of)).alias("r30"),
        )
        metrics = F.array(
            F.struct(F.lit("freshness").alias("section"), F.lit("age_minutes").alias("metric"),
                     F.timestamp_diff("MINUTE", F.col("newest_at"), as_of).cast("double").alias("value")),
            F.struct(F.lit("volume").alias("section"), F.lit("rows_7d").alias("metric"), F.col("r7").cast("double").alias("value")),
            F.struct(F.lit("volume").alias("section"), F.lit("rows_30d").alias("metric"), F.col("r30").cast("double").alias("value")),
            F.struct(F.lit("lag").alias("section"), F.lit("raw_to_mart_minutes").alias("metric"),
                     F.timestamp_diff("MINUTE", F.col("newest_at"), published_at).cast("double").alias("value")),
        )
        part = agg.select(F.lit(name).alias("table_name"), F.explode(metrics).alias("m"), "newest_at")
        out = part if out is None else out.unionByName(part)
    return out.select("m.section", "table_name", "m.metric", "m.value", "newest_at", published_at.alias("published_at"))


# Match methods a release may contain.
APPROVED_METHODS = (
    "exact_email", "phone", "canonical_email", "card_customer_email", "card_customer_phone", "conversation_email",
    "unique_name", "email_only", "unmatched",
)
DETERMINISTIC_METHODS = ("exact_email", "phone")


def release_gate(
    payments_fact: DataFrame,
    revenue_detail: DataFrame,
    bridge: DataFrame,
    invitee_matches: DataFrame,
    speed: DataFrame,
    freshness: DataFrame,
    as_of: Column,
    published_at: Column,
    window_days: int = 30,
    now: Column | None = None,
) -> DataFrame:
    """Pass / warn / fail gates; only a hard FAIL blocks publishing.

    Hard: revenue gap between the payments fact and revenue detail (share and rows),
    mart age (0 if ``published_at`` is NULL: the marts are built for this check), source lag, deterministic-match revenue share, ambiguous revenue share, no
    unapproved match methods. Soft: invitee link rate, touch coverage of triggers.
    Revenue and rates use the last ``window_days`` days before ``as_of``; the age of marts counts to ``now``.
    """
    now = as_of if now is None else now
    since = as_of - F.make_dt_interval(F.lit(window_days))
    recent = F.col("paid_at") > since
    fact = payments_fact.where(F.col("is_paid") & recent).join(
        bridge.select("platform", "payment_id", "match_method"), ["platform", "payment_id"], "left"
    )
    f = fact.agg(
        F.sum("net_amount").alias("fact_net"), F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.when(F.col("match_method").isin(*DETERMINISTIC_METHODS), F.col("net_amount"))).alias("det_net"),
        F.sum(F.when(F.col("match_status") == "ambiguous", F.col("net_amount"))).alias("amb_net"),
    )
    r = revenue_detail.where(recent).agg(F.sum("net_amount").alias("rev_net"), F.count(F.lit(1)).alias("rev_rows"))
    methods = bridge.agg(F.count_if(~F.col("match_method").isin(*APPROVED_METHODS)).alias("bad_methods"))
    inv = invitee_matches.agg(F.try_divide(F.count_if(F.col("contact_id").isNotNull()), F.count(F.lit(1))).alias("link_rate"))
    cov = speed.where(F.col("trigger_at") > since).agg(
        F.try_divide(F.count("touch_id"), F.count(F.lit(1))).alias("touch_coverage")
    )
    lag = freshness.agg(F.max("age_minutes").alias("lag_minutes"))
    # Each input is a one-row aggregate; a constant key lines them up.
    one = [x.withColumn("_k", F.lit(1)) for x in (f, r, methods, inv, cov, lag)]
    m = one[0]
    for x in one[1:]:
        m = m.join(x, "_k")
    gap = F.try_divide(F.abs(F.coalesce(F.col("fact_net"), F.lit(0)) - F.coalesce(F.col("rev_net"), F.lit(0))), F.abs(F.col("fact_net")))

    def gate(name, severity, value, pass_at, warn_at, higher_is_better=False):
        v = value.cast("double")
        if higher_is_better:
            status = F.when(v.isNull(), "FAIL").when(v >= pass_at, "PASS").when(v >= warn_at, "WARN").otherwise("FAIL")
        else:
            status = F.when(v.isNull(), "FAIL").when(v <= pass_at, "PASS").when(v <= warn_at, "WARN").otherwise("FAIL")
        return F.struct(
            F.lit(name).alias("gate"), F.lit(severity).alias("severity"), v.alias("value"),
            F.lit(float(pass_at)).alias("pass_limit"), F.lit(float(warn_at)).alias("warn_limit"), status.alias("status"),
        )

    mart_age = F.greatest(F.lit(0), F.timestamp_diff("MINUTE", published_at, now))
    gates = F.array(
        gate("revenue_gap_share", "hard", F.coalesce(gap, F.lit(0.0)), 0.0001, 0.001),
        gate("revenue_gap_rows", "hard", F.abs(F.col("fact_rows") - F.col("rev_rows")), 0, 1),
        gate("mart_age_minutes", "hard", mart_age, 61, 90),
        gate("source_lag_minutes", "hard", F.col("lag_minutes"), 61, 75),
        gate("deterministic_revenue_share", "hard", F.coalesce(F.try_divide(F.col("det_net"), F.col("fact_net")), F.lit(1.0)), 0.95, 0.90, True),
        gate("ambiguous_revenue_share", "hard", F.coalesce(F.try_divide(F.col("amb_net"), F.col("fact_net")), F.lit(0.0)), 0.01, 0.02),
        gate("unapproved_match_methods", "hard", F.col("bad_methods"), 0, 0),
        gate("invitee_link_rate", "soft", F.col("link_rate"), 0.90, 0.85, True),
        gate("touch_coverage", "soft", F.col("touch_coverage"), 0.70, 0.60, True),
    )
    rows = m.select(F.explode(gates).alias("g")).select("g.*")
    return rows.withColumn("blocking", (F.col("severity") == "hard") & (F.col("status") == "FAIL")).withColumn(
        "evaluated_at", now
    )


def healthcheck(freshness: DataFrame, parity: DataFrame, marts: dict[str, DataFrame], max_age_hours: int = 6) -> DataFrame:
    """One result row per check: each landed table at most ``max_age_hours`` old, no parity failure, key marts non-empty.

    ``marts`` maps a mart name to its DataFrame; only whether it has a row is
    read (``limit(1)``), never its size.
    """
    fresh = freshness.select(
        F.concat(F.lit("fresh:"), F.col("table_name")).alias("check"),
        F.coalesce(F.col("age_minutes") <= max_age_hours * 60, F.lit(False)).alias("ok"),
        F.concat(F.lit("age_minutes="), F.coalesce(F.col("age_minutes").cast("string"), F.lit("none"))).alias("detail"),
    )
    par = parity.agg(
        F.count_if(F.col("status") == "FAIL").alias("_fails"),
        F.concat_ws(",", F.sort_array(F.collect_set(F.when(F.col("status") == "FAIL", F.col("entity"))))).alias("_which"),
    ).select(
        F.lit("parity:no_failures").alias("check"), (F.col("_fails") == 0).alias("ok"),
        F.concat(F.lit("failing="), F.col("_which")).alias("detail"),
    )
    checks = fresh.unionByName(par)
    for name, df in marts.items():
        present = df.limit(1).agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(f"non_empty:{name}").alias("check"), (F.col("_n") > 0).alias("ok"),
            F.when(F.col("_n") > 0, F.lit("rows")).otherwise(F.lit("empty")).alias("detail"),
        )
        checks = checks.unionByName(present)
    return checks.select("check", "ok", F.when(F.col("ok"), "PASS").otherwise("FAIL").alias("status"), "detail")
