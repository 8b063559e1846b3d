"""Speed to lead: how fast a rep reached each new lead or booking, and the reports over it.

A trigger is a contact's first form fill or any booking matched to a contact. A
touch is an outbound call or an outbound text or email. The first touch at or
after the trigger comes from one forward as-of join keyed by contact (see
``leadspark.operators.asof``), so there is no pair enumeration per contact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.functions.times import week_start, whole_seconds
from leadspark.operators.asof import asof_join, nearest_join
from leadspark.operators.matching import unique_key_map
from leadspark.operators.ranking import earliest_by_key

# Response bands, upper bounds in seconds inclusive.
SPEED_BANDS = ((300, "0-5m"), (1800, "5-30m"), (2700, "30-45m"), (7200, "45m-2h"))
SLA_SECONDS = 2700
NO_TOUCH_BAND = "no outbound yet"
EMAIL_MATCHES = ("exact_email", "canonical_email")
# Tie order of touches sharing one timestamp.
CHANNEL_RANK = {"call": 0, "sms": 1, "email": 2}

CONTACT = ["location_id", "contact_id"]


def lead_triggers(
    form_submissions: DataFrame, invitee_matches: DataFrame, invitees: DataFrame, methods: tuple[str, ...] = ("exact_email",)
) -> DataFrame:
    """Each contact's earliest form fill plus every booking matched by one of ``methods``."""
    forms = form_submissions.where(
        F.col("contact_id").isNotNull() & F.col("submitted_at").isNotNull()
    ).select(*CONTACT, F.col("submission_id").alias("trigger_id"), F.col("submitted_at").alias("trigger_at"))
    first_forms = earliest_by_key(forms, CONTACT, ["trigger_at", "trigger_id"]).withColumn(
        "trigger_type", F.lit("form_fill")
    )
    booked = (
        invitee_matches.where(F.col("match_method").isin(*methods))
        .select("invitee_id", *CONTACT)
        .join(invitees.select("invitee_id", "created_at"), "invitee_id")
        .select(*CONTACT, F.col("invitee_id").alias("trigger_id"), F.col("created_at").alias("trigger_at"))
        .withColumn("trigger_type", F.lit("booking"))
    )
    return first_forms.unionByName(booked).select("trigger_type", "trigger_id", *CONTACT, "trigger_at")


def outbound_touches(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Outbound calls, texts and emails with a contact and a time; automated ones included."""
    c = calls.select(
        *CONTACT,
        F.lit("call").alias("channel"),
        F.col("call_id").alias("touch_id"),
        F.col("called_at").alias("touch_at"),
        "user_id", "source", "status", "from_last10", "connected",
    )
    m = messages.where(
        F.col("direction").contains("out")
        & F.col("message_type").isin("sms", "email")
        & F.col("contact_id").isNotNull()
        & F.col("sent_at").isNotNull()
    ).select(
        *CONTACT,
        F.col("message_type").alias("channel"),
        F.col("message_id").alias("touch_id"),
        F.col("sent_at").alias("touch_at"),
        "user_id", "source", "status",
        F.lit(None).cast("string").alias("from_last10"),
        F.lit(False).alias("connected"),
    )
    rank = F.create_map(*[x for k, v in CHANNEL_RANK.items() for x in (F.lit(k), F.lit(v))])
    return c.unionByName(m).withColumn("channel_rank", rank[F.col("channel")])


def band(seconds: F.Column) -> F.Column:
    expr = F.when(seconds.isNull(), NO_TOUCH_BAND)
    for upper, label in SPEED_BANDS:
        expr = expr.when(seconds <= upper, label)
    return expr.otherwise("2h+")


SPEED_COLUMNS = (
    "trigger_type", "trigger_id", "location_id", "contact_id", "trigger_at", "touch_id", "touch_channel", "touch_at",
    "touch_user_id", "seconds_to_touch", "band", "within_sla",
)


def speed_to_lead(triggers: DataFrame, touches: DataFrame) -> DataFrame:
    """First touch at or after each trigger; ties call, sms, email, then smaller id.

    Keeps extra columns (touch source, sender phone) for setter attribution.
    """
    matched = asof_join(
        triggers, touches, CONTACT, "trigger_at", "touch_at",
        ["touch_id", "channel", "user_id", "source", "from_last10", "status", "connected"],
        direction="forward", tie=[F.col("channel_rank"), F.col("touch_id")], prefix="t_",
    )
    secs = F.when(F.col("t_ts").isNotNull(), whole_seconds("trigger_at", "t_ts"))
    return matched.select(
        "trigger_type", "trigger_id", *CONTACT, "trigger_at",
        F.col("t_touch_id").alias("touch_id"),
        F.col("t_channel").alias("touch_channel"),
        F.col("t_ts").alias("touch_at"),
        F.col("t_user_id").alias("touch_user_id"),
        secs.alias("seconds_to_touch"),
        band(secs).alias("band"),
        F.coalesce(secs <= SLA_SECONDS, F.lit(False)).alias("within_sla"),
        F.col("t_source").alias("touch_source"),
        F.col("t_from_last10").alias("touch_from_last10"),
    )


def setter_attribution(speed: DataFrame, all_calls: DataFrame, meeting_contacts: DataFrame) -> DataFrame:
    """Credit each touched trigger to a rep.

    In order: the touch's user; the sole user of the call's sender phone over all
    calls; the recorder of a meeting with the contact within 240 minutes of the touch
    (nearest, ties to the later); automation when the touch source is a workflow;
    else unknown.
    """
    touched = speed.where(F.col("touch_id").isNotNull())
    phone_owner = unique_key_map(all_calls, F.col("from_last10"), F.col("user_id")).select(
        F.col("key").alias("touch_from_last10"), F.col("value").alias("phone_user")
    )
    with_phone = touched.join(phone_owner, "touch_from_last10", "left")
    known = F.coalesce("touch_user_id", "phone_user").isNotNull()
    near = nearest_join(
        with_phone.where(~known), meeting_contacts, CONTACT, "touch_at", "started_at", ["recorder_email"], unit="MINUTE",
        tolerance=240, tie=[F.col("meeting_id")], prefix="mt_",
    )
    near = near.unionByName(with_phone.where(known), allowMissingColumns=True)
    key = (
        F.when(F.col("touch_user_id").isNotNull(), F.struct(F.col("touch_user_id").alias("k"), F.lit("touch").alias("s")))
        .when(F.col("phone_user").isNotNull(), F.struct(F.col("phone_user").alias("k"), F.lit("phone").alias("s")))
        .when(F.col("mt_recorder_email").isNotNull(), F.struct(F.col("mt_recorder_email").alias("k"), F.lit("meeting").alias("s")))
        .when(F.lower(F.col("touch_source")) == "workflow", F.struct(F.lit("automation").alias("k"), F.lit("automation").alias("s")))
        .otherwise(F.struct(F.lit(None).cast("string").alias("k"), F.lit("unknown").alias("s")))
    )
    return near.select("trigger_type", "trigger_id", key.k.alias("setter_key"), key.s.alias("setter_source"))


def speed_daily(speed: DataFrame) -> DataFrame:
    """Daily booking response times: mean, discrete median and p90 minutes, threshold counts."""
    b = speed.where(F.col("trigger_type") == "booking").withColumn("day", F.col("trigger_at").cast("date"))
    mins = F.col("seconds_to_touch") / 60.0
    s = F.col("seconds_to_touch")
    touched = F.count(s)
    return b.groupBy("day").agg(
        F.count(F.lit(1)).alias("triggers"),
        touched.alias("touched"),
        F.avg(mins).alias("mean_minutes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds_to_touch / 60.0)").alias("median_minutes"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds_to_touch / 60.0)").alias("p90_minutes"),
        F.count_if(s <= 300).alias("within_5m"),
        F.count_if(s <= 900).alias("within_15m"),
        F.count_if(s <= 2700).alias("within_45m"),
        F.count_if(s <= 3600).alias("within_60m"),
        (touched / F.count(F.lit(1))).alias("touch_rate"),
    )


def speed_weekly_approx(speed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Weekly approximate median and p90 response minutes per trigger type."""
    t = speed.where(F.col("seconds_to_touch").isNotNull()).withColumn("week", week_start("trigger_at"))
    mins = F.col("seconds_to_touch") / 60.0
    q = F.percentile_approx(mins, [0.5, 0.9], accuracy)
    return t.groupBy("week", "trigger_type").agg(F.count(F.lit(1)).alias("triggers"), q.alias("q")).select(
        "week", "trigger_type", "triggers", F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes")
    )


def speed_weekly(speed: DataFrame, setters: DataFrame) -> DataFrame:
    """Weekly shares of touched triggers within 5/15/60 minutes and breached over two hours."""
    j = speed.join(setters, ["trigger_type", "trigger_id"], "left").withColumn(
        "setter_key", F.coalesce(F.col("setter_key"), F.lit("unknown"))
    )
    s = F.col("seconds_to_touch")
    touched = F.count(s)
    return j.withColumn("week", week_start("trigger_at")).groupBy("week", "setter_key", "trigger_type").agg(
        F.count(F.lit(1)).alias("triggers"),
        touched.alias("touched"),
        F.try_divide(F.count_if(s <= 300), touched).cast("double").alias("within_5m_share"),
        F.try_divide(F.count_if(s <= 900), touched).cast("double").alias("within_15m_share"),
        F.try_divide(F.count_if(s <= 3600), touched).cast("double").alias("within_60m_share"),
        F.try_divide(F.count_if(s > 7200), touched).cast("double").alias("breach_share"),
    )


# Histogram bucket upper bounds in seconds, inclusive.
RESPONSE_BUCKETS = ((60, "<=1m"), (300, "<=5m"), (900, "<=15m"), (3600, "<=60m"), (86400, "<=24h"))


def response_buckets(speed: DataFrame) -> DataFrame:
    """Response-time histogram per trigger type; every bucket listed for every type."""
    s = F.col("seconds_to_touch")
    bucket = F.when(s.isNull(), "no touch")
    for upper, label in RESPONSE_BUCKETS:
        bucket = bucket.when(s <= upper, label)
    bucket = bucket.otherwise("slower")
    labels = [label for _, label in RESPONSE_BUCKETS] + ["slower", "no touch"]
    counts = speed.withColumn("bucket", bucket).groupBy("trigger_type", "bucket").agg(F.count(F.lit(1)).alias("n"))
    types = speed.groupBy("trigger_type").agg(F.count(F.lit(1)).alias("total"))
    grid = types.withColumn("bucket", F.explode(F.array(*[F.lit(x) for x in labels])))
    out = grid.join(counts, ["trigger_type", "bucket"], "left").withColumn("triggers", F.coalesce(F.col("n"), F.lit(0)))
    return out.select("trigger_type", "bucket", "triggers", (F.col("triggers") / F.col("total")).alias("share"))


def coverage_heatmap(speed: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Five-minute touch share of booking triggers by local weekday (1 = Monday) and hour."""
    local = F.from_utc_timestamp("trigger_at", zone)
    b = speed.where(F.col("trigger_type") == "booking").select(
        ((F.dayofweek(local) + 5) % 7 + 1).alias("weekday"), F.hour(local).alias("hour"), "seconds_to_touch"
    )
    agg = b.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("triggers"), F.count_if(F.col("seconds_to_touch") <= 300).alias("_fast")
    )
    return agg.select(
        F.col("weekday").cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        "triggers",
        (F.col("_fast") / F.col("triggers")).alias("share_5m"),
        ((F.col("weekday") <= 5) & (F.col("hour") >= 9) & (F.col("hour") < 18)).alias("in_business_hours"),
    )


def rep_leaderboard(speed: DataFrame, setters: DataFrame, k: int = 12) -> DataFrame:
    """Top setters of the latest week by SLA share (NULL last), bookings, then key."""
    j = speed.join(setters, ["trigger_type", "trigger_id"], "inner").withColumn("week", week_start("trigger_at"))
    latest = j.agg(F.max("week").alias("week"))
    wk = j.join(latest, "week", "left_semi")
    per = wk.groupBy("setter_key").agg(
        F.count_if(F.col("trigger_type") == "booking").alias("bookings"),
        F.try_divide(F.count_if(F.col("within_sla")), F.count("seconds_to_touch")).cast("double").alias("sla_share"),
    )
    top = per.orderBy(F.col("sla_share").desc_nulls_last(), F.col("bookings").desc(), F.col("setter_key").asc_nulls_last()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("sla_share").desc_nulls_last(), F.col("bookings").desc(), F.col("setter_key").asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "setter_key", "bookings", "sla_share")
