"""Recorded meetings: which are sales calls, who ran them, and what followed.

Rule labels, booking anchors and stage progression give weak labels; manual reviews
override them; a logistic regression (Spark MLlib) scores the rest; a resolver
picks one final label per meeting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.operators.asof import nearest_join
from leadspark.operators.ranking import latest_by_key, top_by_key
from leadspark.plans.meetings_stage import INTERNAL_TITLE_KEYWORDS, SALES_TITLE_KEYWORDS, _keyword_pattern

CONTACT = ["location_id", "contact_id"]
GOOD_MATCH = ("high", "medium")
# Title words of coaching and training sessions.
TRAINING_TITLE_KEYWORDS = ("training", "onboarding", "coaching")


def meeting_booking_anchor(participants: DataFrame, invitees: DataFrame, tolerance_hours: int = 72) -> DataFrame:
    """Nearest booking of an external participant within 72 whole hours of the meeting start."""
    meetings = participants.select("meeting_id", "started_at").distinct()
    guests = participants.where(F.col("is_external") & F.col("participant_email").isNotNull()).select(
        "meeting_id", "started_at", F.col("participant_email").alias("email")
    ).distinct()
    books = invitees.where(F.col("invitee_email").isNotNull() & F.col("start_time").isNotNull()).select(
        F.col("invitee_email").alias("email"), "start_time", "event_id"
    )
    near = nearest_join(
        guests, books, ["email"], "started_at", "start_time", ["event_id"], unit="HOUR",
        tolerance=tolerance_hours, tie=[F.col("event_id")], prefix="b_",
    ).where(F.col("b_ts").isNotNull())
    best = top_by_key(near, ["meeting_id"], [F.col("b_gap").asc(), F.col("b_ts").desc(), F.col("b_event_id").desc()])
    out = meetings.join(best.select("meeting_id", "b_event_id", "b_gap"), "meeting_id", "left")
    anchored = F.col("b_event_id").isNotNull()
    return out.select(
        "meeting_id", F.col("b_event_id").alias("event_id"), F.col("b_gap").cast("long").alias("gap_hours"),
        anchored.alias("anchored"), F.when(anchored, F.lit(0.95)).alias("confidence"),
    )


def meeting_contact_links(matches: DataFrame) -> DataFrame:
    """(meeting, contact) pairs from participant matches of high or medium confidence."""
    return matches.where(F.col("confidence").isin(*GOOD_MATCH) & F.col("contact_id").isNotNull()).select(
        "meeting_id", *CONTACT, "confidence", "match_score"
    ).distinct()


FEATURE_COLUMNS = (
    "external_count", "internal_count", "free_domain_count", "corporate_domain_count", "participant_count",
    "has_sales_title", "has_internal_title", "has_training_title", "action_item_count", "next_step_count",
    "question_count", "duration_minutes", "contact_matched", "matched_contacts", "won_before", "open_opportunities",
    "stage_moved_24h", "stage_moved_48h", "booking_within_7d", "booking_anchored", "contact_anchored",
    "invitee_bookings",
)


def meeting_features(
    meetings: DataFrame,
    rule_labels: DataFrame,
    links: DataFrame,
    opportunities: DataFrame,
    anchors: DataFrame,
    participants: DataFrame,
    invitees: DataFrame,
    invitee_matches: DataFrame,
) -> DataFrame:
    """One feature row per meeting plus the weak label.

    Weak label 1 when anchored by a booking or the contact's stage or status moved
    within 48 whole hours after the start; 0 when every participant is internal;
    else NULL.
    """
    m = meetings.select("meeting_id", "title", "started_at", "ended_at", "recorder_email", "action_item_count", "next_step_count", "question_count")
    title = F.coalesce(F.col("title"), F.lit(""))
    rec_domain = C.email_domain("recorder_email")
    parts = participants.where(F.col("participant_email").isNotNull()).select("meeting_id", "participant_domain")
    domains = parts.join(m.select("meeting_id", rec_domain.alias("_rd")), "meeting_id").groupBy("meeting_id").agg(
        F.count_if(F.col("participant_domain").isin(*C.FREE_MAIL_DOMAINS)).alias("free_domain_count"),
        F.count_if(~F.col("participant_domain").isin(*C.FREE_MAIL_DOMAINS) & (F.col("participant_domain") != F.col("_rd"))).alias("corporate_domain_count"),
        F.count(F.lit(1)).alias("participant_count"),
    )
    # Opportunity movement and history of the linked contacts.
    lm = links.join(m.select("meeting_id", "started_at"), "meeting_id")
    o = opportunities.select(*CONTACT, "status", "last_stage_change_at", "last_status_change_at")
    lo = lm.join(o, CONTACT)

    def moved_within(hours: int):
        def within(ts):
            h = F.timestamp_diff("HOUR", F.col("started_at"), ts)
            return F.coalesce((h > 0) & (h <= hours), F.lit(False))
        return within(F.col("last_stage_change_at")) | within(F.col("last_status_change_at"))

    opp_feats = lo.groupBy("meeting_id").agg(
        F.max(moved_within(24).cast("int")).alias("stage_moved_24h"),
        F.max(moved_within(48).cast("int")).alias("stage_moved_48h"),
        F.count_if(F.col("status") == "won").alias("won_before"),
        F.count_if(F.col("status") == "open").alias("open_opportunities"),
    )
    contact_feats = links.groupBy("meeting_id").agg(F.count_distinct(*CONTACT).alias("matched_contacts"))
    # A booking of a linked contact within 72 hours of the meeting start.
    cb = invitee_matches.where(F.col("contact_id").isNotNull()).select("invitee_id", *CONTACT).join(
        invitees.select("invitee_id", "start_time"), "invitee_id"
    )
    near_contact = nearest_join(
        lm.select("meeting_id", *CONTACT, "started_at"), cb, CONTACT, "started_at", "start_time", ["invitee_id"],
        unit="HOUR", tolerance=168, tie=[F.col("invitee_id")], prefix="cb_",
    ).groupBy("meeting_id").agg(
        F.max(F.coalesce(F.col("cb_gap") <= 72, F.lit(False)).cast("int")).alias("contact_anchored"),
        F.max(F.col("cb_gap").isNotNull().cast("int")).alias("booking_within_7d"),
        F.count("cb_invitee_id").alias("invitee_bookings"),
    )
    f = (
        m.join(rule_labels.select("meeting_id", "label", "external_count", "internal_count"), "meeting_id", "left")
        .join(domains, "meeting_id", "left")
        .join(opp_feats, "meeting_id", "left")
        .join(contact_feats, "meeting_id", "left")
        .join(near_contact, "meeting_id", "left")
        .join(anchors.select("meeting_id", F.col("anchored").cast("int").alias("booking_anchored")), "meeting_id", "left")
    )
    f = f.select(
        "meeting_id", "started_at", "recorder_email", "label",
        F.col("external_count"), F.col("internal_count"),
        F.col("free_domain_count"), F.col("corporate_domain_count"), F.col("participant_count"),
        title.rlike(_keyword_pattern(SALES_TITLE_KEYWORDS)).cast("int").alias("has_sales_title"),
        title.rlike(_keyword_pattern(INTERNAL_TITLE_KEYWORDS)).cast("int").alias("has_internal_title"),
        title.rlike(_keyword_pattern(TRAINING_TITLE_KEYWORDS)).cast("int").alias("has_training_title"),
        "action_item_count", "next_step_count", "question_count",
        (F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")) / 60.0).alias("duration_minutes"),
        F.col("matched_contacts").isNotNull().cast("int").alias("contact_matched"),
        "matched_contacts", "won_before", "open_opportunities", "stage_moved_24h", "stage_moved_48h",
        "booking_within_7d", "booking_anchored", "contact_anchored", "invitee_bookings",
    )
    f = f.fillna(0, subset=list(FEATURE_COLUMNS))
    internal_only = (F.col("external_count") == 0) & (F.col("internal_count") > 0)
    weak = (
        F.when((F.col("booking_anchored") == 1) | (F.col("stage_moved_48h") == 1), F.lit(1))
        .when(internal_only, F.lit(0))
    )
    return f.withColumn("weak_label", weak).withColumn("internal_only", internal_only)


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Latest manual review per meeting (reviewed_at, then label text); label 1 for sales_call."""
    r = reviews.select(F.col("call_id").alias("meeting_id"), "reviewed_at", "reviewed_label")
    latest = latest_by_key(r, ["meeting_id"], ["reviewed_at", "reviewed_label"])
    lab = F.lower(C.strip_all("reviewed_label"))
    return latest.select(
        "meeting_id",
        F.when(lab == "sales_call", 1).when(lab == "not_sales_call", 0).alias("manual_label"),
    )


def training_rows(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Meetings with a label: the latest manual review overrides the weak label."""
    j = features.join(latest_reviews(reviews), "meeting_id", "left")
    label = F.coalesce(F.col("manual_label"), F.col("weak_label"))
    source = F.when(F.col("manual_label").isNotNull(), "manual").when(F.col("weak_label").isNotNull(), "weak")
    return j.withColumn("label", label).withColumn("label_source", source).where(F.col("label").isNotNull())


def train_meeting_classifier(training: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Logistic regression on the meeting features with balanced class weights, all rows.

    The fit scans ``training`` once per iteration, so pass rows with a short
    lineage (the warehouse hands in materialized features).
    """
    counts = {r["label"]: r["n"] for r in training.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    weights = {k: total / (2.0 * v) for k, v in counts.items() if v}
    w = F.lit(1.0)
    for k, v in weights.items():
        w = F.when(F.col("label") == k, F.lit(v)).otherwise(w)
    data = training.withColumn("class_weight", w).withColumn("label", F.col("label").cast("double"))
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="class_weight", maxIter=100, regParam=reg_param, standardization=True)
    model = Pipeline(stages=[assembler, lr]).fit(data)
    return model


def sales_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction", "prediction")


def meeting_scores(features: DataFrame, reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Probabilities for meetings without a weak or manual label, with reason codes."""
    j = features.join(latest_reviews(reviews), "meeting_id", "left").where(
        F.col("weak_label").isNull() & F.col("manual_label").isNull()
    )
    scored = sales_probability(model, j)
    codes = [
        ("external_attendee", F.col("external_count") > 0),
        ("sales_title", F.col("has_sales_title") == 1),
        ("internal_only", F.col("internal_only")),
        ("booking_nearby", F.col("booking_within_7d") == 1),
        ("stage_moved_48h", F.col("stage_moved_48h") == 1),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes])))
    return scored.select("meeting_id", "probability", reasons.alias("reasons"))


def meeting_review_queue(scores: DataFrame, links: DataFrame, payments: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Unsure model scores with an impact bucket for manual review."""
    unsure = scores.where((F.col("probability") > 0.30) & (F.col("probability") < 0.95))
    paid = payments.where(F.col("is_paid") & F.col("contact_id").isNotNull()).select(*CONTACT).distinct()
    open_opps = opportunities.where(F.col("status") == "open").select(*CONTACT).distinct()
    valuable = paid.unionByName(open_opps).distinct()
    high = links.join(valuable, CONTACT, "left_semi").select("meeting_id").distinct().withColumn("_high", F.lit(True))
    out = unsure.join(high, "meeting_id", "left")
    p = F.col("probability")
    return out.select(
        "meeting_id", "probability",
        F.when((p >= 0.40) & (p <= 0.60), "highest").otherwise("medium").alias("uncertainty"),
        F.when(F.coalesce(F.col("_high"), F.lit(False)), "high").otherwise("normal").alias("impact"),
    )


def meeting_label_resolution(features: DataFrame, reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """One final label per meeting from the first rule that holds."""
    scored = sales_probability(model, features.join(latest_reviews(reviews), "meeting_id", "left"))
    p = F.col("probability")
    keyword = (F.col("has_internal_title") == 1) | (F.col("has_training_title") == 1)
    internal_signal = keyword | (F.coalesce("external_count", F.lit(0)) == 0)  # the own team joins every meeting
    manual = F.when(F.col("manual_label") == 1, "sales").otherwise("not_sales")

    def d(label, by, conf):
        value = F.lit(label) if isinstance(label, str) else label
        return F.struct(value.alias("label"), F.lit(by).alias("by"), conf.cast("double").alias("conf"))

    rule = (
        F.when(F.col("booking_anchored") == 1, d("sales", "booking_anchor", F.lit(0.95)))
        .when(F.col("contact_anchored") == 1, d("sales", "contact_anchor", F.lit(0.93)))
        .when(F.col("stage_moved_48h") == 1, d("sales", "progression", F.lit(0.90)))
        .when(F.col("internal_only"), d("not_sales", "internal", F.lit(0.90)))
        .when(F.col("manual_label").isNotNull(), d(manual, "manual", F.lit(1.0)))
        .when((p >= 0.95) & ~keyword, d("sales", "model", p))
        .when((p <= 0.30) & internal_signal, d("not_sales", "model", 1 - p))
        .otherwise(d("review", "review", F.lit(None)))
    )
    r = scored.withColumn("_r", rule)
    return r.select(
        "meeting_id", F.col("_r.label").alias("final_label"), F.col("_r.by").alias("decided_by"), F.col("_r.conf").alias("confidence")
    )


# Opportunity status bonus in the meeting-to-opportunity score.
STATUS_BONUS = {"won": 0.25, "open": 0.15, "lost": 0.05}


def meeting_opportunity_score(matches: DataFrame, meetings: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Best opportunity per matched participant by match, recency and status."""
    good = matches.where(F.col("confidence").isin(*GOOD_MATCH)).select(
        "meeting_id", "participant_email", *CONTACT, "match_score"
    ).join(meetings.select("meeting_id", "started_at"), "meeting_id")
    o = opportunities.select(*CONTACT, "opportunity_id", "status", "updated_at")
    j = good.join(o, CONTACT)
    days = F.abs(F.timestamp_diff("DAY", F.col("updated_at"), F.col("started_at")))
    bonus = F.lit(0.02)
    for status, value in STATUS_BONUS.items():
        bonus = F.when(F.col("status") == status, F.lit(value)).otherwise(bonus)
    score = 0.5 * F.col("match_score").cast("double") + 0.4 * F.greatest(F.lit(0.0), 1 - days / 60.0) + bonus
    s = j.withColumn("score", score)
    best = top_by_key(
        s, ["meeting_id", "participant_email"],
        [F.col("score").desc(), F.col("updated_at").desc_nulls_last(), F.col("opportunity_id").asc()],
    )
    band = F.when(F.col("score") >= 0.80, "high").when(F.col("score") >= 0.65, "medium").otherwise("low")
    return best.select("meeting_id", "participant_email", "opportunity_id", "score", band.alias("band"))


def contact_closer(links: DataFrame, meetings: DataFrame, rule_labels: DataFrame) -> DataFrame:
    """Recorder of each contact's best revenue-relevant external meeting; flags several reps."""
    relevant = rule_labels.where(F.col("label").isin("sales", "external")).select("meeting_id")
    j = links.join(relevant, "meeting_id", "left_semi").join(meetings.select("meeting_id", "started_at", "recorder_email"), "meeting_id")
    rank = F.when(F.col("confidence") == "high", 0).otherwise(1)
    best = top_by_key(j, CONTACT, [rank, F.col("started_at").desc_nulls_last(), F.col("meeting_id").asc()])
    reps = j.groupBy(*CONTACT).agg(F.count_distinct(F.lower("recorder_email")).cast("int").alias("rep_count"))
    out = best.join(reps, CONTACT, "left")
    return out.select(
        *CONTACT, "meeting_id", F.lower("recorder_email").alias("closer_email"), "rep_count",
        (F.col("rep_count") > 1).alias("multi_rep"),
    )


def closer_stats(meetings: DataFrame, rule_labels: DataFrame, links: DataFrame) -> DataFrame:
    """Per recorder: calls, sales calls, contacts reached, first and last call."""
    m = meetings.select("meeting_id", F.lower("recorder_email").alias("closer_email"), "started_at").join(
        rule_labels.select("meeting_id", "label"), "meeting_id", "left"
    )
    per = m.groupBy("closer_email").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("label") == "sales").alias("sales_calls"),
        F.min("started_at").alias("first_call_at"),
        F.max("started_at").alias("last_call_at"),
    )
    reached = m.join(links, "meeting_id").groupBy("closer_email").agg(F.count_distinct(*CONTACT).alias("contacts_reached"))
    out = per.join(reached, "closer_email", "left")
    return out.select(
        "closer_email", "calls", "sales_calls", F.coalesce(F.col("contacts_reached"), F.lit(0)).alias("contacts_reached"),
        "first_call_at", "last_call_at",
    )


def speed_to_close(opportunities: DataFrame, links: DataFrame, meetings: DataFrame, rule_labels: DataFrame) -> DataFrame:
    """Weekly hours from the first sales meeting to a won deal, per closer."""
    won = opportunities.where((F.col("status") == "won") & F.col("last_status_change_at").isNotNull()).select(
        *CONTACT, "opportunity_id", F.col("last_status_change_at").alias("won_at")
    )
    sales = links.join(rule_labels.where(F.col("label") == "sales").select("meeting_id"), "meeting_id", "left_semi").join(
        meetings.select("meeting_id", "started_at", F.lower("recorder_email").alias("closer_email")), "meeting_id"
    )
    j = won.join(sales, CONTACT).where(F.col("started_at") < F.col("won_at"))
    first = top_by_key(j, ["location_id", "opportunity_id"], [F.col("started_at").asc(), F.col("meeting_id").asc()])
    hours = F.timestamp_diff("SECOND", F.col("started_at"), F.col("won_at")) / 3600.0
    t = first.withColumn("hours", hours).withColumn("week", F.date_trunc("week", "won_at").cast("date"))
    h = F.col("hours")
    return t.groupBy("week", "closer_email").agg(
        F.count(F.lit(1)).alias("wins"),
        F.avg(h).alias("mean_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY hours)").alias("p90_hours"),
        F.count_if(h <= 24).alias("within_24h"),
        F.count_if(h <= 48).alias("within_48h"),
        F.count_if(h <= 168).alias("within_7d"),
    )
